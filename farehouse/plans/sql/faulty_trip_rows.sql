SELECT array_to_string(faults, ',') AS faults, * EXCLUDE (faults) FROM checked_deliveries WHERE length(faults) > 0
