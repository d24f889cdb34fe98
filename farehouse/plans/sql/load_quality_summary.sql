SELECT ingestion_ts, count(*) AS row_count,
    count(*) FILTER ('null_vendor' IN faults) AS null_vendor,
    count(*) FILTER ('bad_times' IN faults) AS bad_times,
    count(*) FILTER ('odd_flag' IN faults) AS odd_flag,
    count(*) FILTER ('unknown_rate' IN faults) AS unknown_rate,
    count(*) FILTER ('null_location' IN faults) AS null_location,
    count(*) FILTER ('passenger_not_positive' IN faults) AS passenger_not_positive,
    count(*) FILTER ('negative_total' IN faults) AS negative_total,
    count(*) FILTER (length(faults) = 0) AS clean_rows
FROM checked_deliveries
GROUP BY ingestion_ts
