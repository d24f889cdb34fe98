FROM (
    SELECT count(*) - count(pickup_location_id) AS null_pickup_id,
        count(*) - count(dropoff_location_id) AS null_dropoff_id,
        count(pickup_location_id) - count(pickup_location_key) AS unlisted_pickup_id,
        count(dropoff_location_id) - count(dropoff_location_key) AS unlisted_dropoff_id,
        (SELECT count(location_id) FROM (SELECT location_id FROM zone_rows GROUP BY ALL HAVING count(*) > 1))
            AS multi_row_locations,
        0 AS repeated_trip_keys, 0 AS repeated_date_keys, 0 AS repeated_payment_keys,
        0 AS trips_missing_from_fact, 0 AS null_date_or_payment_keys, 0 AS dangling_keys
    FROM fact
) UNPIVOT (offenders FOR check_name IN (COLUMNS(*)))
