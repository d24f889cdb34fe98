SELECT source_file, file_row, ingestion_ts,
    CASE
        WHEN lpep_pickup_datetime IS NULL THEN 'missing_pickup'
        WHEN lpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
        WHEN lpep_pickup_datetime > lpep_dropoff_datetime THEN 'inverted'
    END AS reason,
    vendorid, lpep_pickup_datetime, lpep_dropoff_datetime
FROM trip_records
WHERE reason IS NOT NULL
