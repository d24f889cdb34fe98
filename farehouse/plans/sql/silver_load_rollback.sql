WITH remaining AS (
    SELECT trip_id, ingestion_ts AS restored_ts, if(total_amount < 0, NULL, total_amount) AS restored_total
    FROM eligible
    WHERE date_trunc('month', ingestion_ts) <> DATE '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, source_file DESC, file_row DESC) = 1
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    if(restored_ts IS NULL, 'deleted', 'restored') AS "action", ingestion_ts AS withdrawn_ts, restored_ts,
    restored_total AS total_amount
FROM latest LEFT JOIN remaining USING (trip_id)
WHERE date_trunc('month', ingestion_ts) = DATE '2025-02-01'
