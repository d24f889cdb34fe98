WITH classed AS (
    SELECT source_file, ingestion_ts, 'rejected' AS fate
    FROM trip_records WHERE (lpep_pickup_datetime <= lpep_dropoff_datetime) IS NOT TRUE
    UNION ALL
    SELECT source_file, ingestion_ts, 'refund' FROM records WHERE is_refund
    UNION ALL
    SELECT source_file, ingestion_ts, if(row_number() OVER newest_first = 1, 'current', 'superseded')
    FROM eligible
    WINDOW newest_first AS (PARTITION BY trip_id ORDER BY ingestion_ts DESC, source_file DESC, file_row DESC)
)
SELECT source_file, ingestion_ts, count(*) AS landed_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'refund') AS refund_rows,
    count(*) FILTER (fate = 'current') AS current_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows
FROM classed
GROUP BY ALL
