SELECT ingestion_ts, count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after
FROM (
    SELECT ingestion_ts, row_number() OVER (PARTITION BY trip_id, content ORDER BY ingestion_ts DESC) AS place
    FROM records
)
GROUP BY ALL
