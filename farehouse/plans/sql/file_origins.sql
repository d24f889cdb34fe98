WITH brought AS (
    SELECT source_file, ingestion_ts, trip_id, count(*) OVER (PARTITION BY source_file, ingestion_ts) AS size,
        row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts, source_file) AS turn
    FROM records
    GROUP BY source_file, ingestion_ts, trip_id
)
SELECT a.source_file AS earlier_file, a.ingestion_ts AS earlier_ts, b.source_file AS later_file,
    b.ingestion_ts AS later_ts, count(*) AS shared_trips, max(b.size) AS later_trips,
    count(*) = max(a.size) AND count(*) = max(b.size) AS is_copy
FROM brought a JOIN brought b USING (trip_id)
WHERE a.turn = 1 AND b.turn > 1
GROUP BY ALL
