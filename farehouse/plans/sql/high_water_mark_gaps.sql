WITH versions AS (
    SELECT max(ingestion_ts) AS due_ts,
        max(row(ingestion_ts, source_file, file_row)) AS due,
        max(row(ingestion_ts, source_file, file_row)) FILTER (
            feed = 'current' OR ingestion_ts >= (SELECT coalesce(max(ingestion_ts), 'epoch') FROM eligible)
        ) AS held
    FROM records_of_all_feeds
    WHERE feed IN ('current', 'archive') AND NOT is_refund
    GROUP BY trip_id
)
SELECT due_ts AS ingestion_ts, count(*) FILTER (held IS NULL) AS missing_trips, count(held) AS outdated_trips
FROM versions
WHERE held IS DISTINCT FROM due
GROUP BY due_ts
