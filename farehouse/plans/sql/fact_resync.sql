WITH backfilled AS (
    FROM records_of_all_feeds
    WHERE feed IN ('current', 'archive') AND NOT is_refund
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, feed = 'current' DESC) = 1
),
sides AS (
    SELECT trip_id, ingestion_date, false AS is_after FROM latest
    UNION ALL
    SELECT trip_id, ingestion_date, true FROM backfilled
)
SELECT ingestion_date, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM sides
GROUP BY ingestion_date
HAVING bool_or(trip_id IN (SELECT trip_id FROM backfilled WHERE feed = 'archive'))
