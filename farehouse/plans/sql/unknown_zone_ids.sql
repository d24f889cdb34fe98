WITH uses AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id, unnest([true, false]) AS is_pickup, ingestion_ts AS seen
    FROM records
)
SELECT location_id, count(*) FILTER (is_pickup) AS pickup_rows, count(*) FILTER (NOT is_pickup) AS dropoff_rows,
    min(seen) AS first_seen_ts, max(seen) AS last_seen_ts,
    (SELECT min(ingestion_ts) FROM zone_lookup WHERE locationid = location_id) AS first_listed_ts
FROM uses
WHERE location_id IS NOT NULL AND NOT EXISTS (FROM zone_lookup WHERE locationid = location_id AND ingestion_ts <= seen)
GROUP BY location_id
