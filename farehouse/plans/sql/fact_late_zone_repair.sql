WITH listed AS (
    SELECT location_id, location_key, min(ingestion_ts) >= TIMESTAMP '2025-01-01' AS late
    FROM zone_rows JOIN zone_keys USING (location_id)
    GROUP BY ALL
)
SELECT trip_id AS trip_key, origin.late IS TRUE AS pickup_repaired, destination.late IS TRUE AS dropoff_repaired,
    origin.location_key AS pickup_location_key, destination.location_key AS dropoff_location_key
FROM latest_of_first_run
LEFT JOIN listed origin ON origin.location_id = pickup_location_id
LEFT JOIN listed destination ON destination.location_id = dropoff_location_id
WHERE origin.late OR destination.late
