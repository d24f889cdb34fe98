WITH quartiles AS (
    SELECT pickup_location_id, dropoff_location_id, list(seconds ORDER BY seconds)[(count(*) + 3) // 4] AS q1_seconds,
        list(seconds ORDER BY seconds)[(3 * count(*) + 3) // 4] AS q3_seconds
    FROM latest
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(*) >= 8
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    seconds AS trip_duration_seconds, q1_seconds, q3_seconds,
    CASE
        WHEN seconds - q3_seconds > 3 * (q3_seconds - q1_seconds) THEN 'long'
        WHEN q1_seconds - seconds > 3 * (q3_seconds - q1_seconds) THEN 'short'
    END AS direction
FROM latest JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE direction IS NOT NULL
