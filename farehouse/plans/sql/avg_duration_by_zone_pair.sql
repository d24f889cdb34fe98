SELECT pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trips,
    avg(seconds) AS avg_duration_seconds
FROM placed
WHERE pickup_location_id IN (SELECT location_id FROM zones) AND dropoff_location_id IN (SELECT location_id FROM zones)
GROUP BY ALL
