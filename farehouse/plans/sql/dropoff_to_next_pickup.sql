WITH waits AS (
    SELECT arrival.dropoff_location_id AS location_id, hour(arrival.dropoff_datetime) AS dropoff_hour,
        (epoch_us(departure.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) // 1000000 AS wait
    FROM latest arrival
    ASOF LEFT JOIN latest departure ON departure.pickup_location_id = arrival.dropoff_location_id
        AND arrival.dropoff_datetime < departure.pickup_datetime
    WHERE arrival.dropoff_location_id IS NOT NULL
)
SELECT location_id, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS "matched",
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
