WITH marked AS (
    SELECT pickup_location_id, pickup_datetime,
        pickup_datetime > lag(pickup_datetime) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM latest
    WHERE pickup_location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS pauses
    FROM marked
)
GROUP BY pickup_location_id, pauses
