SELECT *, row_number() OVER (
    PARTITION BY pickup_month, borough ORDER BY trips DESC, pickup_location_id, dropoff_location_id
) AS route_rank
FROM (
    SELECT pickup_month, borough, pickup_location_id, dropoff_location_id, count(*) AS trips,
        coalesce(sum(earned), 0) AS revenue
    FROM placed
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY route_rank <= 5
