WITH flows AS (SELECT borough AS pickup_borough, dropoff_borough, count(*) AS trips FROM placed GROUP BY ALL)
SELECT there.*, there.trips / sum(there.trips) OVER (PARTITION BY there.pickup_borough) AS origin_share,
    coalesce(back.trips, 0) AS return_trips
FROM flows there
LEFT JOIN flows back ON back.pickup_borough IS NOT DISTINCT FROM there.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM there.pickup_borough
