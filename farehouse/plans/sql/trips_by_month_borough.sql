SELECT year(pickup_date) AS "year", month(pickup_date) AS "month", borough, count(*) AS trips,
    coalesce(sum(earned), 0) AS revenue, avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_distance
FROM placed
GROUP BY ALL
