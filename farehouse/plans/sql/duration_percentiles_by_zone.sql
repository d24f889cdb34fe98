SELECT pickup_location_id, n AS trips, sorted[(50 * n + 99) // 100] AS p50_seconds,
    sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds, sorted[n] AS max_seconds
FROM (SELECT pickup_location_id, count(*) AS n, list(seconds ORDER BY seconds) AS sorted FROM latest GROUP BY ALL)
