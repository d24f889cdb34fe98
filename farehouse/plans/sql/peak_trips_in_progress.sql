WITH sweep AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM (
        SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
        FROM latest
        WHERE pickup_datetime < dropoff_datetime
    )
)
SELECT instant::DATE AS pickup_date, count(*) AS trips, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM sweep
WHERE step = 1
GROUP BY ALL
