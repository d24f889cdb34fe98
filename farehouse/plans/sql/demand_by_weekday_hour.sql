WITH pickups AS (
    SELECT borough, pickup_date, dayofweek(pickup_date) * 24 + hour(pickup_datetime) AS hour_of_week FROM placed
),
cells AS (SELECT borough, count(*) AS total, unnest(range(168)) AS cell FROM pickups GROUP BY borough)
SELECT borough, cell // 24 + 1 AS day_of_week, cell % 24 AS pickup_hour, n AS trips, n / nullif(dates, 0) AS avg_trips,
    n / total AS borough_share
FROM (
    SELECT *,
        (SELECT count(*) FROM pickups WHERE borough IS NOT DISTINCT FROM cells.borough AND hour_of_week = cell) AS n,
        (SELECT count(DISTINCT pickup_date) FROM pickups WHERE hour_of_week // 24 = cell // 24) AS dates
    FROM cells
)
