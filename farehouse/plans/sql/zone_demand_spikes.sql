WITH daily AS (SELECT pickup_location_id, pickup_date, count(*) AS n FROM latest GROUP BY ALL)
SELECT today.pickup_location_id, today.pickup_date, today.n AS trips, sum(earlier.n) / 4 AS expected_trips,
    (today.n - expected_trips) / sqrt(expected_trips + 1) AS score
FROM daily today JOIN daily earlier USING (pickup_location_id)
WHERE today.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
GROUP BY today.pickup_location_id, today.pickup_date, today.n
HAVING score >= 3
