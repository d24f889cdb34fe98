WITH daily AS (
    SELECT pickup_date, count(trip_id) AS trips, coalesce(sum(earned), 0) AS revenue
    FROM (SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE FROM latest)
        AS calendar(pickup_date)
    LEFT JOIN latest USING (pickup_date)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) / 7 AS avg_revenue_7d,
    (sum(trips) OVER this_year)::BIGINT AS ytd_trips, sum(revenue) OVER this_year AS ytd_revenue
FROM daily
WINDOW this_year AS (PARTITION BY year(pickup_date) ORDER BY pickup_date)
