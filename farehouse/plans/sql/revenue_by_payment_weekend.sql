SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY is_weekend), 0) AS revenue_share
FROM (
    SELECT payment_type, isodow(pickup_date) >= 6 AS is_weekend, count(*) AS trips, coalesce(sum(earned), 0) AS revenue,
        coalesce(sum(tip_amount) FILTER (isfinite(tip_amount) AND tip_amount >= 0), 0) AS tips, avg(earned) AS avg_total
    FROM trips
    GROUP BY ALL
)
