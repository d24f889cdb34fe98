WITH daily AS (
    SELECT location_id, flow_date, count(*) FILTER (step < 0) AS pickups, count(*) FILTER (step > 0) AS dropoffs,
        sum(step)::BIGINT AS net_inflow
    FROM (
        SELECT pickup_location_id AS location_id, pickup_date AS flow_date, -1 AS step FROM latest
        UNION ALL SELECT dropoff_location_id, dropoff_datetime::DATE, 1 FROM latest
    )
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_inflow) OVER this_month)::BIGINT AS month_to_date_inflow
FROM daily
WINDOW this_month AS (PARTITION BY location_id, date_trunc('month', flow_date) ORDER BY flow_date)
