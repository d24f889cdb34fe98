WITH monthly AS (
    SELECT pickup_month, pickup_location_id, count(*) AS n FROM latest WHERE pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT this.pickup_month, this.pickup_location_id, this.n AS trips, coalesce(previous.n, 0) AS previous_trips,
    this.n / previous.n AS growth_factor,
    (SELECT 1 + count(*) FROM monthly WHERE pickup_month = this.pickup_month AND n > this.n) AS month_rank,
    (SELECT sum(n) FROM monthly WHERE pickup_month = this.pickup_month AND n >= this.n)
        / (SELECT sum(n) FROM monthly WHERE pickup_month = this.pickup_month) AS cumulative_share
FROM monthly this
LEFT JOIN monthly previous ON previous.pickup_location_id = this.pickup_location_id
    AND previous.pickup_month + INTERVAL 1 MONTH = this.pickup_month
