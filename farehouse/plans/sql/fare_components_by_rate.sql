SELECT pickup_month, rate_code, component, count(*) FILTER (isfinite(amount) AND amount > 0) AS charged_trips,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS charged_amount,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount < 0), 0) AS refunded_amount
FROM trips UNPIVOT INCLUDE NULLS (
    amount FOR component IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        cbd_congestion_fee
    )
)
GROUP BY ALL
