WITH gaps AS (
    SELECT vendor_id, pickup_month,
        total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
            improvement_surcharge, congestion_surcharge, cbd_congestion_fee]) AS gap
    FROM records
)
SELECT vendor_id, pickup_month, count(*) AS checked_rows, count(*) FILTER (gap > 0.005) AS over_rows,
    count(*) FILTER (gap < -0.005) AS under_rows, coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM gaps
WHERE isfinite(gap)
GROUP BY ALL
