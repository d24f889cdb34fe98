SELECT pickup_month, date_diff('month', pickup_month, arrival) AS lag_months, count(*) AS trips,
    sum(count(*)) OVER (PARTITION BY pickup_month ORDER BY lag_months) / sum(count(*)) OVER (PARTITION BY pickup_month)
        AS complete_share
FROM (SELECT trip_id, pickup_month, min(ingestion_date) AS arrival FROM eligible GROUP BY ALL)
GROUP BY pickup_month, lag_months
