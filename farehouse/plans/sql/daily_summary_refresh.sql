SELECT pickup_date, payment_type, count(*) AS trips, coalesce(sum(earned), 0) AS revenue FROM trips GROUP BY ALL
