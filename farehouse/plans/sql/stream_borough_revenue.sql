SELECT pickup_month, borough, count(*) AS trips, coalesce(sum(earned), 0) AS revenue FROM placed GROUP BY ALL
