SELECT latest.pickup_month, count(early.trip_id) AS reported_trips, count(*) AS current_trips,
    current_trips - reported_trips AS late_trips,
    count(early.trip_id) FILTER (early.earned IS DISTINCT FROM latest.earned) AS changed_trips,
    coalesce(sum(early.earned), 0) AS reported_revenue, coalesce(sum(latest.earned), 0) AS current_revenue
FROM latest LEFT JOIN latest_of_first_run early ON early.trip_id = latest.trip_id
GROUP BY latest.pickup_month
HAVING reported_trips > 0
