SELECT least(floor(trip_distance), 20)::BIGINT AS miles_from, trip_type, count(*) AS trips,
    count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM trips
WHERE payment_type = 'Credit card' AND fare_amount > 0 AND tip_amount >= 0
    AND isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(trip_distance)
GROUP BY ALL
