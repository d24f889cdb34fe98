SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
    sum(seconds)::BIGINT AS busy_seconds
FROM latest
GROUP BY ALL
