SELECT pickup_date, count(*) AS trips,
    count(*) FILTER (passenger_count_status = 'valid') AS "valid",
    count(*) FILTER (passenger_count_status = 'missing') AS missing,
    count(*) FILTER (passenger_count_status = 'invalid') AS invalid,
    count(*) FILTER (passenger_count_status = 'zero_reported') AS zero_reported,
    count(*) FILTER (passenger_count_status = 'out_of_range') AS out_of_range,
    "valid" / count(*) AS valid_rate, avg(passenger_count) FILTER (passenger_count <= 6) AS avg_passengers
FROM trips
GROUP BY pickup_date
