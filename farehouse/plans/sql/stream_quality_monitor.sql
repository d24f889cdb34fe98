SELECT (last_thursday - days_back)::TIMESTAMP AS window_start, vendorid AS vendor_id, count(*) AS row_count,
    count(*) FILTER ((lpep_pickup_datetime <= lpep_dropoff_datetime) IS NOT TRUE) AS bad_times,
    count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS null_location,
    count(*) - count(passenger_count) AS null_passengers
FROM (
    SELECT *, ingestion_ts::DATE - ((isodow(ingestion_ts) + 3) % 7)::INTEGER AS last_thursday,
        unnest([0, 7, 14, 21]) AS days_back
    FROM trip_records
)
GROUP BY ALL
