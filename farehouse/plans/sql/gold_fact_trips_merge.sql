SELECT trip_key, pickup_date_key, dropoff_date_key, pickup_location_key, dropoff_location_key, payment_type_key,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, total_amount, trip_duration_seconds, ingestion_ts, ingestion_date
FROM fact
