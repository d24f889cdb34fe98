SELECT trip_key, pickup_date_key, pickup_location_key, dropoff_location_key, payment_type_key, total_amount,
    ingestion_ts
FROM fact
