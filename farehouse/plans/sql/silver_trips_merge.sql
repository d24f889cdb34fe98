SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code,
    pickup_location_id, dropoff_location_id, passenger_count, passenger_count_status, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
    cbd_congestion_fee, total_amount, payment_type, trip_type, ingestion_ts, ingestion_date
FROM trips
