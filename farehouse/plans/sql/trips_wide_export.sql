SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    borough AS pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, payment_type, pickup_month,
    isodow(pickup_date) >= 6 AS is_weekend, seconds AS trip_duration_seconds, trip_distance, total_amount
FROM placed
