SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    earned AS amount, ingestion_ts AS charge_ts, reversal_ts
FROM records JOIN (SELECT trip_id, total_amount AS reversed, ingestion_ts AS reversal_ts FROM records) USING (trip_id)
WHERE earned > 0 AND reversed = -earned
    AND reversal_ts BETWEEN ingestion_ts - INTERVAL 90 DAY AND ingestion_ts + INTERVAL 90 DAY
