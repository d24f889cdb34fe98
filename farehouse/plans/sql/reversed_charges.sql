SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount,
    ingestion_ts, count(*) AS reversal_rows, max(reversal_ts) AS last_reversal_ts
FROM latest JOIN (SELECT trip_id, total_amount AS reversed, ingestion_ts AS reversal_ts FROM records) USING (trip_id)
WHERE earned > 0 AND reversed = -earned
GROUP BY ALL
