SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    CASE WHEN feed = 'current' THEN 'kept' WHEN bool_or(feed = 'current') OVER trip THEN 'updated' ELSE 'inserted' END
        AS "action",
    ingestion_ts, tip_amount, if(total_amount < 0, NULL, total_amount) AS total_amount
FROM records_of_all_feeds
WHERE feed IN ('current', 'archive') AND NOT is_refund
WINDOW trip AS (PARTITION BY trip_id)
QUALIFY bool_or(feed = 'archive') OVER trip
    AND row_number() OVER (trip ORDER BY ingestion_ts DESC, feed = 'current' DESC, source_file DESC, file_row DESC) = 1
