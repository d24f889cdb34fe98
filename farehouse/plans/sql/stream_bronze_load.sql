SELECT source_file, ingestion_ts, count(trip_id) AS bronze_rows, landed - count(trip_id) AS rejected_rows,
    count(DISTINCT trip_id) AS trips
FROM (SELECT source_file, ingestion_ts, count(*) AS landed FROM trip_records GROUP BY ALL)
LEFT JOIN records USING (source_file, ingestion_ts)
GROUP BY source_file, ingestion_ts, landed
