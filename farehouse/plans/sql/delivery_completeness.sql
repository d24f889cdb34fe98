SELECT source_file, ingestion_ts, count(*) AS row_count, min(file_row) AS first_row, max(file_row) AS last_row,
    last_row - first_row + 1 - count(DISTINCT file_row) AS missing_rows,
    row_count - count(DISTINCT file_row) AS repeated_rows
FROM trip_records
GROUP BY source_file, ingestion_ts
