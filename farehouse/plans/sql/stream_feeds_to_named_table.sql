SELECT * EXCLUDE (feed, source_file, file_row, ingestion_ts) FROM bronze_of_all_feeds
