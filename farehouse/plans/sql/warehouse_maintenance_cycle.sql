WITH remaining AS (
    FROM eligible
    WHERE date_trunc('month', ingestion_ts) <> DATE '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, source_file DESC, file_row DESC) = 1
),
staged AS (
    SELECT unnest(['loaded', 'compacted']) AS stage, pickup_month, earned FROM latest
    UNION ALL
    SELECT unnest(['withdrawn', 'rerun']), pickup_month, earned FROM remaining
)
SELECT stage, unnest(['silver_trips', 'fact_trips', 'daily_summary']) AS table_name, pickup_month,
    count(*) AS trips, coalesce(sum(earned), 0) AS revenue
FROM staged
GROUP BY stage, pickup_month
