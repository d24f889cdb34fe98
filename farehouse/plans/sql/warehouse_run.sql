WITH stored AS (
    SELECT 'bronze_trips' AS table_name, in_first_run AS after_first, true AS after_second, ingestion_ts, earned
    FROM records
    UNION ALL SELECT unnest(['silver_trips', 'fact_trips']), true, false, ingestion_ts, earned FROM latest_of_first_run
    UNION ALL SELECT unnest(['silver_trips', 'fact_trips']), false, true, ingestion_ts, earned FROM latest
    UNION ALL SELECT 'bronze_zones', ingestion_ts < '2025-01-01', true, ingestion_ts, NULL FROM zone_lookup
    UNION ALL
    SELECT unnest(['silver_zones', 'dim_locations']), ingestion_ts < '2025-01-01', true, ingestion_ts, NULL
    FROM zone_rows
    UNION ALL
    SELECT 'dim_payments', bool_or(early), true, NULL, NULL
    FROM (SELECT payment_label, true AS early FROM latest_of_first_run UNION SELECT payment_label, false FROM latest)
    GROUP BY payment_label
    UNION ALL
    SELECT 'dim_date', bool_or(in_first_run), true, NULL, NULL
    FROM (SELECT unnest([pickup_date, dropoff_datetime::DATE]) AS d, in_first_run FROM eligible)
    GROUP BY d
),
measured AS (
    SELECT run_no, unnest(['bronze_trips', 'bronze_zones', 'silver_trips', 'silver_zones',
        'dim_locations', 'dim_payments', 'dim_date', 'fact_trips']) AS table_name
    FROM range(1, 4) AS runs(run_no)
)
SELECT run_no, measured.table_name, count(stored.table_name) AS row_count, max(ingestion_ts) AS high_water_mark,
    if(measured.table_name LIKE '%trips', coalesce(sum(earned), 0), NULL) AS revenue
FROM measured
LEFT JOIN stored ON stored.table_name = measured.table_name AND if(run_no = 1, after_first, after_second)
GROUP BY run_no, measured.table_name
