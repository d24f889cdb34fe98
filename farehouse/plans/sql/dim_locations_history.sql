WITH changes AS (
    FROM zone_loads
    QUALIFY [borough, "zone", service_zone]
        IS DISTINCT FROM lag([borough, "zone", service_zone]) OVER (PARTITION BY location_id ORDER BY ingestion_ts)
)
SELECT * EXCLUDE (ingestion_ts), row_number() OVER in_order AS version_no, ingestion_ts AS valid_from,
    lead(ingestion_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY location_id ORDER BY ingestion_ts)
