SELECT check_name, locationid, count(*) AS row_count
FROM (
    SELECT 'null_id' AS check_name, locationid FROM zone_lookup WHERE locationid IS NULL
    UNION ALL
    SELECT 'untrimmed_' || field, locationid
    FROM zone_lookup UNPIVOT (written FOR field IN (borough, "zone", service_zone))
    WHERE regexp_matches(written, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')
)
GROUP BY ALL
