WITH trimmed AS (
    SELECT locationid AS location_id,
        regexp_replace(
            COLUMNS('^(borough|zone|service_zone)$'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS "\0"
    FROM waiting_zones
    WHERE locationid IS NOT NULL
),
listed AS (
    FROM trimmed
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY borough DESC NULLS LAST, "zone" DESC NULLS LAST, service_zone DESC NULLS LAST
    ) = 1
),
pickups AS (SELECT pickup_location_id AS location_id, count(*) AS trips FROM latest GROUP BY ALL)
SELECT location_id,
    CASE
        WHEN zones.location_id IS NULL THEN 'added'
        WHEN listed.location_id IS NULL THEN 'omitted'
        WHEN zones.borough IS DISTINCT FROM listed.borough THEN 'moved'
        WHEN zones."zone" IS DISTINCT FROM listed."zone" THEN 'renamed'
        WHEN zones.service_zone IS DISTINCT FROM listed.service_zone THEN 'relicensed'
    END AS change,
    zones.borough AS old_borough, listed.borough AS new_borough, zones."zone" AS old_zone, listed."zone" AS new_zone,
    zones.service_zone AS old_service_zone, listed.service_zone AS new_service_zone,
    coalesce(pickups.trips, 0) AS trips
FROM zones FULL JOIN listed USING (location_id) LEFT JOIN pickups USING (location_id)
WHERE change IS NOT NULL
