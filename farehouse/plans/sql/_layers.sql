WITH deliveries AS (
    SELECT 'current' AS feed, * FROM trip_records
    UNION ALL BY NAME
    SELECT 'archive' AS feed, * EXCLUDE (terminal_note) FROM trip_records_legacy
    UNION ALL BY NAME
    SELECT 'text' AS feed, store_and_fwd_flag, source_file, file_row, ingestion_ts,
        try_cast(regexp_extract(
            COLUMNS('^(vendorid|pulocationid|dolocationid)$'),
            '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t-\r\x{85}\p{Z}]*$', 1
        ) AS BIGINT) AS "\0",
        try_cast(regexp_extract(
            COLUMNS('^lpep_.*'),
            '^(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?$'
        ) AS TIMESTAMP) AS "\0",
        try_cast(regexp_extract(
            COLUMNS('^(ratecodeid|extra|.*_(count|distance|amount|tax|fee|surcharge|type))$'),
            '(?i)^[\t-\r\x{85}\p{Z}]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))[\t-\r\x{85}\p{Z}]*$', 1
        ) AS DOUBLE) AS "\0"
    FROM trip_records_text
),
checked_deliveries AS (
    SELECT *, list_filter([
        if(vendorid IS NULL, 'null_vendor', NULL),
        if(lpep_pickup_datetime <= lpep_dropoff_datetime, NULL, 'bad_times'),
        if(store_and_fwd_flag IN ('Y', 'y', 'N', 'n'), NULL, 'odd_flag'),
        if(ratecodeid IN (1, 2, 3, 4, 5, 6), NULL, 'unknown_rate'),
        if(pulocationid IS NULL OR dolocationid IS NULL, 'null_location', NULL),
        if(passenger_count <= 0, 'passenger_not_positive', NULL),
        if(total_amount < 0, 'negative_total', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM trip_records
),
bronze_of_all_feeds AS (
    SELECT
        md5(concat_ws('-',
            coalesce(vendorid::VARCHAR, 'None'),
            replace(strftime(lpep_pickup_datetime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
            replace(strftime(lpep_dropoff_datetime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
            coalesce(pulocationid::VARCHAR, 'None'),
            coalesce(dolocationid::VARCHAR, 'None')
        )) AS trip_id,
        * REPLACE (coalesce(nullif(store_and_fwd_flag, ''), 'Unknown') AS store_and_fwd_flag)
    FROM deliveries
    WHERE lpep_pickup_datetime <= lpep_dropoff_datetime
),
records_of_all_feeds AS (
    SELECT *,
        vendorid AS vendor_id, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        pickup_datetime::DATE AS pickup_date,
        date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds,
        ingestion_ts::DATE AS ingestion_date,
        ingestion_ts < TIMESTAMP '2025-01-01' AS in_first_run,
        coalesce(payment_type, 1) IN (1, 2) AND coalesce(total_amount, -1) < 0 AS is_refund,
        if(isfinite(total_amount) AND total_amount >= 0, total_amount, NULL) AS earned,
        coalesce(['Credit card', 'Cash', 'No charge', 'Dispute'][list_position([1, 2, 3, 4], payment_type)], 'Unknown')
            AS payment_label,
        row(store_and_fwd_flag, ratecodeid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
            tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
            congestion_surcharge, cbd_congestion_fee) AS content
    FROM bronze_of_all_feeds
),
records AS (FROM records_of_all_feeds WHERE feed = 'current'),
eligible AS (FROM records WHERE NOT is_refund),
latest AS (
    FROM eligible
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, source_file DESC, file_row DESC) = 1
),
latest_of_first_run AS (
    FROM eligible
    WHERE in_first_run
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, source_file DESC, file_row DESC) = 1
),
trips AS (
    SELECT
        * REPLACE (
            coalesce(['Yes', 'Yes', 'No', 'No'][list_position(['Y', 'y', 'N', 'n'], store_and_fwd_flag)], 'Unknown')
                AS store_and_fwd_flag,
            coalesce(['Street-hail', 'Dispatch'][list_position([1, 2], trip_type)], 'Unknown') AS trip_type,
            payment_label AS payment_type,
            if(heads > 0, heads, NULL) AS passenger_count,
            if(trip_distance < 0, NULL, trip_distance) AS trip_distance,
            if(congestion_surcharge < 0, NULL, congestion_surcharge) AS congestion_surcharge,
            if(cbd_congestion_fee < 0, NULL, cbd_congestion_fee) AS cbd_congestion_fee,
            if(total_amount < 0, NULL, total_amount) AS total_amount
        ),
        coalesce(
            ['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare', 'Group ride']
                [list_position([1, 2, 3, 4, 5, 6], ratecodeid)],
            'Unknown'
        ) AS rate_code,
        if(heads IS NULL, if(passenger_count IS NULL, 'missing', 'invalid'),
            if(heads < 0 OR heads > 6, 'out_of_range', if(heads = 0, 'zero_reported', 'valid'))
        ) AS passenger_count_status
    FROM (SELECT *, try_cast(round(passenger_count) AS BIGINT) AS heads FROM latest)
),
zone_file_fields AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM zone_file_lines
    WHERE length(written) = 4 AND array_to_string(written, ',') = line_text
),
zone_file_values AS (
    SELECT list_transform(written, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM zone_file_fields
),
waiting_zones AS (
    SELECT try_cast(fields[1] AS BIGINT) AS locationid, fields[2] AS borough, fields[3] AS "zone",
        fields[4] AS service_zone
    FROM zone_file_values
    WHERE fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND locationid IS NOT NULL)
),
zone_rows AS (
    SELECT DISTINCT locationid AS location_id,
        regexp_replace(
            COLUMNS('^(borough|zone|service_zone)$'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS "\0",
        ingestion_ts
    FROM zone_lookup
),
zone_loads AS (
    FROM zone_rows
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, ingestion_ts
        ORDER BY borough DESC NULLS LAST, "zone" DESC NULLS LAST, service_zone DESC NULLS LAST
    ) = 1
),
zones AS (FROM zone_loads QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY location_id)),
-- FarmHash Fingerprint64 in 128-bit arithmetic, for ids of up to three characters.
zone_keys AS (
    SELECT location_id, location_id::VARCHAR AS digits, 18446744073709551616::UHUGEINT AS modulus,
        11160318154034397263::UHUGEINT AS k2, 14097894508562428199::UHUGEINT AS k0,
        xor(
            (ascii(digits) + 256 * ascii(digits[length(digits) // 2 + 1]))::UHUGEINT * k2,
            (length(digits) + 4 * ascii(digits[-1]))::UHUGEINT * k0
        ) % modulus AS mixed,
        (xor(mixed, mixed >> 47::UHUGEINT) * k2 % modulus)::HUGEINT AS unsigned,
        if(unsigned > 9223372036854775807, unsigned - modulus::HUGEINT, unsigned)::VARCHAR AS location_key
    FROM zones
),
payment_keys(payment_type, payment_key) AS (
    VALUES ('Credit card', -6019165086441587441), ('Cash', 6114303896073408804), ('No charge', 8052289079873115485),
        ('Dispute', 2440136315930212595), ('Unknown', -6482170134059571572)
),
placed AS (
    SELECT trips.*, origin.borough, origin."zone" AS pickup_zone,
        destination.borough AS dropoff_borough, destination."zone" AS dropoff_zone
    FROM trips
    LEFT JOIN zones origin ON origin.location_id = pickup_location_id
    LEFT JOIN zones destination ON destination.location_id = dropoff_location_id
),
fact AS (
    SELECT *, trip_id AS trip_key, seconds AS trip_duration_seconds,
        strftime(pickup_datetime, '%Y%m%d')::BIGINT AS pickup_date_key,
        strftime(dropoff_datetime, '%Y%m%d')::BIGINT AS dropoff_date_key,
        (SELECT location_key FROM zone_keys WHERE location_id = pickup_location_id) AS pickup_location_key,
        (SELECT location_key FROM zone_keys WHERE location_id = dropoff_location_id) AS dropoff_location_key,
        payment_key AS payment_type_key
    FROM trips JOIN payment_keys USING (payment_type)
)
