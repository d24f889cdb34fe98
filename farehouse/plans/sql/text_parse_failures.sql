WITH cells AS (
    SELECT source_file, column_name, written,
        regexp_replace(written, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare,
        CASE
            WHEN column_name IN ('vendorid', 'pulocationid', 'dolocationid')
                THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS BIGINT) IS NOT NULL
            WHEN column_name LIKE 'lpep%'
                THEN regexp_full_match(written, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?')
                    AND written NOT LIKE '0000%' AND try_cast(written AS TIMESTAMP) IS NOT NULL
            ELSE regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
        END AS readable
    FROM trip_records_text UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (COLUMNS(* EXCLUDE (store_and_fwd_flag, source_file, file_row, ingestion_ts)))
    )
)
SELECT source_file, column_name,
    count(*) - count(written) AS missing,
    count(written) FILTER (readable) AS parsed,
    count(written) FILTER (NOT readable) AS failed,
    max(length(written)) FILTER (NOT readable) AS longest_failed
FROM cells
GROUP BY ALL
