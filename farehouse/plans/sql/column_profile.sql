WITH cells AS (
    SELECT column_name, delivered, number, if(isfinite(number), number, NULL) AS good
    -- The row that was not delivered keeps every column in the result of an empty table.
    FROM (SELECT *, true AS delivered FROM trip_records UNION ALL BY NAME SELECT NULL AS delivered)
    UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (COLUMNS('^(ratecodeid|extra|.*_(count|distance|amount|tax|fee|surcharge|type))$'))
    )
)
SELECT column_name, count(delivered) - count(number) AS null_count, count(number) - count(good) AS nonfinite_count,
    count(good) AS finite_count, count(*) FILTER (good < 0) AS negative_count, count(*) FILTER (good = 0) AS zero_count,
    count(DISTINCT good) AS distinct_count, min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value
FROM cells
GROUP BY ALL
