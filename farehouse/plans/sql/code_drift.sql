WITH shares AS (
    SELECT column_name, date_trunc('month', ingestion_ts)::DATE AS loaded, code,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, loaded) AS part
    FROM records UNPIVOT INCLUDE NULLS (code FOR column_name IN (payment_type, ratecodeid, trip_type))
    GROUP BY column_name, loaded, code
),
steps AS (
    SELECT loaded AS load_month, lag(loaded) OVER (ORDER BY loaded) AS previous_month FROM shares GROUP BY loaded
),
compared AS (
    SELECT column_name, load_month, previous_month, code,
        max(part) FILTER (loaded = load_month) AS later, max(part) FILTER (loaded = previous_month) AS earlier
    FROM steps JOIN shares ON loaded IN (load_month, previous_month)
    WHERE previous_month IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, load_month, previous_month, sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS drift,
    count(*) - count(earlier) AS new_values, count(*) - count(later) AS vanished_values
FROM compared
GROUP BY ALL
