SELECT
    CASE WHEN payment_type IS NULL THEN 'missing' WHEN payment_type IN (1, 2) THEN 'card_or_cash' ELSE 'other' END
        AS payment_class,
    CASE WHEN total_amount IS NULL THEN 'missing' WHEN total_amount < 0 THEN 'negative' ELSE 'other' END AS total_class,
    is_refund AS dropped, count(*) AS row_count, count(DISTINCT trip_id) AS trips,
    count(DISTINCT trip_id) FILTER (trip_id NOT IN (SELECT trip_id FROM eligible)) AS lost_trips
FROM records
GROUP BY payment_class, total_class, dropped
