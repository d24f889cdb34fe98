WITH verdicts AS (
    SELECT vendor_id, unnest(map_entries(MAP {
        'store_and_fwd_flag': nullif(store_and_fwd_flag, 'Unknown') NOT IN ('Y', 'y', 'N', 'n'),
        'ratecodeid': ratecodeid NOT IN (1, 2, 3, 4, 5, 6),
        'payment_type': payment_type NOT IN (1, 2, 3, 4),
        'trip_type': trip_type NOT IN (1, 2),
        'passenger_count': passenger_count < 0.5 OR passenger_count >= pow(2, 63),
        'trip_distance': trip_distance < 0,
        'congestion_surcharge': congestion_surcharge < 0,
        'cbd_congestion_fee': cbd_congestion_fee < 0,
        'total_amount': total_amount < 0
    })) AS verdict
    FROM latest
)
SELECT vendor_id, count(*) AS trips, verdict.key AS column_name,
    count(*) FILTER (verdict.value IS NULL) AS missing, count(*) FILTER (verdict.value) AS discarded
FROM verdicts
GROUP BY ALL
