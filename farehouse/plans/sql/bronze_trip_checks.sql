SELECT *, count(*) AS row_count
FROM (
    SELECT 'vendor' AS check_name, vendorid AS id_value FROM records
    UNION ALL BY NAME SELECT 'flag' AS check_name, store_and_fwd_flag AS text_value FROM records
    UNION ALL BY NAME SELECT 'rate_code' AS check_name, ratecodeid AS number_value FROM records
    UNION ALL BY NAME SELECT 'passenger_count' AS check_name, passenger_count AS number_value FROM records
    UNION ALL BY NAME
    SELECT 'passenger_not_positive' AS check_name, passenger_count AS number_value
    FROM records WHERE passenger_count <= 0
    UNION ALL BY NAME
    SELECT 'null_location' AS check_name, pulocationid AS id_value, dolocationid AS second_id_value
    FROM records WHERE pulocationid IS NULL OR dolocationid IS NULL
)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'bad_times' AS check_name, 0::BIGINT AS row_count
