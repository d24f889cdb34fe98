SELECT payment_key, payment_type
FROM payment_keys
WHERE payment_type IN (SELECT payment_label FROM latest UNION SELECT payment_label FROM latest_of_first_run)
