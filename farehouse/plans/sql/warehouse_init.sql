SELECT layer, table_name, column_count::BIGINT AS column_count, 0::BIGINT AS row_count
FROM (
    VALUES ('bronze', 'bronze_trips', 25), ('bronze', 'bronze_zones', 5),
        ('silver', 'silver_trips', 24), ('silver', 'silver_zones', 5),
        ('gold', 'dim_locations', 6), ('gold', 'dim_payments', 2), ('gold', 'dim_date', 11), ('gold', 'fact_trips', 19)
) AS declared(layer, table_name, column_count)
