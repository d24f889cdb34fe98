SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d) AS "year", quarter(d) AS "quarter",
    month(d) AS "month", monthname(d) AS month_name, strftime(d, '%U')::BIGINT AS week_of_year, day(d) AS day_of_month,
    dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT pickup_date AS d FROM eligible UNION SELECT dropoff_datetime::DATE FROM eligible)
