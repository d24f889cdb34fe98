SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS period,
    y AS "year", q AS "quarter", m AS "month", grouping(borough) = 1 AS all_boroughs, borough, count(*) AS trips,
    coalesce(sum(earned), 0) AS revenue, count(DISTINCT pickup_location_id) AS active_zones
FROM (SELECT *, year(pickup_date) AS y, quarter(pickup_date) AS q, month(pickup_date) AS m FROM placed)
GROUP BY ROLLUP (y, q, m), ROLLUP (borough)
HAVING count(*) > 0
