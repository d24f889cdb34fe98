SELECT pickup_month, listed.borough AS borough_then, placed.borough AS borough_now, count(*) AS trips
FROM placed
ASOF LEFT JOIN zone_loads listed ON listed.location_id = pickup_location_id AND pickup_datetime >= listed.ingestion_ts
GROUP BY ALL
