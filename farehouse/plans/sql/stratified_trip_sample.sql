SELECT trip_id, pickup_month, pickup_location_id, count(*) OVER stratum AS stratum_trips,
    stratum_trips / least(stratum_trips, 5) AS weight
FROM latest
WINDOW stratum AS (PARTITION BY pickup_month, pickup_location_id)
QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= 5
