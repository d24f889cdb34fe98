WITH RECURSIVE links AS (
    SELECT a.trip_id, b.trip_id AS other
    FROM latest a JOIN latest b USING (vendor_id, pickup_location_id, dropoff_location_id)
    WHERE a.trip_id <> b.trip_id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 10000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 10000000
),
reach AS (
    FROM links
    UNION
    SELECT reach.trip_id, links.other FROM reach JOIN links ON links.trip_id = reach.other
),
grouped AS (
    SELECT reach.trip_id, min([pickup_datetime, dropoff_datetime]) AS earliest, count(*) AS group_size
    FROM reach JOIN latest ON latest.trip_id = other
    GROUP BY ALL
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    earliest[1] AS group_pickup, earliest[2] AS group_dropoff, group_size
FROM latest JOIN grouped USING (trip_id)
