WITH loads AS (
    SELECT ingestion_ts AS stamp, lag(ingestion_ts, 1, TIMESTAMP '1970-01-01') OVER (ORDER BY ingestion_ts) AS mark
    FROM eligible
    GROUP BY ingestion_ts
),
sized AS (
    SELECT *,
        (SELECT count(*) FROM eligible WHERE ingestion_ts BETWEEN mark AND stamp) AS rows_selected,
        (SELECT count(DISTINCT trip_id) FROM eligible WHERE ingestion_ts < stamp) AS trips_before,
        (SELECT count(DISTINCT trip_id) FROM eligible WHERE ingestion_ts = stamp) AS trips_brought,
        (SELECT count(DISTINCT trip_id) FROM eligible WHERE ingestion_ts <= stamp) AS trips_after
    FROM loads
)
SELECT stamp AS ingestion_ts, mark AS mark_before, rows_selected, trips_after - trips_before AS inserted,
    trips_brought - inserted AS updated, trips_after
FROM sized
