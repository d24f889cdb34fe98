WITH journeys AS (
    SELECT early.ingestion_date AS was, latest.ingestion_date AS went
    FROM latest LEFT JOIN latest_of_first_run early USING (trip_id)
)
SELECT d AS ingestion_date,
    count(*) FILTER (was = d) AS rows_before,
    count(*) FILTER (went = d) AS rows_after,
    count(*) FILTER (was = d AND went <> d) AS moved_out,
    count(*) FILTER (went = d AND was <> d) AS moved_in,
    count(*) FILTER (was IS NULL) AS inserted
FROM (SELECT *, unnest(list_distinct([was, went])) AS d FROM journeys)
GROUP BY d
