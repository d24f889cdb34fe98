WITH loads AS (
    SELECT ingestion_ts, fault, count(*) AS row_count, count(*) FILTER (fault IN faults) AS faulty_rows
    FROM checked_deliveries, unnest([
        'null_vendor', 'bad_times', 'odd_flag', 'unknown_rate', 'null_location', 'passenger_not_positive',
        'negative_total'
    ]) AS named(fault)
    GROUP BY ALL
),
compared AS (
    SELECT this.*, this.faulty_rows / this.row_count AS rate,
        sum(earlier.faulty_rows) / sum(earlier.row_count) AS earlier_rate,
        (this.faulty_rows + sum(earlier.faulty_rows)) / (this.row_count + sum(earlier.row_count)) AS pooled,
        1 / this.row_count + 1 / sum(earlier.row_count) AS scale
    FROM loads this JOIN loads earlier ON earlier.fault = this.fault AND earlier.ingestion_ts < this.ingestion_ts
    GROUP BY this.ingestion_ts, this.fault, this.row_count, this.faulty_rows
)
SELECT * EXCLUDE (pooled, scale),
    (rate - earlier_rate) / nullif(sqrt(pooled * (1 - pooled) * scale), 0) AS score,
    (score >= 4) IS TRUE AS is_alert
FROM compared
