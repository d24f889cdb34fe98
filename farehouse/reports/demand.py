"""Demand reports: pickups by time and location, and passenger counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    desc,
    explode,
    expr,
    lag,
    rank,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
)

from farehouse.functions.codes import PASSENGER_STATUSES
from farehouse.functions.measures import (
    pickup_date,
    pickup_hour,
    pickup_month,
    sum_columns,
    trip_count,
)
from farehouse.functions.times import DAY, from_micros, to_micros
from farehouse.operators.joins import join_null_safe
from farehouse.operators.scratch import materialize
from farehouse.operators.timeline import peak_overlaps
from farehouse.reports.zones import with_borough


def passenger_quality_by_day(trips: DataFrame) -> DataFrame:
    """Count trips by passenger count status and average the valid passenger counts, per pickup date."""
    status = col("passenger_count_status")
    return trips.groupBy(pickup_date()).agg(
        trip_count(),
        *(count_if(status == name).alias(name) for name in PASSENGER_STATUSES),
        (count_if(status == "valid") / count("*")).alias("valid_rate"),
        avg(when(status == "valid", col("passenger_count"))).alias("avg_passengers"),
    )


def by_historical_and_current_borough(
    trips: DataFrame, zone_versions: DataFrame
) -> DataFrame:
    """Count monthly trips by the pickup zone's borough as of pickup time and by its current borough.

    `zone_versions` comes from `history.zone_history`; its validity periods do not overlap, so each trip matches at
    most one version.
    """
    pickup_ts = col("pickup_datetime")
    periods = zone_versions.select(
        "location_id", "valid_from", "valid_to", col("borough").alias("borough_then")
    )
    join_condition = (
        (col("pickup_location_id") == col("location_id"))
        & (col("valid_from") <= pickup_ts)
        & (col("valid_to").isNull() | (pickup_ts < col("valid_to")))
    )
    grouped = trips.join(periods, join_condition, "left").groupBy(
        pickup_month(), "pickup_location_id", "borough_then"
    )
    zone_counts = with_borough(
        grouped.agg(trip_count()), zone_versions.where("is_current"), name="borough_now"
    )
    return zone_counts.groupBy("pickup_month", "borough_then", "borough_now").agg(
        *sum_columns("trips")
    )


def zone_growth(trips: DataFrame) -> DataFrame:
    """Compute each pickup zone's monthly trip count, month-over-month growth, rank and cumulative share."""
    zone_window = Window.partitionBy("pickup_location_id").orderBy("pickup_month")
    month_window = Window.partitionBy("pickup_month")
    rank_window = month_window.orderBy(desc("trips"))
    is_consecutive_month = lag("pickup_month").over(zone_window) == add_months(
        "pickup_month", -1
    )
    return (
        trips.dropna(subset="pickup_location_id")
        .groupBy(pickup_month(), "pickup_location_id")
        .agg(trip_count())
        .withColumn(
            "previous_trips",
            when(is_consecutive_month, lag("trips").over(zone_window)).otherwise(0),
        )
        .withColumns(
            {
                "growth_factor": try_divide("trips", "previous_trips"),
                "month_rank": rank().over(rank_window).cast("bigint"),
                "cumulative_share": F.sum("trips").over(rank_window)
                / F.sum("trips").over(month_window),
            }
        )
    )


def weekly_pattern(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's pickups for all 168 hours of the week, as a total, an average per date and a share."""
    hourly = trips.groupBy("pickup_location_id", pickup_date(), pickup_hour()).agg(
        trip_count()
    )
    hourly = materialize(
        with_borough(hourly, zones)
        .groupBy("borough", "pickup_date", "pickup_hour")
        .agg(*sum_columns("trips"))
        .withColumn("day_of_week", dayofweek("pickup_date").cast("bigint"))
    )
    grid_keys = ["borough", "day_of_week", "pickup_hour"]
    grid = (
        hourly.groupBy("borough")
        .agg(F.sum("trips").alias("borough_trips"))
        .withColumn("day_of_week", explode(expr("sequence(1L, 7L)")))
        .withColumn("pickup_hour", explode(expr("sequence(0L, 23L)")))
    )
    date_counts = hourly.groupBy("day_of_week").agg(
        count_distinct("pickup_date").alias("dates")
    )
    return (
        join_null_safe(
            grid,
            hourly.groupBy(grid_keys).agg(*sum_columns("trips")),
            grid_keys,
            "left",
        )
        .fillna(0, "trips")
        .join(date_counts, "day_of_week", "left")
        .selectExpr(
            *grid_keys,
            "trips",
            "trips / dates AS avg_trips",
            "trips / borough_trips AS borough_share",
        )
    )


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone and date, excluding null zone ids."""
    return (
        trips.dropna(subset="pickup_location_id")
        .groupBy("pickup_location_id", pickup_date())
        .agg(trip_count())
    )


def detect_spikes(
    trips: DataFrame, lookback_weeks: int = 4, min_score: float = 3.0
) -> DataFrame:
    """Find zones and dates whose pickups far exceed the average for the same weekday in the preceding weeks."""
    weekday_window = Window.partitionBy("pickup_location_id", dayofweek("pickup_date"))
    lookback_window = weekday_window.orderBy(unix_date("pickup_date")).rangeBetween(
        -7 * lookback_weeks, -7
    )
    expected = col("expected_trips")
    return (
        daily_pickups(trips)
        .withColumn(
            "expected_trips", F.sum("trips").over(lookback_window) / lookback_weeks
        )
        .withColumn("score", (col("trips") - expected) / sqrt(expected + 1))
        .where(col("score") >= min_score)
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Find each pickup date's peak number of concurrent trips, measured at its pickups, and when it first occurred."""
    intervals = trips.where("pickup_datetime < dropoff_datetime").select(
        to_micros(col("pickup_datetime")).alias("start"),
        to_micros(col("dropoff_datetime")).alias("end"),
    )
    peak_at = from_micros(col("instant"))
    peaks = peak_overlaps(intervals, DAY).select(
        to_date(peak_at), "started", "peak", peak_at
    )
    return peaks.toDF("pickup_date", "trips", "peak_trips", "peak_at")
