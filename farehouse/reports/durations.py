"""Trip duration reports. Durations are in whole seconds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from farehouse.functions.measures import duration_seconds, trip_count
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.scratch import materialize
from farehouse.reports.zones import ROUTE_KEY
from farehouse.schemas import TRIP_KEY


def by_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the trip count and mean duration for each directed pair of zones in `zones`, with the zone names."""
    routes = trips.groupBy(ROUTE_KEY).agg(
        trip_count(), avg(duration_seconds()).alias("avg_duration_seconds")
    )
    zone_names = zones.select("location_id", "zone")
    for role in ("pickup", "dropoff"):
        routes = routes.join(
            zone_names.toDF(f"{role}_location_id", f"{role}_zone"),
            f"{role}_location_id",
        )
    return routes.select(
        *ROUTE_KEY, "pickup_zone", "dropoff_zone", "trips", "avg_duration_seconds"
    )


def percentiles_by_zone(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile, 99th percentile and maximum duration per pickup zone."""
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    durations = trips.withColumn("seconds", duration_seconds())
    return exact_percentiles(
        durations, ["pickup_location_id"], "seconds", percentiles
    ).withColumnRenamed("count", "trips")


def route_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Find trips whose duration is more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    seconds = col("trip_duration_seconds")
    q1 = col("q1_seconds")
    q3 = col("q3_seconds")
    durations = trips.where(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )
    durations = materialize(
        durations.select(*TRIP_KEY, duration_seconds().alias("trip_duration_seconds"))
    )
    quartiles = exact_percentiles(
        durations,
        ROUTE_KEY,
        "trip_duration_seconds",
        {"q1_seconds": 25, "q3_seconds": 75},
    )
    quartiles = materialize(quartiles.where(col("count") >= min_trips))
    margin = iqr_multiplier * (q3 - q1)
    return (
        durations.join(broadcast_if_small(quartiles, quartiles.count()), ROUTE_KEY)
        .where((seconds > q3 + margin) | (seconds < q1 - margin))
        .select(
            *TRIP_KEY,
            seconds,
            q1,
            q3,
            when(seconds > q3, "long").otherwise("short").alias("direction"),
        )
    )
