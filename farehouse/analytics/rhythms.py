"""Demand seasonality by zone: forecasting from day-of-week patterns and clustering by hour-of-day profile."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    dayofweek,
    explode,
    lit,
    sequence,
    try_divide,
    when,
    zip_with,
)

from farehouse.functions.measures import pickup_hour, sum_or_zero, trip_count
from farehouse.operators.scratch import materialize
from farehouse.reports.demand import daily_pickups

_ZONE_COLUMN = "pickup_location_id"
_HOURS = range(24)
_SEEDS = range(1, 21)


def forecast_demand(
    trips: DataFrame, start: date, days: int, weeks: int = 8, prior_weight: int = 100
) -> DataFrame:
    """Return forecast and actual pickups per zone for `days` days from `start`, forecasting from earlier trips only.

    Each zone's recent volume is split by weekday shares, which are shrunk towards the citywide shares to reduce noise
    in low-volume zones. Shrinkage is negligible for zones with far more than `prior_weight` recent trips per weekday.
    """
    day = col("pickup_date")
    daily = materialize(daily_pickups(trips).withColumn("weekday", dayofweek(day)))
    history = daily.where(day < lit(start))
    recent_total = sum_or_zero(
        when(day >= lit(start - timedelta(weeks=weeks)), col("trips"))
    )
    city_share = coalesce(
        try_divide("city_weekday", history.agg(recent_total).scalar()), lit(0.0)
    )
    share = (col("zone_weekday") + 7 * prior_weight * city_share) / (
        col("zone_total") + 7 * prior_weight
    )
    return (
        history.groupBy(_ZONE_COLUMN)
        .agg(recent_total.alias("zone_total"))
        .withColumn(
            "pickup_date",
            explode(sequence(lit(start), lit(start + timedelta(days - 1)))),
        )
        .withColumn("weekday", dayofweek(day))
        .join(
            history.groupBy(_ZONE_COLUMN, "weekday").agg(
                recent_total.alias("zone_weekday")
            ),
            [_ZONE_COLUMN, "weekday"],
            "left",
        )
        .join(
            history.groupBy("weekday").agg(recent_total.alias("city_weekday")),
            "weekday",
            "left",
        )
        .join(daily.drop("weekday"), [_ZONE_COLUMN, "pickup_date"], "left")
        .fillna(0)
        .select(
            _ZONE_COLUMN,
            day.alias("forecast_date"),
            col("trips").alias("actual_trips"),
            (col("zone_total") / weeks * share).alias("forecast_trips"),
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each profile a `cluster` with k-means, retrying with a new seed until no cluster is empty."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=1000, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means found no division into {num_clusters} non-empty clusters"
    )


def cluster_zone_profiles(
    trips: DataFrame, num_clusters: int = 4, least_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones by their hour-of-day pickup distribution. Each cluster's id is its lowest zone id."""
    hourly = (
        trips.dropna(subset=_ZONE_COLUMN)
        .groupBy(_ZONE_COLUMN, pickup_hour())
        .agg(trip_count())
    )
    shares = (
        sum_or_zero(when(col("pickup_hour") == hour, col("trips"))) / F.sum("trips")
        for hour in _HOURS
    )
    profiles = hourly.groupBy(_ZONE_COLUMN).agg(
        F.sum("trips").alias("trips"), array(*shares).alias("profile")
    )
    assigned = _assign_clusters(
        materialize(
            profiles.where(col("trips") >= least_trips).sortWithinPartitions(
                _ZONE_COLUMN
            )
        ),
        num_clusters,
    )
    centroids = assigned.groupBy("cluster").agg(
        F.min(_ZONE_COLUMN).alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return assigned.join(centroids, "cluster").select(
        _ZONE_COLUMN, "trips", "cluster_id", distance.alias("squared_distance")
    )
