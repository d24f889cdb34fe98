"""Trip flows between boroughs and zones, and wait times from a dropoff to the next pickup in the same zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    equal_null,
    hour,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from farehouse.functions.measures import sum_or_zero, sum_columns, trip_count
from farehouse.functions.times import SECOND, from_micros, to_micros, slot
from farehouse.operators.timeline import match_next_offer
from farehouse.reports.zones import ROUTE_KEY, with_borough


def _explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Return one (location_id, time, is_pickup) row per pickup and dropoff with a non-null zone ID."""
    endpoints = (
        struct(
            col(f"{endpoint}_location_id").alias("location_id"),
            col(f"{endpoint}_datetime").alias("time"),
            lit(endpoint == "pickup").alias("is_pickup"),
        )
        for endpoint in ("pickup", "dropoff")
    )
    return trips.select(inline(array(*endpoints))).dropna(subset="location_id")


def borough_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per borough pair, with the share of the origin's trips and the reverse-direction count."""
    routes = trips.groupBy(ROUTE_KEY).agg(trip_count())
    for endpoint in ("pickup", "dropoff"):
        routes = with_borough(routes, zones, endpoint, f"{endpoint}_borough")
    pair_total = F.sum("trips").over(
        Window.partitionBy(sort_array(array("pickup_borough", "dropoff_borough")))
    )
    is_same_borough = equal_null("pickup_borough", "dropoff_borough")
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(*sum_columns("trips"))
        .withColumn(
            "origin_share",
            col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough")),
        )
        .withColumn(
            "return_trips",
            when(is_same_borough, col("trips")).otherwise(pair_total - col("trips")),
        )
    )


def daily_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and date, with a month-to-date running total."""
    month_to_date = Window.partitionBy(
        "location_id", trunc("flow_date", "month")
    ).orderBy("flow_date")
    return (
        _explode_trip_endpoints(trips)
        .groupBy("location_id", to_date("time").alias("flow_date"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("month_to_date_inflow", F.sum("net_inflow").over(month_to_date))
    )


def waits_after_dropoff(trips: DataFrame, max_wait_seconds: int = 3600) -> DataFrame:
    """Count dropoffs with a pickup within `max_wait_seconds` per zone and hour, and average the whole-second waits."""
    events = _explode_trip_endpoints(trips).select(
        "location_id",
        to_micros(col("time")).alias("instant"),
        col("is_pickup").alias("is_offer"),
    )
    matched = when(col("wait").isNotNull(), col("requests"))
    return (
        match_next_offer(events, "location_id", (max_wait_seconds + 1) * SECOND)
        .groupBy(
            "location_id",
            hour(from_micros(col("instant"))).cast("bigint").alias("dropoff_hour"),
        )
        .agg(
            F.sum("requests").alias("dropoffs"),
            sum_or_zero(matched).alias("matched"),
            (F.sum(slot(col("wait"), SECOND) * matched) / F.sum(matched)).alias(
                "avg_wait_seconds"
            ),
        )
    )
