"""Revenue, fare and tip reports. Revenue is the sum of finite, non-negative total amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    floor,
    grouping,
    inline,
    least,
    lit,
    quarter,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from farehouse.functions.codes import CARD
from farehouse.functions.measures import (
    non_negative_or_null,
    finite_or_null,
    pickup_date,
    pickup_month,
    revenue,
    sum_or_zero,
    sum_columns,
    trip_count,
)
from farehouse.functions.times import is_weekend
from farehouse.operators.scratch import materialize
from farehouse.reports.zones import ROUTE_KEY, with_borough
from farehouse.warehouse.gold import Star
from farehouse.warehouse.silver import current_zones

FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
)


def by_month_and_borough(star: Star) -> DataFrame:
    """Aggregate trip count, revenue and average distance by pickup month and pickup borough."""
    distance = non_negative_or_null("trip_distance")
    boroughs = current_zones(star.locations).select(
        col("location_key").alias("pickup_location_key"), "borough"
    )
    year = expr("pickup_date_key DIV 10000 AS year")
    month = expr("pickup_date_key DIV 100 % 100 AS month")
    return (
        star.fact.groupBy(year, month, "pickup_location_key")
        .agg(
            trip_count(),
            revenue(),
            F.sum(distance).alias("miles"),
            count(distance).alias("measured"),
        )
        .join(boroughs, "pickup_location_key", "left")
        .groupBy("year", "month", "borough")
        .agg(
            *sum_columns("trips", "revenue"),
            try_divide(F.sum("miles"), F.sum("measured")).alias("avg_distance"),
        )
    )


def by_payment_and_weekend(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by payment type, with each type's share of weekday or weekend revenue."""
    totals = trips.groupBy(
        "payment_type", is_weekend("pickup_datetime").alias("is_weekend")
    ).agg(
        trip_count(),
        revenue(),
        sum_or_zero(non_negative_or_null("tip_amount")).alias("tips"),
        avg(non_negative_or_null("total_amount")).alias("avg_total"),
    )
    return totals.withColumn(
        "revenue_share",
        try_divide("revenue", F.sum("revenue").over(Window.partitionBy("is_weekend"))),
    )


def rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up totals by month, quarter, year and all time, both per pickup borough and across all boroughs."""
    monthly = trips.groupBy(pickup_month(), "pickup_location_id").agg(
        trip_count(), revenue()
    )
    date_parts = {"year": F.year, "quarter": quarter, "month": F.month}
    levels = [list(date_parts)[:depth] for depth in range(len(date_parts) + 1)]
    period = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(date_parts)), lit("all")
    )
    return (
        with_borough(monthly, zones)
        .withColumns(
            {
                name: extract("pickup_month").cast("bigint")
                for name, extract in date_parts.items()
            }
        )
        .groupingSets(
            [*levels, *([*level, "borough"] for level in levels)],
            *date_parts,
            "borough",
        )
        .agg(
            period.alias("period"),
            (grouping("borough") == 1).alias("all_boroughs"),
            *sum_columns("trips", "revenue"),
            count_distinct("pickup_location_id").alias("active_zones"),
        )
        .select(
            "period",
            *date_parts,
            "all_boroughs",
            "borough",
            "trips",
            "revenue",
            "active_zones",
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute trips and revenue for every date in the pickup range, with a 7-day moving average and YTD totals."""
    daily = materialize(trips.groupBy(pickup_date()).agg(trip_count(), revenue()))
    date_range = daily.agg(
        sequence(F.min("pickup_date"), F.max("pickup_date")).alias("dates")
    )
    moving_avg = (
        daily.select(
            explode(sequence("pickup_date", date_add("pickup_date", 6))).alias(
                "pickup_date"
            ),
            "revenue",
        )
        .groupBy("pickup_date")
        .agg((F.sum("revenue") / 7).alias("avg_revenue_7d"))
    )
    year_to_date = Window.partitionBy(F.year("pickup_date")).orderBy("pickup_date")
    return (
        date_range.select(explode("dates").alias("pickup_date"))
        .join(daily, "pickup_date", "left")
        .join(moving_avg, "pickup_date", "left")
        .fillna(0)
        .withColumns(
            {
                f"ytd_{name}": F.sum(name).over(year_to_date)
                for name in ("trips", "revenue")
            }
        )
    )


def components_by_rate(trips: DataFrame) -> DataFrame:
    """Aggregate charged trips, charged amount and refunded amount by month, rate code and fare component."""

    def aggregate_component(name: str) -> Column:
        amount = finite_or_null(col(name))
        return struct(
            lit(name).alias("component"),
            count_if(amount > 0).alias("charged_trips"),
            sum_or_zero(when(amount > 0, amount)).alias("charged_amount"),
            sum_or_zero(when(amount < 0, amount)).alias("refunded_amount"),
        )

    return (
        trips.groupBy(pickup_month(), "rate_code")
        .agg(array(*map(aggregate_component, FARE_COMPONENTS)).alias("components"))
        .select("pickup_month", "rate_code", inline("components"))
    )


def tips_by_distance(trips: DataFrame, max_bucket: int = 20) -> DataFrame:
    """Compute card tip frequency and rate by trip type and one-mile bucket; `max_bucket` includes all longer trips."""
    distance_bucket = floor(least("trip_distance", lit(max_bucket))).alias("miles_from")
    return (
        trips.where(
            (col("payment_type") == CARD) & (finite_or_null(col("fare_amount")) > 0)
        )
        .where(
            non_negative_or_null("tip_amount").isNotNull()
            & non_negative_or_null("trip_distance").isNotNull()
        )
        .groupBy(distance_bucket, "trip_type")
        .agg(
            trip_count(),
            avg((col("tip_amount") > 0).cast("int")).alias("tipped_share"),
            (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        )
    )


def top_routes(trips: DataFrame, zones: DataFrame, top: int = 5) -> DataFrame:
    """Return the top routes by trip count for each month and pickup borough, with their revenue."""
    routes = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(pickup_month(), *ROUTE_KEY)
        .agg(trip_count(), revenue())
    )
    rank_window = Window.partitionBy("pickup_month", "borough").orderBy(
        desc("trips"), *ROUTE_KEY
    )
    return (
        with_borough(routes, zones)
        .withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= top)
        .select(
            "pickup_month",
            "borough",
            col("route_rank").cast("bigint"),
            *ROUTE_KEY,
            "trips",
            "revenue",
        )
    )
