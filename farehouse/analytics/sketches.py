"""Approximate aggregations over large trip datasets using bounded-size sketches, plus stratified audit sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from farehouse.functions.keys import trip_id
from farehouse.functions.measures import (
    non_negative_or_null,
    pickup_date,
    pickup_hour,
    pickup_month,
    sum_or_zero,
    trip_count,
)
from farehouse.operators.frequent import frequent_items
from farehouse.operators.joins import join_null_safe
from farehouse.operators.tables import Table, TableSpec
from farehouse.reports.zones import ROUTE_KEY
from farehouse.schemas import TRIP_KEY
from farehouse.warehouse.silver import rename_key_columns

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

ROUTE_SKETCHES = TableSpec(
    "gold",
    "daily_route_sketches",
    "A HyperLogLog sketch of the routes served on each pickup date",
    {"pickup_date": "date", "routes": "binary"},
    cluster_by=("pickup_date",),
)


def _distinct_sketch(*columns: str) -> Column:
    # xxhash64 skips nulls, so include null flags to keep (null, 7) and (7, null) from colliding.
    return hll_sketch_agg(xxhash64(*columns, *map(isnull, columns)), HLL_PRECISION)


def estimate_distinct_trips(bronze: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct trips per pickup month, plus a grand total row with a null month."""
    monthly = rename_key_columns(bronze).groupBy(pickup_month())
    monthly = monthly.agg(
        count("*").alias("row_count"), _distinct_sketch(*TRIP_KEY).alias("sketch")
    )
    monthly = monthly.select(
        "pickup_month",
        "row_count",
        hll_sketch_estimate("sketch").alias("trips_estimate"),
    )
    # Each trip belongs to exactly one month, so the monthly estimates are additive.
    return monthly.union(
        monthly.select(
            lit(None), sum_or_zero("row_count"), sum_or_zero("trips_estimate")
        )
    )


def upsert_route_sketches(table: Table, trips: DataFrame) -> None:
    """Merge trips into the stored daily route sketches. Idempotent: reprocessing the same trips has no effect."""
    updates = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(pickup_date())
        .agg(_distinct_sketch(*ROUTE_KEY).alias("routes"))
    )
    table.overwrite(
        table.rows()
        .union(updates)
        .groupBy("pickup_date")
        .agg(hll_union_agg("routes").alias("routes"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, month, year and over all time by rolling up the daily sketches."""
    day = col("pickup_date")
    starts = {
        "day": day,
        "month": trunc(day, "month"),
        "year": trunc(day, "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "routes")
        .groupBy("period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("routes")).alias("routes_estimate"))
    )


def estimate_fare_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of `total_amount` per pickup zone, with a relative rank error of about 1 / accuracy."""
    quantiles = {"p50_total": 0.5, "p90_total": 0.9, "p99_total": 0.99}
    return (
        trips.where(non_negative_or_null("total_amount").isNotNull())
        .groupBy("pickup_location_id")
        .agg(
            trip_count(),
            percentile_approx("total_amount", list(quantiles.values()), accuracy).alias(
                "found"
            ),
        )
        .select(
            "pickup_location_id",
            "trips",
            *(col("found")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def find_frequent_routes(bronze: DataFrame, error: float = 0.0002) -> DataFrame:
    """Find the heavy hitters among (route, hour of day) combinations; see `frequent_items`."""
    df = (
        rename_key_columns(bronze)
        .dropna(subset=ROUTE_KEY)
        .select(*ROUTE_KEY, pickup_hour())
    )
    heavy_hitters = frequent_items(df, df.columns, error)
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "rows_estimate", "total": "total_rows"}
    )


def draw_audit_sample(trips: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Draw a sample stratified by pickup month and zone, taking the lowest trip ids and adding sampling weights.

    Trip ids are hashes, so the sample is pseudo-random but reproducible across runs.
    """
    stratum_key = ["pickup_month", "pickup_location_id"]
    df = trips.select(
        trip_id(*TRIP_KEY).alias("trip_id"), pickup_month(), "pickup_location_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(stratum_key)).orderBy("trip_id")
    )
    sample = (
        df.withColumn("place", row_number)
        .where(col("place") <= per_stratum)
        .drop("place")
    )
    stratum_sizes = df.groupBy(stratum_key).agg(count("*").alias("stratum_trips"))
    weight = col("stratum_trips") / least("stratum_trips", lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, stratum_key).withColumn(
        "weight", weight
    )
