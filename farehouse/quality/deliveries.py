"""Delivery audits: row count reconciliation, duplicate files and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    months_between,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from farehouse.functions.measures import pickup_month, sum_columns, trip_count
from farehouse.functions.times import month_start
from farehouse.operators.scratch import materialize
from farehouse.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIP_KEY_BY_TIME
from farehouse.warehouse import silver
from farehouse.warehouse.bronze import filter_accepted, has_valid_times

DELIVERY_KEY = ["source_file", "ingestion_ts"]


def reconcile_row_counts(deliveries: DataFrame) -> DataFrame:
    """Count each delivery's rows by outcome: rejected by bronze, dropped as refund, current in silver or superseded."""
    landed = deliveries.groupBy(DELIVERY_KEY).agg(
        count("*").alias("landed_rows"),
        count_if(~has_valid_times()).alias("rejected_rows"),
        count_if(has_valid_times() & silver.is_refund()).alias("refund_rows"),
    )
    current = (
        silver.current_trips(filter_accepted(deliveries))
        .groupBy(DELIVERY_KEY)
        .agg(count("*").alias("current_rows"))
    )
    return (
        landed.join(current, DELIVERY_KEY, "left")
        .fillna(0, "current_rows")
        .withColumn(
            "superseded_rows",
            expr("landed_rows - rejected_rows - refund_rows - current_rows"),
        )
    )


def count_stored_rows(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count bronze rows, quarantined rows and distinct trips per delivery."""
    bronze_counts = bronze.groupBy(DELIVERY_KEY).agg(
        count("*").alias("bronze_rows"), count_distinct("trip_id").alias("trips")
    )
    rejected_counts = rejected.groupBy(DELIVERY_KEY).agg(
        count("*").alias("rejected_rows")
    )
    return (
        bronze_counts.join(rejected_counts, DELIVERY_KEY, "full")
        .fillna(0)
        .select(*DELIVERY_KEY, "bronze_rows", "rejected_rows", "trips")
    )


def check_completeness(deliveries: DataFrame) -> DataFrame:
    """Count each delivery's duplicate rows and the positions missing between its first and last row.

    Positions are packed into 64-bit bitmaps, so only one row is shuffled for every 64 positions.
    """
    position = col("file_row")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, lit(64)).cast("int")
    )
    bucket_stats = deliveries.groupBy(*DELIVERY_KEY, shiftright(position, 6)).agg(
        count("*").alias("row_count"),
        F.min(position).alias("first_row"),
        F.max(position).alias("last_row"),
        bit_count(bit_or(bit_mask)).alias("positions"),
    )
    return bucket_stats.groupBy(DELIVERY_KEY).agg(
        *sum_columns("row_count"),
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        (F.max("last_row") - F.min("first_row") + 1 - F.sum("positions")).alias(
            "missing_rows"
        ),
        (F.sum("row_count") - F.sum("positions")).alias("repeated_rows"),
    )


def find_unmerged_trips(bronze: DataFrame, trips: DataFrame) -> DataFrame:
    """Count each load's trips that are missing or outdated in the silver `trips`. Empty if silver is up to date.

    A load that reaches bronze after one with a later timestamp falls below the high-water mark and is never merged.
    Trips are matched on their key columns, which are smaller to shuffle than the id derived from them.
    """
    version = struct(*ARRIVAL_ORDER)
    bronze_versions = silver.filter_eligible(bronze).select(
        *TRIP_KEY_BY_TIME, version.alias("due")
    )
    silver_versions = trips.select(*TRIP_KEY_BY_TIME, version.alias("held"))
    return (
        bronze_versions.unionByName(silver_versions, allowMissingColumns=True)
        .groupBy(*TRIP_KEY_BY_TIME)
        .agg(F.max("due").alias("due"), F.max("held").alias("held"))
        .where("held IS NULL OR held < due")
        .groupBy(col("due.ingestion_ts").alias("ingestion_ts"))
        .agg(
            count_if(isnull("held")).alias("missing_trips"),
            count("held").alias("outdated_trips"),
        )
    )


def _distinct_trip_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the distinct (`trip`, `delivery`) pairs. Deliveries compare by ingestion timestamp, then source file."""
    pairs = silver.rename_key_columns(bronze).select(
        struct(*TRIP_KEY_BY_TIME), struct("ingestion_ts", "source_file")
    )
    return materialize(pairs.toDF("trip", "delivery").distinct())


def _enrich_delivery_pairs(pairs: DataFrame, trip_deliveries: DataFrame) -> DataFrame:
    """Flatten (earlier, later, shared_trips) rows and add the later delivery's trip count and an `is_copy` flag."""
    trip_counts = trip_deliveries.groupBy("delivery").count()
    return (
        pairs.join(trip_counts.toDF("earlier", "earlier_trips"), "earlier")
        .join(trip_counts.toDF("later", "later_trips"), "later")
        .select(
            col("earlier.source_file").alias("earlier_file"),
            col("earlier.ingestion_ts").alias("earlier_ts"),
            col("later.source_file").alias("later_file"),
            col("later.ingestion_ts").alias("later_ts"),
            "shared_trips",
            "later_trips",
            (col("shared_trips") == greatest("earlier_trips", "later_trips")).alias(
                "is_copy"
            ),
        )
    )


def find_duplicate_origins(bronze: DataFrame) -> DataFrame:
    """Pair each delivery that contains redelivered trips with the deliveries where those trips first appeared.

    A trip delivered n times contributes to only n - 1 rows, so prefer this to `find_overlaps` on a long history.
    `is_copy` means both deliveries have exactly the same trips, all of which first appeared in the earlier one.
    """
    trip_deliveries = _distinct_trip_deliveries(bronze)
    first_seen = trip_deliveries.groupBy("trip").agg(
        F.min("delivery").alias("earlier"), count("*").alias("times")
    )
    duplicates = trip_deliveries.join(
        materialize(first_seen.where("times > 1")), "trip"
    ).where("delivery > earlier")
    pairs = duplicates.groupBy("earlier", col("delivery").alias("later")).agg(
        count("*").alias("shared_trips")
    )
    return _enrich_delivery_pairs(pairs, trip_deliveries)


def find_overlaps(bronze: DataFrame) -> DataFrame:
    """Find all pairs of deliveries that share trips and flag the copies. See also `find_duplicate_origins`.

    Trips are grouped by a 128-bit signature of their deliveries, and only one representative per group is self-joined,
    weighted by the group size. A million trips delivered ten times are therefore paired as one trip, and deliveries
    are never collected into a list.
    """
    trip_deliveries = _distinct_trip_deliveries(bronze)
    signature = struct(
        *(bit_xor(xxhash64(lit(salt), "delivery")) for salt in range(2))
    ).alias("signature")
    trip_groups = (
        trip_deliveries.groupBy("trip")
        .agg(signature)
        .groupBy("signature")
        .agg(F.min("trip").alias("trip"), trip_count())
    )
    group_deliveries = materialize(
        trip_deliveries.join(trip_groups.drop("signature"), "trip")
    )
    earlier = group_deliveries.withColumnRenamed("delivery", "earlier")
    later = group_deliveries.selectExpr("trip", "delivery AS later")
    pairs = (
        earlier.join(later, "trip").where("earlier < later").groupBy("earlier", "later")
    )
    return _enrich_delivery_pairs(
        pairs.agg(F.sum("trips").alias("shared_trips")), trip_deliveries
    )


def compute_arrival_lag(bronze: DataFrame) -> DataFrame:
    """Count trips by pickup month and lag to first ingestion in calendar months, with the cumulative share."""
    lag_months = months_between(
        month_start("arrival"), month_start("pickup_datetime")
    ).cast("bigint")
    month_window = Window.partitionBy("pickup_month")
    return (
        silver.filter_eligible(bronze)
        .groupBy(*TRIP_KEY)
        .agg(F.min("ingestion_ts").alias("arrival"))
        .groupBy(pickup_month(), lag_months.alias("lag_months"))
        .agg(trip_count())
        .withColumn(
            "complete_share",
            F.sum("trips").over(month_window.orderBy("lag_months"))
            / F.sum("trips").over(month_window),
        )
    )


def find_unknown_zones(bronze: DataFrame, bronze_zones: DataFrame) -> DataFrame:
    """Find zone ids that trips referenced before they appeared in any zone list, with pickup and dropoff row counts."""
    known_zones = bronze_zones.groupBy(col("locationid").alias("location_id"))
    known_zones = known_zones.agg(F.min("ingestion_ts").alias("first_listed_ts"))
    return (
        bronze.select(
            "ingestion_ts",
            posexplode(array("pulocationid", "dolocationid")).alias(
                "end", "location_id"
            ),
        )
        .where("location_id IS NOT NULL")
        .groupBy("location_id", "ingestion_ts")
        .agg(
            count_if(col("end") == 0).alias("pickup_rows"),
            count_if(col("end") == 1).alias("dropoff_rows"),
        )
        .join(known_zones, "location_id", "left")
        .where("first_listed_ts IS NULL OR ingestion_ts < first_listed_ts")
        .groupBy("location_id")
        .agg(
            *sum_columns("pickup_rows", "dropoff_rows"),
            F.min("ingestion_ts").alias("first_seen_ts"),
            F.max("ingestion_ts").alias("last_seen_ts"),
            F.min("first_listed_ts").alias("first_listed_ts"),
        )
    )
