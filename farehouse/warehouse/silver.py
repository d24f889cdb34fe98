"""Silver layer: one cleaned and decoded row per trip, plus trimmed and deduplicated zone loads."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from farehouse.functions import codes
from farehouse.functions.keys import trip_id
from farehouse.functions.measures import unless_negative
from farehouse.functions.parsing import trimmed
from farehouse.functions.times import month_start
from farehouse.operators.incremental import (
    filter_after_watermark,
    filter_from_watermark,
    possible_matches,
)
from farehouse.operators.scratch import Scratch
from farehouse.operators.tables import Table
from farehouse.operators.upsert import upsert
from farehouse.operators.versions import IS_LATEST, latest_per_key, mark_latest
from farehouse.schemas import (
    ARRIVAL_ORDER,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    TRIP_KEY_RENAMES,
    ZONE_TEXT_COLUMNS,
)
from farehouse.warehouse.catalog import SILVER_TRIPS

# Measures that cannot be negative. Other amounts keep their sign because adjustments rely on it.
NON_NEGATIVE_COLUMNS = (
    "trip_distance",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "total_amount",
)

# The latest row per zone takes precedence; the text columns break ties within a load.
ZONE_VERSION_ORDER = ("ingestion_ts", *ZONE_TEXT_COLUMNS)


def is_refund() -> Column:
    """Flag card or cash payments with a negative total, and rows where nulls mean a refund cannot be ruled out.

    The coalesce also prevents predicate pushdown to Parquet, whose statistics mishandle NaN and -0.0.
    """
    return coalesce(
        col("payment_type").isin(codes.CARD_AND_CASH_CODES) & (col("total_amount") < 0),
        lit(True),
    )


def rename_key_columns(bronze: DataFrame) -> DataFrame:
    """Rename the trip key columns to their silver names, leaving all values unchanged."""
    return bronze.withColumnsRenamed(TRIP_KEY_RENAMES)


def filter_eligible(bronze: DataFrame) -> DataFrame:
    """Return the raw rows eligible for silver: non-refunds with pickup at or before dropoff."""
    return rename_key_columns(bronze).where(
        (col("pickup_datetime") <= col("dropoff_datetime")) & ~is_refund()
    )


def cleaning_rules() -> dict[str, Column]:
    """Map each cleaned or derived silver column to its expression over an eligible row."""
    raw_passenger_count = col("passenger_count")
    return {
        "store_and_fwd_flag": codes.decode(
            col("store_and_fwd_flag"), codes.FLAG_LABELS
        ),
        "rate_code": codes.decode(col("ratecodeid"), codes.RATE_LABELS),
        "payment_type": codes.decode(col("payment_type"), codes.PAYMENT_LABELS),
        "trip_type": codes.decode(col("trip_type"), codes.TRIP_TYPE_LABELS),
        "passenger_count": codes.passenger_count(raw_passenger_count),
        "passenger_count_status": codes.passenger_status(raw_passenger_count),
        "pickup_month": month_start("pickup_datetime"),
    } | {name: unless_negative(col(name)) for name in NON_NEGATIVE_COLUMNS}


@cache
def _silver_columns() -> tuple[Column, ...]:
    rules = cleaning_rules()
    return tuple(
        rules[name].alias(name) if name in rules else col(name)
        for name in SILVER_TRIPS.stored_columns
    )


@cache
def _trip_id() -> Column:
    return trip_id(*TRIP_KEY)


def _to_silver_trips(df: DataFrame) -> DataFrame:
    """Project eligible rows to the silver schema, adding `trip_id` to rows that were never stored in bronze."""
    if "trip_id" not in df.columns:
        df = df.withColumn("trip_id", _trip_id())
    return df.select(*_silver_columns())


def trip_versions(bronze: DataFrame) -> DataFrame:
    """Return every eligible bronze row in the silver schema; a trip can have multiple versions."""
    return _to_silver_trips(filter_eligible(bronze))


def _trip_key_columns(bronze: DataFrame) -> Sequence[str]:
    return ["trip_id"] if "trip_id" in bronze.columns else TRIP_KEY_BY_TIME


def current_records(bronze: DataFrame) -> DataFrame:
    """Return the latest eligible row for each trip, with its raw values."""
    return latest_per_key(
        filter_eligible(bronze), _trip_key_columns(bronze), ARRIVAL_ORDER
    )


def current_trips(bronze: DataFrame) -> DataFrame:
    """Compute the result of merging all of `bronze` into silver, in one pass and without writing it."""
    return _to_silver_trips(current_records(bronze))


@contextmanager
def trips_to_store(bronze: DataFrame) -> Iterator[DataFrame]:
    """Yield the `current_trips` rows, valid within the context and partitioned so that writes need no rebalance.

    Most trips stay in their input partition. Only the rest are shuffled as full rows, ranked and rebalanced by date.
    """
    key_columns = _trip_key_columns(bronze)
    with Scratch() as scratch:
        flagged_df = mark_latest(
            filter_eligible(bronze), key_columns, ARRIVAL_ORDER, scratch
        )
        ranked_df = _to_silver_trips(
            latest_per_key(
                flagged_df.where(isnull(IS_LATEST)), key_columns, ARRIVAL_ORDER
            )
        )
        yield _to_silver_trips(flagged_df.where(IS_LATEST)).union(
            scratch.keep(ranked_df.hint("rebalance", *SILVER_TRIPS.partition_by))
        )


def trip_keys(bronze: DataFrame) -> DataFrame:
    """Return the key columns of `current_trips`. Keys are identical across versions, so no sort is needed."""
    return filter_eligible(bronze).select(*TRIP_KEY).distinct()


def upsert_trips(table: Table, trips: DataFrame, rebalance: bool = True) -> None:
    """Upsert silver rows (one per trip) with any ingestion time; only a later arrival replaces an existing trip."""
    candidates = possible_matches(table, trips, ["trip_id"], "pickup_month")
    upsert(table, trips, "trip_id", ARRIVAL_ORDER, candidates, rebalance)


def merge_trips(table: Table, bronze: DataFrame) -> None:
    """Merge the bronze rows ingested at or after the silver table's high-water mark."""
    with table.writing(), trips_to_store(filter_from_watermark(bronze, table)) as trips:
        upsert_trips(table, trips, rebalance=False)


def trimmed_zones(bronze_zones: DataFrame) -> DataFrame:
    """Trim bronze zone rows and project them to the silver schema, keeping duplicates."""
    text_columns = (trimmed(col(name)).alias(name) for name in ZONE_TEXT_COLUMNS)
    return bronze_zones.select(
        col("locationid").alias("location_id"), *text_columns, "ingestion_ts"
    )


def clean_zones(bronze_zones: DataFrame) -> DataFrame:
    return trimmed_zones(bronze_zones).distinct()


def current_zones(zones: DataFrame) -> DataFrame:
    """Return the latest row per id from silver zones or the location dimension, so joins to trips do not fan out."""
    return latest_per_key(
        zones.where("location_id IS NOT NULL"), ["location_id"], ZONE_VERSION_ORDER
    )


def load_zones(table: Table, bronze_zones: DataFrame) -> None:
    """Append the zone loads ingested after the silver table's high-water mark."""
    with table.writing():
        table.append(clean_zones(filter_after_watermark(bronze_zones, table)))
