"""Streaming demand aggregates per zone, deduplicated so that each trip is counted once.

Deduplication state never expires, so it is kept in a Parquet table partitioned by pickup month, not in executor
state. A batch reads only the affected months and merges its new trips into the existing aggregates for their dates.
Other aggregates in those months are copied unchanged; their count is bounded by the number of zones and hours.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.measures import (
    duration_seconds,
    pickup_date,
    pickup_month,
    sum_columns,
)
from farehouse.functions.times import (
    MINUTE,
    from_micros,
    hour_start,
    to_micros,
    month_start,
)
from farehouse.operators.tables import TableSpec
from farehouse.operators.timeline import merge_periods
from farehouse.schemas import TRIP_KEY
from farehouse.streaming.files import Batch, rewrite_partitions_once, build_batch_writer
from farehouse.streaming.ledger import ledger_spec, record_unseen_rows
from farehouse.warehouse.catalog import Warehouse
from farehouse.warehouse.silver import filter_eligible

_ZONE_COLUMN = "pickup_location_id"
_MONTHLY_TABLE_OPTIONS = {
    "bookkeeping": {"batch_id": "string", "pickup_month": "date"},
    "partition_by": ("pickup_month",),
}

HOURLY_DEMAND = TableSpec(
    "gold",
    "hourly_zone_demand",
    "Trips and their summed durations per pickup zone and hour",
    {
        _ZONE_COLUMN: "bigint",
        "hour_start": "timestamp_ntz",
        "trips": "bigint",
        "busy_seconds": "bigint",
    },
    **_MONTHLY_TABLE_OPTIONS,
)
BUSY_PERIODS = TableSpec(
    "gold",
    "zone_busy_periods",
    "Unbroken runs of pickups in each zone",
    {
        _ZONE_COLUMN: "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        "trips": "bigint",
    },
    **_MONTHLY_TABLE_OPTIONS,
)
HOURLY_LEDGER = ledger_spec(
    "hourly_zone_demand_trips", "The trips counted in the hourly demand"
)
PERIOD_LEDGER = ledger_spec(
    "zone_busy_period_trips", "The trips counted in the busy periods"
)


def _select_trip_keys(deliveries: DataFrame) -> DataFrame:
    return filter_eligible(deliveries).select(*TRIP_KEY, pickup_month())


def _collect_pickup_dates(trips: DataFrame) -> list[date]:
    return [day for (day,) in trips.select(pickup_date()).distinct().collect()]


def _update_hourly_demand(warehouse: Warehouse, keys: DataFrame, batch: Batch) -> None:
    table = warehouse[HOURLY_DEMAND]
    new_trips = record_unseen_rows(warehouse[HOURLY_LEDGER], keys, batch)
    increments = new_trips.select(
        "pickup_month",
        _ZONE_COLUMN,
        hour_start(col("pickup_datetime")).alias("hour_start"),
        lit(1).alias("trips"),
        duration_seconds().alias("busy_seconds"),
    )

    def merge_new_trips(existing: DataFrame) -> DataFrame:
        is_affected = to_date("hour_start").isin(_collect_pickup_dates(new_trips))
        hourly = (
            existing.where(is_affected)
            .unionByName(increments)
            .groupBy("pickup_month", _ZONE_COLUMN, "hour_start")
        )
        return existing.where(~is_affected).unionByName(
            hourly.agg(*sum_columns("trips", "busy_seconds"))
        )

    rewrite_partitions_once(
        table, batch, table.partitions_of(new_trips), merge_new_trips
    )


def hourly_demand(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that incrementally updates HOURLY_DEMAND."""
    tables = (HOURLY_LEDGER, HOURLY_DEMAND)
    return build_batch_writer(
        _select_trip_keys(deliveries),
        warehouse,
        "hourly_demand",
        tables,
        partial(_update_hourly_demand, warehouse),
    )


def _update_busy_periods(
    warehouse: Warehouse, gap: int, keys: DataFrame, batch: Batch
) -> None:
    table = warehouse[BUSY_PERIODS]
    new_trips = record_unseen_rows(warehouse[PERIOD_LEDGER], keys, batch)
    start, end, pickup = (
        to_micros(col(name))
        for name in ("first_pickup", "last_pickup", "pickup_datetime")
    )
    # Periods are partitioned by start month, so one from another partition may extend into the new trips' dates.
    date_range = to_date(from_micros(start - gap)), to_date(from_micros(end + gap))
    is_affected = exists(
        lit(_collect_pickup_dates(new_trips)).cast("array<date>"),
        lambda day: day.between(*date_range),
    )

    def merge_new_trips(existing: DataFrame) -> DataFrame:
        affected_periods = existing.where(is_affected).select(
            _ZONE_COLUMN, start, end, "trips"
        )
        intervals = affected_periods.union(
            new_trips.select(_ZONE_COLUMN, pickup, pickup, lit(1))
        )
        periods = merge_periods(
            intervals.toDF(_ZONE_COLUMN, "first", "last", "events"), [_ZONE_COLUMN], gap
        )
        periods = periods.select(
            _ZONE_COLUMN, from_micros(col("first")), from_micros(col("last")), "events"
        )
        periods = periods.toDF(*BUSY_PERIODS.columns).withColumn(
            "pickup_month", month_start("first_pickup")
        )
        return existing.where(~is_affected).unionByName(periods)

    months = (
        table.read()
        .where(is_affected)
        .select("pickup_month")
        .union(new_trips.select("pickup_month"))
    )
    rewrite_partitions_once(table, batch, table.partitions_of(months), merge_new_trips)


def busy_periods(
    deliveries: DataFrame, warehouse: Warehouse, gap: int = 30 * MINUTE
) -> DataStreamWriter:
    """Build a writer that sessionizes pickups into BUSY_PERIODS. A late trip can merge periods over `gap` apart."""
    keys = _select_trip_keys(deliveries).dropna(subset=_ZONE_COLUMN)
    tables = (PERIOD_LEDGER, BUSY_PERIODS)
    return build_batch_writer(
        keys,
        warehouse,
        "busy_periods",
        tables,
        partial(_update_busy_periods, warehouse, gap),
    )
