"""Bronze layer: all source records with valid timestamps, with a trip id added and otherwise unchanged.

Writes with a batch id are idempotent: a replayed batch is stored only once, and reusing the id for different rows is
rejected. Without a batch id, every call appends.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, to_date, when

from farehouse.functions.codes import UNKNOWN
from farehouse.functions.keys import trip_id
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.tables import Table
from farehouse.schemas import SOURCE, TRIP_KEY_RENAMES, ZONE_TEXT_COLUMNS
from farehouse.sources.trip_files import conform_to_schema, read_trip_files
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    REJECTED_TRIPS,
    MissingTable,
    Warehouse,
    exclusive,
)


def has_valid_times() -> Column:
    """Check that pickup and dropoff times are present and dropoff is not before pickup. Never evaluates to null."""
    pickup = col("lpep_pickup_datetime")
    dropoff = col("lpep_dropoff_datetime")
    return pickup.isNotNull() & dropoff.isNotNull() & (pickup <= dropoff)


def filter_accepted(deliveries: DataFrame) -> DataFrame:
    """Return the valid source records with all bronze columns except the trip id."""
    return deliveries.where(has_valid_times()).withColumns(
        {
            "store_and_fwd_flag": coalesce(
                nullif(col("store_and_fwd_flag"), lit("")), lit(UNKNOWN)
            ),
            "ingestion_date": to_date("ingestion_ts"),
        }
    )


def filter_rejected(deliveries: DataFrame) -> DataFrame:
    """Return the records that `filter_accepted` drops, each with the first applicable rejection reason."""
    reason = (
        when(col("lpep_pickup_datetime").isNull(), "missing_pickup")
        .when(col("lpep_dropoff_datetime").isNull(), "missing_dropoff")
        .otherwise("inverted")
    )
    return deliveries.where(~has_valid_times()).withColumn("reason", reason)


def _to_bronze_trips(deliveries: DataFrame) -> DataFrame:
    return filter_accepted(deliveries).withColumn("trip_id", trip_id(*TRIP_KEY_RENAMES))


def append_trips(
    table: Table, deliveries: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Append the accepted records to the bronze table and return the batch's stored rows.

    Rows are read and written in a single stage, without a shuffle.
    """
    return table.append_once(
        batch_id or _new_batch_id(),
        _to_bronze_trips(deliveries),
        rebalance=False,
        content=SOURCE,
    )


def append_rejects(
    table: Table, deliveries: DataFrame, batch_id: str | None = None
) -> None:
    """Append the rejected records to the quarantine table."""
    table.append_once(
        batch_id or _new_batch_id(), filter_rejected(deliveries), content=SOURCE
    )


def append_zones(table: Table, zones: DataFrame, batch_id: str | None = None) -> None:
    """Append zone rows that already have an ingestion timestamp to the bronze zone table."""
    table.append_once(
        batch_id or _new_batch_id(), zones, content=("locationid", *ZONE_TEXT_COLUMNS)
    )


@exclusive
def store_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Write each source record to bronze or quarantine, and return the batch's bronze rows."""
    batch_id = batch_id or _new_batch_id()
    bronze_rows, _ = run_in_parallel(
        warehouse.spark,
        partial(append_trips, warehouse[BRONZE_TRIPS], deliveries, batch_id),
        partial(append_rejects, warehouse[REJECTED_TRIPS], deliveries, batch_id),
    )
    return bronze_rows


class NamedTable:
    """A caller-managed catalog table used as a load target. This class never creates or redefines the table."""

    def __init__(self, spark: SparkSession, name: str):
        if not spark.catalog.tableExists(name):
            raise MissingTable(f"there is no table {name}")
        self.spark = spark
        self.name = name

    def rows_for(self, deliveries: DataFrame) -> DataFrame:
        """Conform accepted records to the table schema, matching names case-insensitively. Missing columns are null."""
        column_types = {
            name.lower(): dtype for name, dtype in self.spark.table(self.name).dtypes
        }
        return conform_to_schema(_to_bronze_trips(deliveries), column_types)

    def insert(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)
        # A streaming query writes through its own session, so this session needs a refresh to see the new files.
        self.spark.catalog.refreshTable(self.name)


def load_trip_files(
    patterns: str | Sequence[str],
    target: Warehouse | Table | NamedTable,
    batch_id: str | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Append valid rows from Parquet trip files to an existing table. Fails if the table does not exist.

    A `Warehouse` target receives valid rows in bronze and rejected rows in quarantine. A single table receives only
    the valid rows. A `NamedTable` does not support batch ids.
    """
    deliveries = read_trip_files(target.spark, patterns, loaded_at)
    if isinstance(target, Warehouse):
        target.existing(BRONZE_TRIPS)
        store_deliveries(target.create(REJECTED_TRIPS), deliveries, batch_id)
    elif isinstance(target, Table):
        append_trips(target, deliveries, batch_id)
    elif batch_id:
        raise ValueError(f"{target.name} cannot remember batch ids")
    else:
        target.insert(target.rows_for(deliveries))


def _new_batch_id() -> str:
    return uuid.uuid4().hex
