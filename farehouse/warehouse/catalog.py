"""Warehouse catalog: the three layers, their eight core tables, and the bronze quarantine table."""

import hashlib
import re
from collections.abc import Callable
from contextlib import nullcontext, suppress
from functools import partial, reduce, wraps
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farehouse import schemas
from farehouse.operators.lease import DEFAULT_ACQUIRE_TIMEOUT, LeaseUnavailable, Lease
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.tables import (
    CATALOG_FOLDER,
    Table,
    TableSpec,
    quote_sql_string,
)
from farehouse.sources.filesystem import Location

LAYERS = {
    "bronze": "Trip records and zone lists as they were delivered",
    "silver": "Cleaned and decoded trips and zones",
    "gold": "Star schema and marts for reporting",
}

# Silver and the fact table store each row's position in its load, to break ties between versions with the same
# ingestion timestamp, and its pickup month, to limit the lookup of an earlier version to that month.
_TRIP_METADATA_COLUMNS = schemas.FILE_POSITION | {"pickup_month": "date"}
_BATCH_COLUMNS = {"batch_id": "string"}

BRONZE_TRIPS = TableSpec(
    "bronze",
    "bronze_trips",
    "Every delivered trip record with possible times, repeats included",
    schemas.BRONZE_TRIPS,
    bookkeeping={"ingestion_date": "date"} | _BATCH_COLUMNS,
    partition_by=("ingestion_date", "batch_id"),
)
BRONZE_ZONES = TableSpec(
    "bronze",
    "bronze_zones",
    "Every delivered zone list",
    schemas.BRONZE_ZONES,
    bookkeeping=_BATCH_COLUMNS,
    partition_by=("batch_id",),
    defaults={
        "ingestion_ts": "TIMESTAMP_NTZ '1970-01-01' + unix_micros(now()) * INTERVAL '0.000001' SECOND"
    },
)
SILVER_TRIPS = TableSpec(
    "silver",
    "silver_trips",
    "The current version of each trip, cleaned and decoded",
    schemas.SILVER_TRIPS,
    bookkeeping=_TRIP_METADATA_COLUMNS,
    partition_by=("ingestion_date",),
    cluster_by=("pickup_datetime",),
)
SILVER_ZONES = TableSpec(
    "silver",
    "silver_zones",
    "Trimmed, distinct zone rows of every load",
    schemas.SILVER_ZONES,
)
DIM_LOCATIONS = TableSpec(
    "gold",
    "dim_locations",
    "Zones of every load with their keys",
    schemas.DIM_LOCATIONS,
)
DIM_PAYMENTS = TableSpec(
    "gold", "dim_payments", "Payment labels with their keys", schemas.DIM_PAYMENTS
)
# Sorting by date speeds up filters on date, year and month; partitioning by date would leave one row per partition.
DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    "Dates on which a trip began or ended",
    schemas.DIM_DATE,
    cluster_by=("full_date",),
)
FACT_TRIPS = TableSpec(
    "gold",
    "fact_trips",
    "One row per trip with its measures and dimension keys",
    schemas.FACT_TRIPS,
    bookkeeping=_TRIP_METADATA_COLUMNS,
    partition_by=("ingestion_date",),
    cluster_by=("pickup_location_key", "dropoff_location_key"),
)

TABLES = (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    SILVER_TRIPS,
    SILVER_ZONES,
    DIM_LOCATIONS,
    DIM_PAYMENTS,
    DIM_DATE,
    FACT_TRIPS,
)

REJECTED_TRIPS = TableSpec(
    "bronze",
    "rejected_trips",
    "Delivered records that bronze refused, each with the reason",
    schemas.DELIVERIES | {"reason": "string"},
    bookkeeping=_BATCH_COLUMNS,
    partition_by=("batch_id",),
)
# Every source record is stored in one of these two tables.
DELIVERY_TABLES = (BRONZE_TRIPS, REJECTED_TRIPS)


class MissingTable(LookupError):
    """Raised when a required table does not exist."""


class Warehouse:
    """Tables stored under `location`, registered in the databases <name>_bronze, <name>_silver and <name>_gold.

    All state is stored in the files, so a new session can register existing tables in its catalog with `create`.
    `warehouse[spec]` returns a table. If another writer holds the lease, a run waits up to `patience` seconds and
    then raises `LeaseUnavailable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Path,
        name: str | None = None,
        patience: float = DEFAULT_ACQUIRE_TIMEOUT,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.lease = Lease(self.location / "_leases", patience)
        self.name = (
            name
            or f"trips_{hashlib.sha256(str(self.location).encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a warehouse name consists of lower-case letters, digits and '_', got {name!r}"
            )
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            database = self.database(spec.layer)
            layer_dir = self.location / spec.layer
            self._tables[spec.name] = self.table_type(spec)(
                self.spark, spec, database, layer_dir, self.lease
            )
        return self._tables[spec.name]

    def table_type(self, spec: TableSpec) -> Callable[..., Table]:
        """Return the table factory for `spec`. Subclasses can override this to use a custom implementation."""
        return Table

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def exists(self) -> bool:
        """Return whether any layer exists in storage, even if it is not registered in this session."""
        return any((self.location / layer).exists() for layer in LAYERS)

    def create(self, *specs: TableSpec, replace: bool = False) -> "Warehouse":
        """Create missing layers and tables (all eight by default). With `replace`, existing tables are emptied."""
        specs = specs or TABLES
        for layer in {spec.layer for spec in specs}:
            self._create_layer(layer)
        with self.lease.held() if replace else nullcontext():
            run_in_parallel(
                self.spark, *(partial(self[spec].create, replace) for spec in specs)
            )
        return self

    def open(self, *specs: TableSpec) -> "Warehouse":
        """Create missing tables and, unless another writer holds the lease, recover from interrupted writes."""
        self.create(*specs)
        with suppress(LeaseUnavailable), self.lease.held(patience=0):
            run_in_parallel(
                self.spark, *(self[spec].recover for spec in specs or TABLES)
            )
        return self

    def existing(self, spec: TableSpec) -> Table:
        """Return an existing table, registering it if needed. Raises `MissingTable` if it is not in storage."""
        if not self[spec].is_stored():
            raise MissingTable(f"there is no table {spec.name} at {self.location}")
        return self[spec] if self[spec].is_registered() else self.create(spec)[spec]

    def describe(self) -> DataFrame:
        """Return the layer, name, declared column count and row count of each table as registered in the catalog."""
        return reduce(
            DataFrame.unionByName, (self._describe(self[spec]) for spec in TABLES)
        )

    def _create_layer(self, layer: str) -> None:
        database = self.database(layer)
        expected_location = str(self.location / layer / CATALOG_FOLDER)
        if not self.spark.catalog.databaseExists(database):
            clauses = f"COMMENT {quote_sql_string(LAYERS[layer])} LOCATION {quote_sql_string(expected_location)}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {clauses}")
        elif (
            actual_location := unquote(
                self.spark.catalog.getDatabase(database).locationUri
            )
        ) != expected_location:
            raise ValueError(
                f"the database {database} lies at {actual_location}, not at {expected_location}; choose another name"
            )

    def _describe(self, table: Table) -> DataFrame:
        metadata_columns = (
            self.spark.sql(f"SHOW TBLPROPERTIES {table.name} ('farehouse.bookkeeping')")
            .first()
            .value
        )
        declared_columns = table.read().drop(*metadata_columns.split(",")).columns
        return table.read().select(
            lit(table.spec.layer).alias("layer"),
            lit(table.spec.name).alias("table_name"),
            lit(len(declared_columns)).cast("bigint").alias("column_count"),
            count("*").alias("row_count"),
        )


def exclusive(job: Callable) -> Callable:
    """Decorate a job to hold the warehouse lease for its entire run. Its first argument must be the warehouse."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with warehouse.lease.held():
            return job(warehouse, *args, **kwargs)

    return wrapper
