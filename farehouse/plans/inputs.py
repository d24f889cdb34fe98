"""Layer access for jobs, either derived from a directory of input tables or read from a stored warehouse."""

from collections.abc import Callable, Iterator
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.operators.incremental import filter_by_ingestion_time
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.scratch import scratch_folder
from farehouse.operators.tables import TableSpec
from farehouse.sources.trip_files import read_trip_files
from farehouse.warehouse import Warehouse, bronze, catalog, gold, silver
from farehouse.warehouse.rollback import exclude_withdrawn

# In two-run jobs, the first run processes the loads ingested before this cutoff.
DEFAULT_SPLIT_AT = datetime(2025, 1, 1)
# Trip input tables: current schema, legacy schema and all-string schema.
TRIP_FEEDS = ("trip_records", "trip_records_legacy", "trip_records_text")


class Inputs:
    """A directory's input tables, with the warehouse layers exposed as views over them.

    Reads are lazy and scan only the columns that a result needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def _read(self, table: str, columns: schemas.Columns) -> DataFrame:
        return self._spark.read.schema(schemas.to_ddl(columns)).parquet(
            self.path(table)
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("trip_records", schemas.DELIVERIES)

    @cached_property
    def archive(self) -> DataFrame:
        return read_trip_files(self._spark, self.path("trip_records_legacy"))

    @cached_property
    def text_deliveries(self) -> DataFrame:
        return self._read("trip_records_text", schemas.TEXT_DELIVERIES)

    @cached_property
    def zone_lines(self) -> DataFrame:
        return self._read("zone_file_lines", {"line_text": "string"})

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return self._read("zone_lookup", schemas.BRONZE_ZONES)

    @cached_property
    def silver_zones(self) -> DataFrame:
        return silver.clean_zones(self.bronze_zones)

    @cached_property
    def zones(self) -> DataFrame:
        return silver.current_zones(silver.trimmed_zones(self.bronze_zones))

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze.filter_accepted(self.deliveries)

    @cached_property
    def trips(self) -> DataFrame:
        return silver.current_trips(self.bronze)

    @cached_property
    def trip_keys(self) -> DataFrame:
        return silver.trip_keys(self.bronze)

    @cached_property
    def star(self) -> gold.Star:
        versions = silver.trip_versions(self.bronze)
        locations = gold.build_location_rows(self.silver_zones)
        payments = gold.build_payment_rows(versions)
        fact = gold.build_fact_rows(self.trips, None, locations, payments)
        return gold.Star(fact, gold.build_date_rows(versions), locations, payments)


class StoredLayers:
    """A warehouse's tables, exposed under the same property names as the views in `Inputs`."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def _read(self, spec: TableSpec) -> DataFrame:
        return self._warehouse.existing(spec).read()

    @cached_property
    def deliveries(self) -> DataFrame:
        accepted_df = self._read(catalog.BRONZE_TRIPS).select(*schemas.DELIVERIES)
        if not self._warehouse[catalog.REJECTED_TRIPS].is_stored():
            return accepted_df
        return accepted_df.union(
            self._read(catalog.REJECTED_TRIPS).select(*schemas.DELIVERIES)
        )

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return self._read(catalog.BRONZE_ZONES)

    @cached_property
    def silver_zones(self) -> DataFrame:
        return self._read(catalog.SILVER_ZONES)

    @cached_property
    def zones(self) -> DataFrame:
        return silver.current_zones(self.silver_zones)

    @cached_property
    def bronze(self) -> DataFrame:
        return exclude_withdrawn(self._warehouse, self._read(catalog.BRONZE_TRIPS))

    @cached_property
    def trips(self) -> DataFrame:
        return self._read(catalog.SILVER_TRIPS)

    @cached_property
    def trip_keys(self) -> DataFrame:
        return self.trips.select(*schemas.TRIP_KEY)

    @cached_property
    def star(self) -> gold.Star:
        return gold.Star(*map(self._read, gold.STAR_TABLES))


def resolve_layers(spark: SparkSession, data_dir: str) -> Inputs | StoredLayers:
    """Return the stored layers if `data_dir` contains a warehouse, otherwise views over its input tables."""
    warehouse = Warehouse(spark, data_dir)
    return StoredLayers(warehouse) if warehouse.exists() else Inputs(spark, data_dir)


def get_or_build_stored_layers(
    spark: SparkSession,
    data_dir: str,
    build_warehouse: Callable[[SparkSession, Inputs], Warehouse],
) -> StoredLayers:
    """Return stored layers for auditing, from the warehouse in `data_dir` or else one built from its input tables."""
    warehouse = Warehouse(spark, data_dir)
    return StoredLayers(
        warehouse
        if warehouse.exists()
        else build_warehouse(spark, Inputs(spark, data_dir))
    )


def create_scratch_warehouse(spark: SparkSession, *specs: TableSpec) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory with the given tables (all eight by default)."""
    return Warehouse(spark, scratch_folder(spark, "warehouse")).create(*specs)


def loaded_star(spark: SparkSession, inputs: Inputs) -> Warehouse:
    """Create a warehouse and load all inputs into its silver trips table and star schema."""
    warehouse = create_scratch_warehouse(spark, catalog.SILVER_TRIPS, *gold.STAR_TABLES)
    run_in_parallel(
        spark,
        partial(
            gold.load_locations, warehouse[catalog.DIM_LOCATIONS], inputs.silver_zones
        ),
        partial(silver.merge_trips, warehouse[catalog.SILVER_TRIPS], inputs.bronze),
    )
    gold.merge_trips(warehouse)
    return warehouse


def iter_run_snapshots(df: DataFrame, split_at: datetime) -> Iterator[DataFrame]:
    """Yield snapshots of an append-only table for two successive runs: rows ingested before `split_at`, then all rows."""
    yield filter_by_ingestion_time(df, before=split_at)
    yield df
