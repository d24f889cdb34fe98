"""Orchestrate a warehouse run, from source files to the star schema.

To resume an interrupted run, restart it with the same batch id. Uncommitted writes are ignored, bronze skips
batches it has already ingested, and downstream layers resume from their own high-water marks.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farehouse.functions.measures import revenue, sum_columns, trip_count
from farehouse.functions.times import utc_now
from farehouse.operators.incremental import high_water_mark, filter_by_ingestion_time
from farehouse.operators.lease import DEFAULT_ACQUIRE_TIMEOUT
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.tables import Table, TableSpec
from farehouse.sources.trip_files import read_trip_files
from farehouse.sources.zone_files import read_zone_files
from farehouse.warehouse import bronze, gold, marts, silver
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    DELIVERY_TABLES,
    DIM_LOCATIONS,
    FACT_TRIPS,
    LAYERS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    SILVER_ZONES,
    TABLES,
    Warehouse,
    exclusive,
)
from farehouse.warehouse.rollback import exclude_withdrawn


@exclusive
def load_bronze(
    warehouse: Warehouse,
    batch_id: str,
    deliveries: DataFrame | None,
    zones: DataFrame | None,
) -> None:
    load_tasks = []
    if deliveries is not None:
        load_tasks.append(
            partial(bronze.store_deliveries, warehouse, deliveries, batch_id)
        )
    if zones is not None:
        load_tasks.append(
            partial(bronze.append_zones, warehouse[BRONZE_ZONES], zones, batch_id)
        )
    run_in_parallel(warehouse.spark, *load_tasks)


def refresh_zones(warehouse: Warehouse) -> None:
    """Propagate new zone loads from bronze through silver to the location dimension."""
    silver.load_zones(warehouse[SILVER_ZONES], warehouse[BRONZE_ZONES].read())
    gold.load_locations(warehouse[DIM_LOCATIONS], warehouse[SILVER_ZONES].read())


def refresh_silver(warehouse: Warehouse) -> None:
    silver.merge_trips(
        warehouse[SILVER_TRIPS],
        exclude_withdrawn(warehouse, warehouse[BRONZE_TRIPS].read()),
    )


@exclusive
def run_batch(
    warehouse: Warehouse,
    batch_id: str,
    deliveries: DataFrame | None = None,
    zones: DataFrame | None = None,
    through: str = "gold",
) -> None:
    """Load a batch of trip deliveries and zone rows, both of which are optional.

    Trips are processed up to and including the `through` layer; a later run resumes from there.
    """
    if through not in LAYERS:
        raise ValueError(f"the layers are {', '.join(LAYERS)}, got {through!r}")
    warehouse.open(*TABLES, REJECTED_TRIPS)
    load_bronze(warehouse, batch_id, deliveries, zones)
    if through != "bronze":
        run_in_parallel(
            warehouse.spark,
            partial(refresh_zones, warehouse),
            partial(refresh_silver, warehouse),
        )
    if through == "gold":
        gold.merge_trips(warehouse)


@exclusive
def run_feed(warehouse: Warehouse, batch_id: str, deliveries: DataFrame) -> None:
    """Load deliveries, including late ones, into bronze, silver, the star schema and the daily summary if it exists.

    The batch is upserted directly, without a high-water mark filter, so feeds can run in any order. The upserts still
    advance the high-water marks, so any loads that `run_batch` has not propagated to gold are processed first.
    """
    warehouse.open(*DELIVERY_TABLES, SILVER_TRIPS, *gold.STAR_TABLES)
    _sync_lagging_layers(warehouse)
    batch_df = exclude_withdrawn(
        warehouse, bronze.store_deliveries(warehouse, deliveries, batch_id)
    )
    with silver.trips_to_store(batch_df) as trips:
        run_in_parallel(
            warehouse.spark,
            partial(
                silver.upsert_trips, warehouse[SILVER_TRIPS], trips, rebalance=False
            ),
            partial(gold.upsert_trips, warehouse, trips, rebalance=False),
        )
        marts.revise_daily_summary(warehouse, trips)


def _sync_lagging_layers(warehouse: Warehouse) -> None:
    watermark_tasks = (
        partial(high_water_mark, warehouse[spec])
        for spec in (BRONZE_TRIPS, SILVER_TRIPS, FACT_TRIPS)
    )
    if len(set(run_in_parallel(warehouse.spark, *watermark_tasks))) > 1:
        refresh_silver(warehouse)
        gold.merge_trips(warehouse)


def run_files(
    spark: SparkSession,
    location: str,
    batch_id: str,
    trip_files: str | Sequence[str] = (),
    zone_files: str | Sequence[str] = (),
    since: datetime | None = None,
    before: datetime | None = None,
    name: str | None = None,
    patience: float = DEFAULT_ACQUIRE_TIMEOUT,
) -> Warehouse:
    """Load files into the warehouse at `location`. `since` and `before` filter files that have ingestion timestamps."""
    warehouse = Warehouse(spark, location, name, patience)
    now = utc_now()
    deliveries = (
        filter_by_ingestion_time(read_trip_files(spark, trip_files, now), since, before)
        if trip_files
        else None
    )
    zones = (
        filter_by_ingestion_time(read_zone_files(spark, zone_files, now), since, before)
        if zone_files
        else None
    )
    run_batch(warehouse, batch_id, deliveries, zones)
    return warehouse


def _table_status(table: Table) -> DataFrame:
    columns = table.spec.columns
    watermark_col = (
        F.max("ingestion_ts")
        if "ingestion_ts" in columns
        else lit(None).cast("timestamp_ntz")
    )
    revenue_col = revenue() if "total_amount" in columns else lit(None).cast("double")
    return table.read().select(
        lit(table.spec.name).alias("table_name"),
        count("*").alias("row_count"),
        watermark_col.alias("high_water_mark"),
        revenue_col.alias("revenue"),
    )


def get_status(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, high-water mark and revenue. Silver and the fact table match after every run."""
    return reduce(
        DataFrame.unionByName, (_table_status(warehouse[spec]) for spec in TABLES)
    )


def get_status_by_date(warehouse: Warehouse) -> DataFrame:
    """Return bronze, silver and fact row counts, plus fact revenue, for each ingestion date in bronze."""

    def aggregate_by_date(spec: TableSpec, name: str, *measures: Column) -> DataFrame:
        return (
            warehouse[spec]
            .read()
            .groupBy("ingestion_date")
            .agg(count("*").alias(name), *measures)
        )

    return (
        aggregate_by_date(BRONZE_TRIPS, "bronze_rows")
        .join(aggregate_by_date(SILVER_TRIPS, "silver_rows"), "ingestion_date", "left")
        .join(
            aggregate_by_date(FACT_TRIPS, "fact_rows", revenue()),
            "ingestion_date",
            "left",
        )
        .fillna(0)
    )


def get_status_by_month(warehouse: Warehouse) -> DataFrame:
    """Return trips and revenue per pickup month for silver, the fact table and the daily summary. They must match."""

    def aggregate_by_month(spec: TableSpec, *measures: Column) -> DataFrame:
        df = warehouse.existing(spec).read()
        return df.groupBy(lit(spec.name).alias("table_name"), "pickup_month").agg(
            *measures
        )

    monthly_totals = (
        aggregate_by_month(spec, trip_count(), revenue())
        for spec in (SILVER_TRIPS, FACT_TRIPS)
    )
    return reduce(
        DataFrame.unionByName,
        monthly_totals,
        aggregate_by_month(marts.DAILY_SUMMARY, *sum_columns("trips", "revenue")),
    )
