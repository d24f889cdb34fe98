"""Streaming jobs that run over a stored trip table until all available data is processed."""

import re
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farehouse import schemas
from farehouse.operators.incremental import filter_by_ingestion_time
from farehouse.operators.scratch import scratch_folder
from farehouse.operators.tables import quote_sql_string
from farehouse.plans.inputs import (
    DEFAULT_SPLIT_AT,
    TRIP_FEEDS,
    Inputs,
    create_scratch_warehouse,
)
from farehouse.quality.deliveries import count_stored_rows
from farehouse.streaming import demand, drain, ingest, monitor, revenue, watch
from farehouse.warehouse import Warehouse, gold
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    DIM_LOCATIONS,
    FACT_TRIPS,
    REJECTED_TRIPS,
)

# Caps the micro-batch size, which limits how much is reprocessed after a failure.
FILES_PER_BATCH = 10_000


def _table_glob_pattern(spark: SparkSession, data_dir: str, table: str) -> str:
    # Spark's file source accepts a directory or a glob but not a single file; braces turn the name into a glob.
    return re.sub(r"[^/]+$", r"{\g<0>}", Inputs(spark, data_dir).path(table))


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch(
        spark,
        _table_glob_pattern(spark, data_dir, "trip_records"),
        FILES_PER_BATCH,
        schemas.DELIVERIES,
    )


def _stream_with_restart(
    deliveries: DataFrame,
    warehouse: Warehouse,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    split_at: datetime,
) -> None:
    """Run the job on the loads before `split_at`, then append the rest to the landing directory and restart it."""
    landing_dir = scratch_folder(warehouse.spark, "inbox")
    for batch in (
        filter_by_ingestion_time(deliveries, before=split_at),
        filter_by_ingestion_time(deliveries, since=split_at),
    ):
        batch.write.mode("append").parquet(landing_dir, compression="zstd")
        drain(job(watch(warehouse.spark, landing_dir, FILES_PER_BATCH), warehouse))


def stream_bronze_load(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Stream trip files into bronze and quarantine across a restart, and count the stored rows per delivery."""
    warehouse = create_scratch_warehouse(spark, BRONZE_TRIPS)
    _stream_with_restart(
        Inputs(spark, data_dir).deliveries, warehouse, ingest.into_bronze, split_at
    )
    return count_stored_rows(
        warehouse[BRONZE_TRIPS].rows(), warehouse[REJECTED_TRIPS].rows()
    )


def stream_warehouse_upsert(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Stream trip files through all layers across a restart; return fact keys, totals and ingestion timestamps."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, DIM_LOCATIONS)
    gold.load_locations(warehouse[DIM_LOCATIONS], inputs.silver_zones)
    _stream_with_restart(inputs.deliveries, warehouse, ingest.into_star, split_at)
    keys = [
        "trip_key",
        "pickup_date_key",
        "pickup_location_key",
        "dropoff_location_key",
        "payment_type_key",
    ]
    return warehouse[FACT_TRIPS].rows().select(*keys, "total_amount", "ingestion_ts")


def stream_feeds_to_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current, archived and string-typed feeds, each with its own schema, into a plain catalog table."""
    base_dir = scratch_folder(spark, "feeds")
    table_name = f"streamed_trips_{uuid.uuid4().hex}"
    schema_ddl = schemas.to_ddl(
        {"trip_id": "string"} | schemas.SOURCE | {"ingestion_ts": "timestamp_ntz"}
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet LOCATION {quote_sql_string(f'{base_dir}/trips')}"
    )
    feed_patterns = [
        _table_glob_pattern(spark, data_dir, table) for table in TRIP_FEEDS
    ]
    ingest.load_feeds(
        spark, feed_patterns, table_name, f"{base_dir}/checkpoints", FILES_PER_BATCH
    )
    return spark.table(table_name).drop("ingestion_ts")


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly pickup counts per zone, without double-counting redeliveries or corrections."""
    warehouse = create_scratch_warehouse(spark, demand.HOURLY_DEMAND)
    drain(demand.hourly_demand(_read_trip_stream(spark, data_dir), warehouse))
    return warehouse[demand.HOURLY_DEMAND].rows()


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups, starting a new session after a gap of more than 30 minutes."""
    warehouse = create_scratch_warehouse(spark, demand.BUSY_PERIODS)
    drain(demand.busy_periods(_read_trip_stream(spark, data_dir), warehouse))
    return warehouse[demand.BUSY_PERIODS].rows()


def stream_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly revenue per borough, with corrections replacing earlier amounts."""
    warehouse = create_scratch_warehouse(spark, revenue.BOROUGH_REVENUE)
    drain(
        revenue.borough_revenue(
            _read_trip_stream(spark, data_dir), warehouse, Inputs(spark, data_dir).zones
        )
    )
    return warehouse[revenue.BOROUGH_REVENUE].rows()


def stream_reversal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match charges with reversals timestamped within 90 days of them, regardless of arrival order."""
    warehouse = create_scratch_warehouse(spark, revenue.REVERSAL_MATCHES)
    drain(revenue.reversal_matches(_read_trip_stream(spark, data_dir), warehouse))
    return warehouse[revenue.REVERSAL_MATCHES].rows()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults per vendor over four-week sliding windows of ingestion time."""
    warehouse = create_scratch_warehouse(spark, monitor.VENDOR_FAULTS)
    drain(monitor.vendor_faults(_read_trip_stream(spark, data_dir), warehouse))
    return warehouse[monitor.VENDOR_FAULTS].rows()
