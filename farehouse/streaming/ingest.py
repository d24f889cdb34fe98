"""Streaming ingestion into bronze, through to the star schema, or into a caller-provided catalog table."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from farehouse.operators.incremental import collect_distinct_literals
from farehouse.sources.filesystem import Location
from farehouse.streaming.files import (
    Batch,
    batch_time,
    drain,
    build_batch_writer,
    watch,
)
from farehouse.warehouse import bronze, gold, maintenance, run
from farehouse.warehouse.catalog import DELIVERY_TABLES, SILVER_TRIPS, Warehouse


def into_bronze(
    deliveries: DataFrame, warehouse: Warehouse, job: str = "bronze"
) -> DataStreamWriter:
    """Append each file to bronze exactly once and quarantine rejected rows. Use a distinct `job` for each feed."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze.store_deliveries(warehouse, batch_df, batch.id)

    return build_batch_writer(deliveries, warehouse, job, DELIVERY_TABLES, write_batch)


def into_star(
    deliveries: DataFrame, warehouse: Warehouse, job: str = "star"
) -> DataStreamWriter:
    """Load each batch through all layers with `run.run_feed`. Files may arrive out of ingestion timestamp order."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        run.run_feed(warehouse, batch.id, batch_df)
        if batch.is_merge_due:
            maintenance.merge_small_files(warehouse)

    return build_batch_writer(
        deliveries,
        warehouse,
        job,
        (*DELIVERY_TABLES, SILVER_TRIPS, *gold.STAR_TABLES),
        write_batch,
    )


def build_append_writer(
    deliveries: DataFrame, table_name: str, checkpoint: str
) -> DataStreamWriter:
    """Build a writer that appends valid rows to an existing catalog table, setting ingestion_ts to the UTC batch time.

    A retried batch keeps its timestamp, so it appends only the rows not yet written with that ingestion_ts.
    """
    target = bronze.NamedTable(deliveries.sparkSession, table_name)
    last_started_marker = Location(deliveries.sparkSession, checkpoint) / "last_begun"

    def write_batch(df: DataFrame, batch_number: int) -> None:
        if last_started_marker.exists() and last_started_marker.read_text() == str(
            batch_number
        ):
            existing = df.sparkSession.table(table_name)
            df = df.exceptAll(
                existing.where(
                    col("ingestion_ts").isin(
                        collect_distinct_literals(df, "ingestion_ts")
                    )
                )
            )
        else:
            last_started_marker.update_text(str(batch_number))
        target.insert(df)

    valid_rows = target.rows_for(deliveries.withColumn("ingestion_ts", batch_time()))
    return valid_rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )


def load_feeds(
    spark: SparkSession,
    feed_dirs: Sequence[str],
    table_name: str,
    checkpoint_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Stream new files from each directory into `table_name`, reading each feed with its own schema, then stop.

    Feeds run sequentially because a plain table supports only one writer at a time. Processed files are
    tracked under `checkpoint_root`.
    """
    for feed_dir in feed_dirs:
        checkpoint = (
            f"{checkpoint_root}/{hashlib.sha256(feed_dir.encode()).hexdigest()[:16]}"
        )
        drain(
            build_append_writer(
                watch(spark, feed_dir, files_per_batch), table_name, checkpoint
            )
        )
