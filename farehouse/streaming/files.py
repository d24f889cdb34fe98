"""Streaming source for trip files, and helpers shared by all streaming jobs."""

import json
import math
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.times import from_micros
from farehouse.operators.tables import Partition, Table, TableSpec
from farehouse.schemas import DELIVERIES, Columns, to_ddl
from farehouse.sources.trip_files import (
    conform_to_schema,
    infer_type_overrides,
    ingestion_metadata_columns,
)
from farehouse.warehouse.catalog import Warehouse

# Number of batches between compactions, which keep a long-running stream from accumulating small files.
BATCHES_PER_MERGE = 100


class Batch(NamedTuple):
    """A micro-batch. Its `id` is stable across retries and, unlike its `number`, is never reused."""

    id: str
    number: int

    @property
    def is_merge_due(self) -> bool:
        return self.number > 0 and self.number % BATCHES_PER_MERGE == 0


def batch_time() -> Column:
    """Return the micro-batch timestamp in UTC, which is stable across retries."""
    return from_micros(unix_micros(current_timestamp()))


def watch(
    spark: SparkSession,
    pattern: str,
    files_per_batch: int | None = None,
    layout: Columns | None = None,
) -> DataFrame:
    """Stream one feed's Parquet files from a directory or glob pattern, conformed to the same schema as a batch load.

    `layout` overrides the declared column types and is inferred from an existing file by default.
    Missing ingestion metadata is filled with the file path, the row number and the batch timestamp.
    """
    reader = spark.readStream.schema(
        to_ddl(
            DELIVERIES
            | (infer_type_overrides(spark, pattern) if layout is None else layout)
        )
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file that is a week older than the newest one.
    stream = reader.option("maxFileAge", "36500d").parquet(pattern)
    return conform_to_schema(stream, defaults=ingestion_metadata_columns(batch_time()))


def drain(writer: DataStreamWriter) -> None:
    """Process all available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    tables: Collection[TableSpec],
    write_batch: Callable[[DataFrame, Batch], object],
) -> DataStreamWriter:
    """Build a foreachBatch writer that updates `tables` via `write_batch`. Each batch waits for the warehouse lease."""
    warehouse.open(*tables)
    checkpoint = warehouse.location / f"_streams/{job}"

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers restart at 0 with a new checkpoint. Its new query ID keeps batches from looking like retries.
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        with warehouse.lease.held(patience=math.inf):
            for spec in tables:
                warehouse[spec].recover()
            write_batch(
                batch_df, Batch(f"{job}-{query_id}-{batch_number}", batch_number)
            )

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint)
    )


def rewrite_partitions_once(
    table: Table,
    batch: Batch,
    partitions: Collection[Partition],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite `partitions` by applying `transform` to their rows, once per batch.

    Each row stores the ID of the batch that last wrote it, which makes retries idempotent.
    """
    already_written = table.read().where(
        table.within(partitions) & (col("batch_id") == batch.id)
    )
    if partitions and already_written.isEmpty():
        table.rewrite(
            partitions,
            lambda df: transform(df.drop("batch_id")).withColumn(
                "batch_id", lit(batch.id)
            ),
        )
