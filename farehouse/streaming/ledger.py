"""Ledger of the trips a streaming job has processed: an append-only table partitioned by pickup month and batch.

Each batch's entries are written once. A retried batch reads them back, so it treats the same trips as new.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farehouse.operators.incremental import possible_matches
from farehouse.operators.tables import Table, TableSpec
from farehouse.schemas import TRIP_KEY, TRIP_KEY_COLUMNS, Columns
from farehouse.streaming.files import Batch

# Sentinel batch ID for entries whose small files have been compacted.
_MERGED = "merged"


def ledger_spec(
    name: str, description: str, extra_columns: Columns | None = None
) -> TableSpec:
    return TableSpec(
        "silver",
        name,
        description,
        TRIP_KEY_COLUMNS | (extra_columns or {}),
        bookkeeping={"pickup_month": "date", "batch_id": "string"},
        partition_by=("pickup_month", "batch_id"),
    )


def union_earlier_entries(ledger: Table, batch_df: DataFrame) -> DataFrame:
    """Union a batch with the ledger entries that may match its trip keys, flagging those entries with `is_earlier`."""
    candidates = possible_matches(ledger, batch_df, TRIP_KEY, "pickup_month").select(
        *batch_df.columns, lit(True)
    )
    return batch_df.withColumn("is_earlier", lit(False)).union(candidates)


def record_entries(ledger: Table, entries: DataFrame, batch: Batch) -> DataFrame:
    """Append a batch's entries idempotently and return the stored rows. Compact earlier batches when due."""
    if batch.is_merge_due:
        if uncompacted := {
            (month, batch_id)
            for month, batch_id in ledger.partitions()
            if batch_id not in (_MERGED, batch.id)
        }:
            ledger.rewrite(
                uncompacted, lambda df: df.withColumn("batch_id", lit(_MERGED))
            )
    return ledger.append_once(batch.id, entries)


def record_unseen_rows(ledger: Table, batch_df: DataFrame, batch: Batch) -> DataFrame:
    """Record and return the batch's distinct rows that no earlier batch contained.

    Partial aggregation combines duplicates before the shuffle.
    """
    deduped = (
        union_earlier_entries(ledger, batch_df)
        .groupBy(batch_df.columns)
        .agg(F.max("is_earlier").alias("seen"))
    )
    return record_entries(ledger, deduped.where("NOT seen"), batch)
