"""Copy-on-write MERGE for plain Parquet tables.

The first pass reads only keys and versions to determine how the batch affects each partition. The second writes the
batch and rewrites only the files that contain superseded rows.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from farehouse.functions.measures import sum_columns
from farehouse.operators.joins import bloom_left_join, anti_join_keys
from farehouse.operators.journal import Segment
from farehouse.operators.scratch import Scratch
from farehouse.operators.tables import Partition, Table, is_in_partitions
from farehouse.schemas import to_ddl

# A single-partition batch with at least this many rows produces well-sized files without rebalancing.
_MANY_ROWS = 10_000_000

_log = logging.getLogger(__name__)


class Change(NamedTuple):
    """A count of incoming keys with the same merge outcome. `source` is None for keys not yet in the table."""

    source: Segment | None
    target: Partition
    applied: bool
    keys: int


def upsert(
    table: Table,
    incoming_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    candidates: DataFrame | None = None,
    rebalance: bool = True,
) -> list[Change]:
    """Insert rows with new keys and update existing rows where the incoming row is newer by `order_cols`.

    `incoming_df` must have one row per key. Ties keep the existing row, so replayed or late batches are safe.
    `candidates` is a subset of the table known to contain every match; see `incremental.possible_matches`.
    `rebalance` is unnecessary for rows read from a table with the same partitioning.
    Returns the applied updates, counted per source segment and target partition.
    """
    with table.writing(), Scratch() as scratch:
        if not table.partitions():
            table.append(incoming_df, rebalance)
            return []
        existing_df = table.read() if candidates is None else candidates
        outcomes = _classify_incoming_rows(
            table, existing_df, incoming_df, key, order_cols, scratch
        )
        changes = [
            Change(
                None if source is None else tuple(source),
                tuple(target),
                applied,
                key_count,
            )
            for source, target, applied, key_count in outcomes.groupBy(
                "source", "target", "applied"
            )
            .count()
            .collect()
        ]
        if any(change.applied for change in changes):
            _write_changes(
                table,
                _filter_applied_rows(table, incoming_df, key, outcomes, changes),
                key,
                outcomes,
                changes,
                rebalance,
            )
    _log_outcome(table, changes)
    return _get_applied_updates(changes)


def count_partition_moves(table: Table, updates: list[Change]) -> DataFrame:
    """Count the rows that an upsert moved out of and into each partition."""
    partition_names = table.spec.partition_by
    moves = [update for update in updates if update.source[:-1] != update.target]
    move_counts = [(*move.source[:-1], move.keys, 0) for move in moves] + [
        (*move.target, 0, move.keys) for move in moves
    ]
    schema = to_ddl(
        dict.fromkeys(partition_names, "string")
        | {"moved_out": "bigint", "moved_in": "bigint"}
    )
    partition_cols = (
        col(name).cast(table.spec.stored_columns[name]).alias(name)
        for name in partition_names
    )
    return (
        table.spark.createDataFrame(move_counts, schema)
        .groupBy(*partition_cols)
        .agg(*sum_columns("moved_out", "moved_in"))
    )


def _get_applied_updates(changes: list[Change]) -> list[Change]:
    return [
        change for change in changes if change.applied and change.source is not None
    ]


def _log_outcome(table: Table, changes: list[Change]) -> None:
    inserted = sum(change.keys for change in changes if change.source is None)
    updated = sum(change.keys for change in _get_applied_updates(changes))
    skipped = sum(change.keys for change in changes if not change.applied)
    _log.info(
        "%s: %d rows inserted, %d updated, %d not newer",
        table.name,
        inserted,
        updated,
        skipped,
    )


def _classify_incoming_rows(
    table: Table,
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return each incoming row's source segment, target partition and `applied` flag. The key is null for inserts."""
    version = struct(*order_cols)
    incoming_versions = incoming_df.select(key, version, table.partition_values()).toDF(
        key, "new", "target"
    )
    existing_versions = existing_df.select(key, version, table.segment_values()).toDF(
        key, "old", "source"
    )
    applied = col("old").isNull() | (col("new") > col("old"))
    existing_key = when(col("source").isNotNull(), col(key))
    outcomes = bloom_left_join(incoming_versions, existing_versions, key, scratch)
    return scratch.keep(
        outcomes.select(
            existing_key.alias(key), "source", "target", applied.alias("applied")
        )
    )


def _filter_applied_rows(
    table: Table,
    incoming_df: DataFrame,
    key: str,
    outcomes: DataFrame,
    changes: list[Change],
) -> DataFrame:
    """Return the rows to insert or update. Partition pruning skips fully replayed loads without reading them."""
    target_partitions = {change.target for change in changes if change.applied}
    stale_keys = outcomes.where(
        ~col("applied") & is_in_partitions(col("target"), target_partitions)
    ).select(key)
    stale_count = sum(
        change.keys
        for change in changes
        if not change.applied and change.target in target_partitions
    )
    applied_df = anti_join_keys(
        incoming_df.where(table.within(target_partitions)),
        stale_keys,
        stale_count,
        table.rebalanced,
    )
    return applied_df.select(*table.spec.stored_columns)


def _is_large_single_partition_write(changes: list[Change]) -> bool:
    applied = [change for change in changes if change.applied]
    return (
        len({change.target for change in applied}) == 1
        and sum(change.keys for change in applied) >= _MANY_ROWS
    )


def _write_changes(
    table: Table,
    applied_df: DataFrame,
    key: str,
    outcomes: DataFrame,
    changes: list[Change],
    rebalance: bool,
) -> None:
    """Write the inserted and updated rows, and rewrite the affected segments without their superseded rows."""
    updates = _get_applied_updates(changes)
    affected_segments = {update.source for update in updates}
    superseded_count = sum(update.keys for update in updates)
    existing_df = (
        table.read()
        .where(table.in_segments(affected_segments))
        .select(*applied_df.columns)
    )
    unchanged_df = anti_join_keys(
        existing_df,
        outcomes.where("applied").select(key).dropna(),
        superseded_count,
        table.rebalanced,
    )
    if rebalance and not _is_large_single_partition_write(changes):
        applied_df = table.rebalanced(applied_df)
    table.replace(
        affected_segments, unchanged_df.unionByName(applied_df), rebalance=False
    )
