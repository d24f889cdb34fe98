"""Incremental loading: high-water marks and filters that avoid a full table scan for each batch."""

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, to_date

from farehouse.functions.times import EPOCH, timestamp_ntz_literal
from farehouse.operators.joins import can_broadcast, join_null_safe
from farehouse.operators.tables import Table

STAMP = "ingestion_ts"
STAMP_DATE = "ingestion_date"

# Limit the sparse rows whose keys are broadcast to this fraction of the batch or this count, whichever is larger.
_MAX_SPARSE_FRACTION = 0.1
FEW_KEYS = 20_000


def high_water_mark(table: Table) -> datetime:
    """Return the latest ingestion timestamp, or 1970-01-01 if empty. Scans only the last date if partitioned by it."""
    df = table.read()
    if table.spec.partition_by[:1] == (STAMP_DATE,):
        dates = [partition[0] for partition in table.partitions()]
        if not dates:
            return EPOCH
        df = df.where(col(STAMP_DATE) == lit(max(dates)).cast("date"))
    return df.agg(F.max(STAMP)).first()[0] or EPOCH


def filter_by_ingestion_time(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return rows ingested at or after `since` and before `before`, pruning ingestion date partitions."""
    has_date_col = STAMP_DATE in df.columns
    if since is not None:
        df = df.where(col(STAMP) >= timestamp_ntz_literal(since))
        df = (
            df.where(col(STAMP_DATE) >= to_date(timestamp_ntz_literal(since)))
            if has_date_col
            else df
        )
    if before is not None:
        df = df.where(col(STAMP) < timestamp_ntz_literal(before))
        df = (
            df.where(col(STAMP_DATE) <= to_date(timestamp_ntz_literal(before)))
            if has_date_col
            else df
        )
    return df


def filter_from_watermark(df: DataFrame, target: Table) -> DataFrame:
    """Return rows at or after the target's watermark. For upserts: reprocesses the last load in case it has grown."""
    return filter_by_ingestion_time(df, since=high_water_mark(target))


def filter_after_watermark(df: DataFrame, target: Table) -> DataFrame:
    """Return rows strictly after the target's watermark. For appends, which must not process a load twice."""
    return df.where(col(STAMP) > timestamp_ntz_literal(high_water_mark(target)))


def collect_distinct_literals(df: DataFrame, name: str) -> list[Column]:
    """Collect the distinct values of a low-cardinality column, such as a month, as literals for predicate pushdown."""
    values = df.select(name).distinct().select(col(name).cast("string")).collect()
    return [lit(value).cast(df.schema[name].dataType) for (value,) in values]


def possible_matches(
    table: Table, batch: DataFrame, key: Sequence[str], scope: str
) -> DataFrame:
    """Return a superset of the stored rows that share a key with the batch, without shuffling the table.

    `scope` is a low-cardinality column determined by the key, such as a trip's month. Months absent from the batch
    are not read. Months with few batch rows are filtered by a size-checked broadcast semi join, so that
    late-arriving rows do not pull the full history into the downstream join. Only the batch is counted.
    """
    stored_df = table.read()
    if not table.partitions():
        return stored_df
    batch_counts = _count_rows_by_value(batch, scope)
    sparse_values = _find_sparse_values(batch_counts)

    def in_scope(values: Collection[str]) -> Column:
        return col(scope).isin(
            [lit(value).cast(batch.schema[scope].dataType) for value in sorted(values)]
        )

    dense_df = stored_df.where(in_scope(batch_counts.keys() - sparse_values))
    if not sparse_values:
        return dense_df
    sparse_keys = broadcast(batch.where(in_scope(sparse_values)).select(*key))
    return dense_df.union(
        join_null_safe(
            stored_df.where(in_scope(sparse_values)), sparse_keys, key, "left_semi"
        )
    )


def _count_rows_by_value(df: DataFrame, name: str) -> dict[str, int]:
    return dict(
        df.groupBy(name).count().select(col(name).cast("string"), "count").collect()
    )


def _find_sparse_values(batch_counts: dict[str, int]) -> set[str]:
    """Return the batch's least frequent values whose combined row count fits the sparse and broadcast limits."""
    rarest_first = sorted(batch_counts, key=lambda value: (batch_counts[value], value))
    max_rows = max(_MAX_SPARSE_FRACTION * sum(batch_counts.values()), FEW_KEYS)
    running_totals = accumulate(batch_counts[value] for value in rarest_first)
    return {
        value
        for value, total in zip(rarest_first, running_totals)
        if total <= max_rows and can_broadcast(total)
    }
