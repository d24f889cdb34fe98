"""Deduplication to the latest row per key, and SCD Type 2 version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead, row_number, struct, when

from farehouse.operators.scratch import Scratch
from farehouse.operators.sieve import Sieve

IS_LATEST = "_is_latest"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, with nulls ranked lowest. Null keys are treated as equal.

    Spark applies the rank limit both before and after the shuffle, so each task shuffles at most
    one row per key, even for hot keys.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .where("_rank = 1")
        .drop("_rank")
    )


def mark_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add an IS_LATEST flag for the rows that `latest_per_key` would keep, without shuffling the full rows.

    The flag is null for the few rows that Bloom filters leave ambiguous; run `latest_per_key` on those to resolve them.
    When many keys have duplicates, only their key and order columns are ranked, to build a filter of latest versions.
    A row that misses this filter is outdated, and a key's only matching row is its latest, so false positives never
    drop a row. The result is valid only while `scratch` is open.
    """
    duplicate_filter = Sieve.of_repeated(df.select(*key_cols), scratch)
    df = duplicate_filter.mark(df, "_repeated", *key_cols)
    is_latest = when(~col("_repeated"), True)
    if duplicate_filter.has_many_keys:
        latest_versions = latest_per_key(
            df.where("_repeated").select(*key_cols, *order_cols), key_cols, order_cols
        )
        latest_filter = Sieve.of(latest_versions, duplicate_filter.key_count).kept_in(
            scratch
        )
        df = latest_filter.mark(
            df, "_winning", *key_cols, *order_cols, only=col("_repeated")
        )
        tie_filter = Sieve.of_repeated_among_many(
            df.where("_winning").select(*key_cols), scratch
        )
        df = tie_filter.mark(df, "_tied", *key_cols, only=col("_winning"))
        is_latest = is_latest.when(~col("_winning"), False).when(~col("_tied"), True)
    return df.withColumn(IS_LATEST, is_latest).drop("_repeated", "_winning", "_tied")


def build_version_history(
    df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    tracked_cols: Sequence[str],
    tiebreaker_cols: Sequence[str],
) -> DataFrame:
    """Return the rows that change a key's `tracked_cols`, adding version_no, valid_from and valid_to.

    Rows with the same key and timestamp are deduplicated first, keeping the greatest by `tiebreaker_cols`, so the
    per-key window processes one row per load regardless of how many duplicates were delivered.
    """
    key_window = Window.partitionBy(*key_cols).orderBy(timestamp_col)
    return (
        latest_per_key(df, [*key_cols, timestamp_col], tiebreaker_cols)
        .withColumn("_state", struct(*tracked_cols))
        .withColumn(
            "_unchanged", col("_state").eqNullSafe(lag("_state").over(key_window))
        )
        .where("NOT _unchanged")
        .withColumns(
            {
                "version_no": row_number().over(key_window).cast("bigint"),
                "valid_from": col(timestamp_col),
                "valid_to": lead(timestamp_col).over(key_window),
            }
        )
        .drop("_state", "_unchanged")
    )
