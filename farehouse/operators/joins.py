"""Null-safe joins, Bloom filter joins, and broadcast joins chosen by row count."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from farehouse.operators.scratch import Scratch
from farehouse.operators.sieve import Sieve

# A broadcast table of this many trip keys takes about 100 MB.
MOST_BROADCAST_KEYS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def bloom_left_join(
    left: DataFrame, right: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Left join, shuffling only the rows that pass a Bloom filter. The result is valid until `scratch` exits."""
    bloom_filter = Sieve.of_shared(left.select(key), right.select(key), scratch)
    left_candidates, left_unmatched = bloom_filter.split(left, key)
    right_candidates, _ = bloom_filter.split(right, key)
    return left_candidates.join(right_candidates, key, "left").unionByName(
        left_unmatched, allowMissingColumns=True
    )


def can_broadcast(key_count: int) -> bool:
    return key_count <= MOST_BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit; otherwise a join shuffles `df`. Assumes narrow rows."""
    return broadcast(df) if can_broadcast(row_count) else df


def anti_join_keys(
    df: DataFrame,
    keys: DataFrame,
    key_count: int,
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Anti join `df` with the `key_count` rows of `keys`. A small key set is broadcast to avoid a shuffle.

    Otherwise only rows that pass a Bloom filter are shuffled, and `post_shuffle` is applied to those the join keeps.
    """
    if key_count == 0:
        return df
    if can_broadcast(key_count):
        return df.join(broadcast(keys), keys.columns, "left_anti")
    candidates_df, unmatched_df = Sieve.of(keys, key_count).split(df, *keys.columns)
    return post_shuffle(
        candidates_df.join(keys, keys.columns, "left_anti")
    ).unionByName(unmatched_df)
