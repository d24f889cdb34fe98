"""DataFrame helpers shared by the corpus operators: batched text UDFs, column utilities and skew handling."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)

from farehouse.llm.memory import release_memory
from farehouse.llm.words import SLICE_BYTES, slice_bounds
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.sieve import Sieve

TextFunction = Callable[[pa.Array], pa.Array]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the text. Null is treated as an empty string."""
    return unhex(md5(coalesce(text, lit(""))))


def per_text(
    text: Column | str,
    result_type: str,
    func_factory: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to the output of `sanitize_text`. Each task builds its function once and calls it per slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            for row_slice in slice_bounds(texts, slice_bytes):
                yield func(texts[row_slice].cast(pa.string()))
            release_memory()
        del func
        release_memory()

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again in a pushed-down filter.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` where its first column equals `key`.

    Its remaining columns are added as the struct `output_col`, which is null for unmatched rows.
    """
    join_key = temp_column_name()
    packed_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(join_key),
        F.struct(*lookup_df.columns[1:]).alias(output_col),
    )
    return df.join(packed_df, key == col(join_key), "left").drop(join_key)


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` so that the result can be joined back to `df` with skew handling.

    Spark only splits a skewed join key if it shuffles both sides for the join. The keys are therefore wrapped in a
    no-op expression, which hides from the optimizer that this side is already partitioned by them.
    """
    aggregated_df = df.groupBy(*keys).agg(*aggregates)
    return aggregated_df.withColumns({key: greatest(key, key) for key in keys})


def split_by_candidate_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, only: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without a shuffle, into rows whose key may be in the single-column `keys_df` and all other rows.

    Only the first part then needs shuffling for a join. `keys_df` should be materialized, since the `Sieve` is sized
    by its row count. Rows for which `only` is not true always go to the second part.
    """
    return Sieve.of(keys_df).split(df, key, only=only)


def find_skewed_keys(
    df: DataFrame,
    key: str,
    weight: Column,
    max_weight: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the keys whose total weight exceeds the per-task `max_weight`, with the number of `parts` each needs.

    The result is persisted and counted, and gets a broadcast hint if it is small.
    """
    split_counts_df = df.groupBy(key).agg(
        ceil(F.sum(weight) / max_weight).alias("parts")
    )
    skewed_df = persist(split_counts_df.where("parts > 1"))
    return broadcast_if_small(skewed_df, skewed_df.count())


def with_split_counts(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Add each key's split count as `parts`, defaulting to 1 for keys not returned by `find_skewed_keys`."""
    return df.join(skewed_df, skewed_df.columns[0], "left").withColumn(
        "parts", coalesce("parts", lit(1))
    )
