"""Find hashes shared by multiple owners, and the first owner of each, in arrays of mostly unique hashes.

Hashes are partitioned into buckets and shuffled as arrays, which avoids creating a row for each unshared hash.
For a hot key within a chunk, only the first and last owner are sent to the key's bucket, as representatives. Its other
entries are deferred: they are salted across all buckets and resolved by a join that Spark can split to handle skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from farehouse.llm.arrays import sizes_to_offsets, lookup_indices, to_contiguous_array
from farehouse.llm.frames import aggregate_for_join
from farehouse.llm.memory import release_memory
from farehouse.operators.scratch import Scratch
from farehouse.schemas import to_ddl

# Approximate number of hashes per chunk before the shuffle, and per bucket after it.
BUCKET_HASHES = 2**18
_HOT_KEY_THRESHOLD = 16
_ORDINARY, _ENVOY, _WAITING = range(3)


def _explode_entries(batch: pa.RecordBatch | pa.Table, key: str) -> pa.Table:
    """Explode to one row per `key` element, zipping the other list columns and repeating the scalar columns."""
    parent_idx = pc.list_parent_indices(to_contiguous_array(batch[key]))
    columns = (to_contiguous_array(column) for column in batch.columns)
    exploded = [
        column.flatten() if pa.types.is_list(column.type) else column.take(parent_idx)
        for column in columns
    ]
    return pa.table(exploded, names=batch.column_names)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            _explode_entries(batch, key)
            if buffer is None
            else pa.concat_tables([buffer, _explode_entries(batch, key)])
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield buffer


def _find_frequent_entries(
    entries: pa.Table, key: str, owner: str, least: int
) -> tuple[np.ndarray, pa.Table, np.ndarray]:
    """Find the entries whose key occurs `least` or more times.

    Return a boolean mask over `entries`, the matching entries sorted by key and owner, and each key's offsets in them.
    """
    keys = entries[key].to_numpy()
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[least - 1 :]
    is_frequent = (
        lookup_indices(
            keys, shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        )
        >= 0
    )
    frequent = (
        entries.filter(is_frequent)
        .combine_chunks()
        .sort_by([(key, "ascending"), (owner, "ascending")])
    )
    return (
        is_frequent,
        frequent,
        sizes_to_offsets(np.unique(frequent[key].to_numpy(), return_counts=True)[1]),
    )


def _partition_chunk(
    chunk: pa.Table, key: str, owner: str, buckets: int
) -> pa.RecordBatch:
    """Assign a `role` to each entry in a chunk and pack the entries into one row per bucket."""
    is_hot, hot_entries, offsets = _find_frequent_entries(
        chunk, key, owner, _HOT_KEY_THRESHOLD
    )
    roles = np.repeat(
        np.int8([_WAITING, _ORDINARY]),
        [len(hot_entries), len(chunk) - len(hot_entries)],
    )
    roles[offsets[:-1]] = roles[offsets[1:] - 1] = _ENVOY
    entries = pa.concat_tables([hot_entries, chunk.filter(~is_hot)]).append_column(
        "role", pa.array(roles)
    )
    bucket = (
        entries[key].to_numpy() + np.arange(len(roles)) * (roles == _WAITING)
    ) % buckets
    entries = entries.take(
        np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    )
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    packed = [
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), to_contiguous_array(column))
        for column in entries.columns
    ]
    return pa.record_batch(
        [*packed, bucket_ids], names=[*entries.column_names, "bucket"]
    )


def _resolve_bucket(bucket: pa.Table, key: str, owner: str) -> pa.Table:
    """Return entries whose key has multiple owners, with the smallest as `first`, plus deferred entries with null."""
    entries = _explode_entries(bucket.drop_columns("bucket"), key)
    is_deferred = entries["role"].to_numpy() == _WAITING
    _, duplicates, offsets = _find_frequent_entries(
        entries.filter(~is_deferred), key, owner, 2
    )
    first, last = (
        duplicates[owner].take(np.repeat(idx, np.diff(offsets)))
        for idx in (offsets[:-1], offsets[1:] - 1)
    )
    shared = duplicates.append_column("first", first).filter(pc.not_equal(first, last))
    return pa.concat_tables(
        [shared, entries.filter(is_deferred)], promote_options="default"
    )


def find_shared_hashes(
    df: DataFrame, key: str, owner: str, scratch: Scratch, only_later: bool = False
) -> DataFrame:
    """Return one row per occurrence of a hash that has multiple owners, with the smallest owner as `first`.

    `df` should be materialized. Its `key` column is an array of hashes, and its `owner` column must not be null. Other
    array columns must align with `key` and are exploded with it. With `only_later`, the first owner's rows are
    excluded. The result is only valid for the lifetime of `scratch`.
    """
    size = BUCKET_HASHES
    buckets = math.ceil((df.agg(F.sum(F.size(key))).first()[0] or 1) / size)
    dtypes = (field.dataType for field in df.schema)
    element_types = (
        (dtype.elementType if isinstance(dtype, ArrayType) else dtype).simpleString()
        for dtype in dtypes
    )
    column_types = dict(zip(df.columns, element_types)) | {"role": "tinyint"}

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, key, size):
            yield _partition_chunk(chunk, key, owner, buckets)
        release_memory()

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        return _resolve_bucket(bucket, key, owner)

    packed_schema = to_ddl(
        {name: f"array<{dtype}>" for name, dtype in column_types.items()}
        | {"bucket": "long"}
    )
    by_bucket = df.mapInArrow(partition_batches, packed_schema).groupBy("bucket")
    output_filter = (
        col(owner) > col("first") if only_later else col("first").isNotNull()
    )
    role = col("role")
    entries_df = by_bucket.applyInArrow(
        resolve_bucket, to_ddl(column_types | {"first": column_types[owner]})
    )
    entries_df = scratch.keep(entries_df.where(output_filter | (role != _ORDINARY)))
    first_owners_df = aggregate_for_join(
        entries_df.where(role == _ENVOY), [key], F.min("first").alias("first")
    )
    resolved_df = (
        entries_df.where(role == _WAITING).drop("first").join(first_owners_df, key)
    )
    return entries_df.unionByName(resolved_df).where(output_filter).drop("role")
