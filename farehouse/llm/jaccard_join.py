"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses the filters from PPJoin+ (Xiao et al., "Efficient similarity joins for near duplicate detection"):

1. Identical texts are deduplicated, first within each task and then across the shuffle.
2. Shingles are counted over the whole corpus, and each set is sorted by ascending frequency.
3. Similar sets must share a shingle in their short prefixes, so prefix shingles are the join keys. Most texts are
   pruned here because their prefix contains only shingles that occur nowhere else.
4. Candidates pass through the length, positional and suffix filters, and each remaining pair is verified once.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from farehouse.llm.arrays import Ragged, lookup_indices
from farehouse.llm.frames import (
    split_by_candidate_keys,
    text_digest,
    aggregate_for_join,
    temp_column_name,
    with_lookup,
)
from farehouse.llm.linking import (
    BLOCK_TOKENS,
    Candidates,
    SetSimilarityJoin,
    as_fraction,
)
from farehouse.llm.words import shingle_sets
from farehouse.operators.scratch import Scratch, materialize

_CHUNK_BYTES = 4 * 2**20
# A token packs a shingle's frequency class above 56 bits of its hash, so that rare tokens sort first.
_HASH_BITS = 56
_HASH_MASK = 2**_HASH_BITS - 1
_CLASSES_PER_DOUBLING = 6
_SUFFIX_PARTS = 8
_PACKED_SCHEMA = "chunk long, bucket long, keys binary, counts binary"


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct texts with counts. Once a text repeats in a batch, later batches emit only counts."""
    seen_digests = pa.array([], pa.binary())
    for batch in batches:
        codes = batch["digest"].dictionary_encode().indices.to_numpy()
        _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        digests, texts = batch.take(first_idx).columns
        is_new = pc.invert(pc.is_in(digests, value_set=seen_digests))
        seen_digests = pa.concat_arrays(
            [seen_digests, digests.filter(pc.and_(is_new, pa.array(counts > 1)))]
        )
        yield pa.record_batch(
            {
                "digest": digests,
                "text": pc.if_else(is_new, texts, None),
                "copies": counts,
            }
        )


def _deduplicate_texts(docs: DataFrame, text: str, num_chunks: int) -> DataFrame:
    """Return distinct texts with their counts, partitioned by `chunk`. This is the only shuffle of full texts."""
    texts_df = docs.select(
        text_digest(text).alias("digest"), coalesce(text, lit("")).alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        _deduplicate_batches, "digest binary, text string, copies long"
    )
    chunked_df = partial_counts_df.withColumn(
        "chunk", pmod(xxhash64("digest"), num_chunks)
    ).repartition("chunk")
    any_text = first("text", ignorenulls=True).alias("text")
    return chunked_df.groupBy("chunk", "digest").agg(
        any_text, F.sum("copies").alias("copies")
    )


def _compute_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return (bucket << 32 | 32-bit key) for each shingle. Key collisions only overestimate shingle frequencies."""
    return ((shingles >> 32) * num_buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _count_chunk(chunk: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count a chunk's shingles, packed into one row per bucket. Even a hot shingle is emitted only once per chunk."""
    counter_keys, counts = np.unique(
        _compute_counter_keys(shingle_sets(chunk["text"], width).values, num_buckets),
        return_counts=True,
    )
    bucket = (counter_keys >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(bucket, prepend=-1, append=num_buckets))
    columns = {
        "chunk": np.full(len(offsets) - 1, chunk["chunk"][0].as_py()),
        "bucket": bucket[offsets[:-1]],
        "keys": Ragged(counter_keys.astype(np.uint32), offsets).to_packed(),
        "counts": Ragged(counts.astype(np.uint32), offsets).to_packed(),
    }
    return pa.table(columns)


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return, per chunk, the frequency classes of its keys that occur in multiple texts."""
    keys, counts = (
        Ragged.from_packed(bucket[name], np.uint32) for name in ("keys", "counts")
    )
    _, key_idx = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(key_idx, counts.values)[key_idx]
    shared = keys.where(totals > 1)
    freq_classes = Ragged(
        (np.log2(totals[totals > 1]) * _CLASSES_PER_DOUBLING).astype(np.uint8),
        shared.offsets,
    )
    frequencies = bucket.select(["chunk", "bucket"]).append_column(
        "keys", shared.to_packed()
    )
    return frequencies.append_column("counts", freq_classes.to_packed()).filter(
        shared.sizes > 0
    )


def _order_chunk_tokens(
    chunk: pa.Table,
    frequencies: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    """Return each text's set size and sorted shared tokens. Tokens are empty if its prefix has only unique shingles."""
    sets = shingle_sets(chunk["text"], width)
    keys = Ragged.from_packed(frequencies["keys"], np.uint32)
    counter_keys = (
        np.repeat(frequencies["bucket"].to_numpy().astype(np.uint64), keys.sizes) << 32
        | keys.values
    )
    class_lookup = np.append(
        Ragged.from_packed(frequencies["counts"], np.uint8).values, 0
    ).astype(np.uint64)
    freq_classes = class_lookup[
        lookup_indices(_compute_counter_keys(sets.values, num_buckets), counter_keys)
    ]
    shared = Ragged(
        freq_classes << _HASH_BITS | sets.values & _HASH_MASK, sets.offsets
    ).where(freq_classes > 0)
    is_candidate = (
        shared.sizes * threshold.denominator >= sets.sizes * threshold.numerator
    )
    tokens = shared.where(np.repeat(is_candidate, shared.sizes)).as_sets()
    with_sizes = chunk.select(["digest", "copies"]).append_column(
        "size", pa.array(sets.sizes)
    )
    return with_sizes.append_column("tokens", tokens.to_lists())


def _build_ordered_sets(
    docs: DataFrame, text: str, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = max(math.ceil(total_bytes / _CHUNK_BYTES), num_partitions)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk(chunk, width, num_chunks)

    def order_tokens(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _order_chunk_tokens(chunk, frequencies, width, num_chunks, threshold)

    by_chunk = _deduplicate_texts(docs, text, num_chunks).groupBy("chunk")
    frequencies_df = (
        by_chunk.applyInArrow(count_shingles, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _PACKED_SCHEMA)
    )
    schema = "digest binary, copies long, size long, tokens array<long>"
    ordered_df = by_chunk.cogroup(frequencies_df.groupBy("chunk")).applyInArrow(
        order_tokens, schema
    )
    return ordered_df.withColumn("node", monotonically_increasing_id())


def _with_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's probe prefix, which any match must overlap, and index prefix, which a larger match must overlap."""

    def prefix_length(min_overlap_ratio: Fraction) -> Column:
        numerator, denominator = min_overlap_ratio.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        return greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")

    prefix_columns = {
        "keys": F.slice("tokens", 1, prefix_length(threshold)),
        "n_indexed": prefix_length(2 * threshold / (1 + threshold)),
        "anchor": array_min(
            transform("tokens", lambda token: token.bitwiseAND(_HASH_MASK))
        ),
    }
    keyed_df = sets.where(size("tokens") > 0).drop("digest").withColumns(prefix_columns)
    return keyed_df.withColumn("hub", try_element_at("keys", lit(-1)))


def _positional_filter(sets: Ragged) -> Callable[[Candidates], np.ndarray]:
    """Build a filter requiring both sets to have enough tokens left to reach the minimum overlap.

    Tokens are counted from the first common token, since the sets share nothing before it.
    """
    sizes = sets.sizes

    def can_match(pairs: Candidates) -> np.ndarray:
        return (
            np.minimum(
                sizes[pairs.probe] - pairs.probe_at,
                sizes[pairs.others] - pairs.other_at,
            )
            >= pairs.needed
        )

    return can_match


def _suffix_filter(sets: Ragged) -> Callable[[Candidates], np.ndarray]:
    """Build a filter that bounds the overlap by splitting both suffixes at the same pivot tokens.

    Corresponding segments share at most as many tokens as the shorter one contains.
    """
    stride = len(sets.values)
    search_keys = sets.owners * stride + sets.values

    def can_match(pairs: Candidates) -> np.ndarray:
        probe_tokens = sets[pairs.probe]
        probe_splits = np.arange(_SUFFIX_PARTS + 1) * len(probe_tokens) // _SUFFIX_PARTS
        pivots = np.append(probe_tokens[probe_splits[:-1]], stride)
        candidate_idx = pairs.others[:, None]
        candidate_splits = (
            np.searchsorted(search_keys, candidate_idx * stride + pivots)
            - sets.offsets[candidate_idx]
        )
        probe_lengths = np.diff(np.maximum(probe_splits, pairs.probe_at[:, None]))
        candidate_lengths = np.diff(
            np.maximum(candidate_splits, pairs.other_at[:, None])
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1) >= pairs.needed

    return can_match


def _assign_duplicate_groups(
    docs: DataFrame,
    threshold: float,
    width: int,
    id_column: str,
    text: str,
    block_tokens: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's id, digest, n_shingles, n_links (if counted), and its group's size and `first` (id, digest)."""
    min_similarity = as_fraction(threshold)
    with Scratch() as scratch:
        metadata_df = docs.select(
            id_column, text_digest(text), octet_length(text)
        ).toDF("id", "digest", "bytes")
        rows_df = scratch.keep(metadata_df)
        sets = scratch.keep(
            _build_ordered_sets(
                docs,
                text,
                rows_df.agg(F.sum("bytes")).first()[0] or 0,
                width,
                min_similarity,
            )
        )
        join = SetSimilarityJoin(
            min_similarity, scratch, (_positional_filter, _suffix_filter), block_tokens
        )
        components_df = (join.links if count_links else join.components)(
            _with_prefixes(sets, min_similarity)
        )
        texts_df = sets.where("size > 0").join(components_df, "node", "left")
        label = coalesce("label", when(col("copies") > 1, col("node"))).alias("label")
        texts_df = texts_df.select(
            "digest", "size", label, expr("coalesce(links, 0) + copies - 1 AS links")
        )
        sort_key = struct(isnull("id").alias("unnamed"), "id", "digest")
        labelled_df = scratch.keep(
            rows_df.join(texts_df, "digest", "left")
            .drop("bytes")
            .fillna(0, ["size", "links"])
        )
        singletons_df = labelled_df.where("label IS NULL").withColumns(
            {"first": sort_key, "group_size": lit(1).cast("long")}
        )
        duplicates_df = labelled_df.where("label IS NOT NULL")
        groups_df = aggregate_for_join(
            duplicates_df,
            ["label"],
            F.min(sort_key).alias("first"),
            count("*").alias("group_size"),
        )
        grouped_df = singletons_df.unionByName(
            duplicates_df.join(groups_df, "label")
        ).drop("label")
        return materialize(
            grouped_df.withColumnsRenamed({"size": "n_shingles", "links": "n_links"})
        )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each input row's id, `n_shingles`, `component_id`, `n_links` and `group_size`. Other columns are ignored.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set contains its distinct `width`-word shingles,
    or a single shingle of all its words if it is shorter. Shingles are compared by hash. Two rows are linked if the
    Jaccard similarity of their sets is at least `threshold`. `n_links` counts the other rows linked to a row, including
    exact duplicates, and `component_id` is the smallest id in its connected component.

    Null texts and texts with no words match nothing. Rows with a null id are included, but `component_id` is only null
    if the component has no other id. An empty input returns an empty result. `block_tokens` controls task size and does
    not affect the result.
    """
    grouped_df = _assign_duplicate_groups(
        docs, threshold, width, id_column, text, block_tokens, count_links=True
    )
    component_id = col("first.id").alias("component_id")
    return grouped_df.select(
        col("id").alias(id_column), "n_shingles", component_id, "n_links", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep the full row with the smallest id from each connected component of `find_similar_documents`.

    Links are not counted, which avoids comparing every pair in a large group of near duplicates. Ties on id are broken
    by text digest. Rows with the same id and text are deduplicated, first within each task, so that a heavily repeated
    row does not cause skew. All rows with no words are kept.
    """
    grouped_df = _assign_duplicate_groups(
        docs, threshold, width, id_column, text, block_tokens, count_links=False
    )
    grouped_df = grouped_df.where("group_size > 1")
    is_first = col("id").eqNullSafe(col("first.id")) & (
        col("digest") == col("first.digest")
    )
    keep_flags_df = grouped_df.select(
        struct("id", "digest").alias("key"), is_first.alias("stays")
    ).distinct()
    candidates_df, remaining_df = split_by_candidate_keys(
        docs, col(id_column), grouped_df.select("id"), only=col(text).rlike(r"\S")
    )
    key_col = temp_column_name()
    flag_col = temp_column_name()
    row_num_col = temp_column_name()
    keyed_df = candidates_df.withColumn(
        key_col, struct(col(id_column).alias("id"), text_digest(text).alias("digest"))
    )
    ranked_df = keyed_df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    flagged_df = with_lookup(
        ranked_df.where(col(row_num_col) == 1), col(key_col), keep_flags_df, flag_col
    )
    deduplicated_df = flagged_df.where(col(flag_col).isNull() | col(flag_col)["stays"])
    return remaining_df.union(deduplicated_df.drop(key_col, flag_col, row_num_col))
