"""Passage-level deduplication across documents.

Near-duplicate paragraphs are found with MinHash LSH: the bands are tuned for recall, paragraphs that collide in a band
are verified by exact Jaccard similarity, and each connected component is kept only in its first document.

Paragraph matching misses passages that are embedded in other text or that span several short paragraphs. These are
detected with word windows sampled at content-defined positions (Groot Koerkamp and Pibiri, "The mod-minimizer"). Each
window is likewise kept only in its first document. At the boundaries of a run of duplicate windows, the windows at
every nearby word offset are also compared, so the passage is removed from its first word to its last.

If such a passage was also edited, it may share no full window with its source, but it still shares a shorter one, a
seed. The words around a seed are aligned with the first document that contains it, ignoring line breaks in both,
and the minimum length and exact Jaccard threshold are applied to the passage as a whole.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.alignment import ExcerptBatch, SourceIndex
from farehouse.llm.arrays import (
    Ragged,
    splitmix64,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    make_struct_array,
)
from farehouse.llm.frames import (
    find_skewed_keys,
    per_text,
    sanitize_text,
    split_by_candidate_keys,
    aggregate_for_join,
    temp_column_name,
    with_struct_fields,
    with_lookup,
    with_split_counts,
)
from farehouse.llm.holders import find_shared_hashes
from farehouse.llm.linking import BLOCK_TOKENS, SetSimilarityJoin, as_fraction
from farehouse.llm.words import (
    Words,
    minhash_signatures,
    ngrams,
    rolling_hashes,
    slice_bounds,
)
from farehouse.operators.scratch import Scratch, materialize

_MAX_HASHES = 64
_WINDOW_STEPS = 5
_UNITS_SCHEMA = "paragraphs array<struct<unit long, bands array<long>>>, unit array<long>, start array<int>, seed array<long>"
_BOUNDARY_WINDOWS_SCHEMA = (
    "array<struct<unit: long, before: array<long>, after: array<long>>>"
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CLEANED_SCHEMA = f"text string, has_repeats boolean, n_removed_words long, removed_spans {_SPANS_SCHEMA}"


def tune_bands(
    threshold: float, recall: float, max_hashes: int = _MAX_HASHES
) -> tuple[int, int]:
    """Return the most selective (bands, rows) whose collision probability at the threshold is at least `recall`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


class _WindowSampling(NamedTuple):
    """Parameters for sampling windows of `window_words`, at most `window_step` apart, using `width`-word shingles."""

    width: int
    window_step: int
    window_words: int


@dataclass(frozen=True)
class DeduplicationRules:
    """Criteria for duplicate passages. Those shorter than `min_words` are treated as common phrases and kept."""

    min_words: int = 50
    threshold: float = 0.75
    width: int = 5
    recall: float = 0.99

    def __post_init__(self):
        if self.min_words < self.width + _WINDOW_STEPS:
            raise ValueError(f"min_words must be at least {self.width + _WINDOW_STEPS}")

    @property
    def window_step(self) -> int:
        """The maximum distance between consecutive windows: 9 words by default."""
        return (self.min_words - self.width + 1) // _WINDOW_STEPS

    @property
    def window_words(self) -> int:
        """The window length, chosen so every passage of `min_words` contains a full window: 41 words by default."""
        return self.window_step * (_WINDOW_STEPS - 1) + self.width

    @property
    def seeds(self) -> _WindowSampling:
        """Seed sampling that places a seed in a near-duplicate's longest unedited run: 13 words of 20 by default.

        Each break between runs adds `width - 1` unmatched shingles to both passages, which shared shingles must offset.
        """
        num, denom = as_fraction(self.threshold).as_integer_ratio()
        n_shingles = self.min_words - self.width + 1
        break_cost = 2 * (self.width - 1) * num / max(denom - num, 1)
        longest_run = min(
            max(n_shingles * num / denom, break_cost * (runs - 1)) / runs
            for runs in range(1, n_shingles + 1)
        )
        step = max(math.ceil(longest_run) // 2, 1)
        return _WindowSampling(self.width, step, step + self.width)


class _Paragraphs:
    """The lines in a batch with at least `min_words` words: their word ranges, shingle sets and set hashes."""

    def __init__(self, words: Words, rules: DeduplicationRules):
        lines = words.split_at(words.line_ends())
        selected = np.flatnonzero(lines.sizes >= rules.min_words)
        self.starts = lines.offsets[selected]
        self.ends = lines.offsets[selected + 1]
        self.sets = ngrams(lines.take(selected), rules.width).as_sets()
        self.units = splitmix64(
            np.add.reduceat(self.sets.values, self.sets.offsets[:-1])
        ).view(np.int64)


class _Windows:
    """The hashed windows of a batch that start at the given word offsets."""

    def __init__(
        self,
        words: Words,
        starts: np.ndarray,
        rules: DeduplicationRules | _WindowSampling,
    ):
        self.starts = starts
        self.ends = starts + rules.window_words
        self.units = rolling_hashes(words.values, starts, rules.window_words).view(
            np.int64
        )
        self._first_words = words.offsets[:-1]
        self._offsets = np.searchsorted(starts, words.offsets)

    @classmethod
    def everywhere(cls, words: Words, rules: DeduplicationRules) -> "_Windows":
        return cls(
            words,
            concat_ranges(
                words.offsets[:-1], np.maximum(words.sizes - rules.window_words + 1, 0)
            ),
            rules,
        )

    @classmethod
    def sampled(
        cls, words: Words, rules: DeduplicationRules | _WindowSampling
    ) -> "_Windows":
        """Sample one window per sliding span of words, based on the position of its minimum shingle hash."""
        shingles = ngrams(words, rules.width)
        span = rules.window_words - rules.width + rules.window_step
        minimizers = shingles.values >> 32 << 32 | np.arange(
            len(shingles.values), dtype=np.uint64
        )
        for level in range(math.ceil(math.log2(span))):
            stride = min(2**level, span - 2**level)
            minimizers = np.minimum(minimizers[:-stride], minimizers[stride:])
        span_counts = np.maximum(shingles.sizes - span + 1, 0)
        span_starts = concat_ranges(shingles.offsets[:-1], span_counts)
        is_sampled = np.zeros(len(words.values), bool)
        shift = (
            minimizers[span_starts].astype(np.uint32) - span_starts.astype(np.uint32)
        ) % rules.window_step
        is_sampled[concat_ranges(words.offsets[:-1], span_counts) + shift] = True
        return cls(words, np.flatnonzero(is_sampled), rules)

    def unit_lists(self) -> pa.ListArray:
        return Ragged(self.units, self._offsets).to_lists()

    def start_lists(self) -> pa.ListArray:
        """Return each text's window starts as word offsets within that text."""
        relative_starts = self.starts - np.repeat(
            self._first_words, np.diff(self._offsets)
        )
        return Ragged(relative_starts.astype(np.int32), self._offsets).to_lists()


def _compute_band_keys(shingle_sets: Ragged, bands: int, rows: int) -> pa.ListArray:
    signatures = minhash_signatures(
        shingle_sets.values, shingle_sets.offsets[:-1], bands * rows
    ).reshape(rows, bands, len(shingle_sets))
    keys = splitmix64(np.arange(bands))[:, None]
    for row in signatures:
        keys = splitmix64(keys + row)
    return Ragged(keys.T.ravel(), np.arange(len(shingle_sets) + 1) * bands).to_lists()


def _extract_units(texts: DataFrame, rules: DeduplicationRules) -> DataFrame:
    """Extract each document's paragraphs with band keys, window hashes (`unit`), `start` offsets and `seed` hashes."""
    banding = tune_bands(rules.threshold, rules.recall)
    sampling = rules.seeds

    def extract_batch(batch: pa.Array) -> pa.Array:
        words = Words(batch)
        paragraphs = _Paragraphs(words, rules)
        windows = _Windows.sampled(words, rules)
        banded = make_struct_array(
            unit=paragraphs.units, bands=_compute_band_keys(paragraphs.sets, *banding)
        )
        return make_struct_array(
            paragraphs=pa.ListArray.from_arrays(
                np.searchsorted(paragraphs.starts, words.offsets), banded
            ),
            unit=windows.unit_lists(),
            start=windows.start_lists(),
            seed=_Windows.sampled(words, sampling).unit_lists(),
        )

    return texts.select(
        "id", per_text("text", _UNITS_SCHEMA, lambda: extract_batch).alias("units")
    ).select("id", "units.*")


def _find_candidate_paragraphs(paragraphs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct paragraphs with an LSH collision, each with a containing document and its largest bucket."""
    collisions = find_shared_hashes(
        paragraphs.withColumnRenamed("bands", "band"), "band", "unit", scratch
    )
    by_unit = collisions.join(
        aggregate_for_join(collisions, ["band"], F.count("*").alias("members")), "band"
    ).groupBy("unit")
    return by_unit.agg(
        F.min("id").alias("id"),
        F.max(struct("members", "band"))["band"].alias("anchor"),
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, rules: DeduplicationRules
) -> DataFrame:
    """Add shingles to the candidate paragraphs, recomputing them from the few documents that contain them."""
    banding = tune_bands(rules.threshold, rules.recall)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_bounds(batch["text"]):
                words = Words(batch["text"][rows])
                paragraphs = _Paragraphs(words, rules)
                selected = np.flatnonzero(
                    _is_unit_listed(paragraphs, words, batch["units"][rows])
                )
                shingle_sets = paragraphs.sets.take(selected)
                columns = [
                    paragraphs.units[selected],
                    shingle_sets.to_lists(),
                    _compute_band_keys(shingle_sets, *banding),
                ]
                yield pa.record_batch(columns, names=["node", "tokens", "keys"])

    units_by_doc = candidates.groupBy("id").agg(collect_list("unit").alias("units"))
    candidate_docs, _ = split_by_candidate_keys(
        texts, col("id"), candidates.select("id")
    )
    shingled = candidate_docs.join(units_by_doc, "id").mapInArrow(
        extract_shingles, "node long, tokens array<long>, keys array<long>"
    )
    return shingled.dropDuplicates(["node"]).join(
        candidates.selectExpr("unit AS node", "anchor"), "node"
    )


def _is_unit_listed(
    unit_group: _Paragraphs | _Windows, words: Words, unit_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the units that appear in their own text's entry in `unit_lists`."""
    listed = Ragged.from_lists(unit_lists)
    return (
        lookup_indices(
            unit_group.units + words.text_of(unit_group.starts),
            listed.values + listed.owners,
        )
        >= 0
    )


def _cluster_paragraphs(
    texts: DataFrame,
    paragraphs: DataFrame,
    rules: DeduplicationRules,
    block_tokens: int,
    scratch: Scratch,
) -> DataFrame:
    """Label each paragraph's (id, unit) with its `cluster`, a connected component of verified similar pairs."""
    shingle_sets = scratch.keep(
        _with_shingles(
            texts, scratch.keep(_find_candidate_paragraphs(paragraphs, scratch)), rules
        )
    )
    set_metadata = {
        "size": size("tokens").cast("long"),
        "n_indexed": size("keys"),
        "copies": lit(1),
    }
    similarity_join = SetSimilarityJoin(
        as_fraction(rules.threshold), scratch, block_tokens=block_tokens
    )
    components = similarity_join.components(
        shingle_sets.withColumns(set_metadata | {"hub": col("anchor")})
    )
    labelled = paragraphs.join(
        components.withColumnRenamed("node", "unit"), "unit", "left"
    )
    return labelled.select("id", "unit", coalesce("label", "unit").alias("cluster"))


def _find_shared_members(members: DataFrame, key: str) -> DataFrame:
    """Return members whose key occurs in multiple documents. `goes` is true if an earlier document has the key."""
    id_ranges = aggregate_for_join(
        members, [key], F.min("id").alias("first"), F.max("id").alias("last")
    )
    return members.join(id_ranges.where("first < last"), key).selectExpr(
        *members.columns, "id > first AS goes"
    )


def _find_boundary_windows(shared: DataFrame, rules: DeduplicationRules) -> DataFrame:
    """Return the (id, unit, side) of removed windows whose adjacent words on that side are not all removed.

    Windows from duplicate rows are deduplicated first, so the per-document sort is bounded by the size of the text.
    """
    min_offset = rules.window_step - 1
    max_offset = rules.window_words
    doc_window = Window.partitionBy("id").orderBy("start")
    frames = {
        "before": doc_window.rangeBetween(-max_offset, -min_offset),
        "after": doc_window.rangeBetween(min_offset, max_offset),
    }
    sides = array(
        *(when(F.count("*").over(frame) == 0, side) for side, frame in frames.items())
    )
    removed = shared.where("goes").distinct().select("id", "unit", sides.alias("sides"))
    return removed.select("id", "unit", explode(array_compact("sides")).alias("side"))


def _find_adjacent_windows(
    texts: DataFrame,
    shared: DataFrame,
    boundaries: DataFrame,
    rules: DeduplicationRules,
) -> DataFrame:
    """Return each boundary occurrence with the windows less than a step away (`fringe`), without shuffling text."""

    def extract_batch(batch: pa.Array) -> pa.Array:
        words = Words(batch)
        sampled = _Windows.sampled(words, rules)
        rows = words.text_of(sampled.starts)[:, None]

        def hash_adjacent(direction: int) -> pa.ListArray:
            starts = sampled.starts[:, None] + direction * np.arange(
                1, rules.window_step
            )
            in_bounds = (starts >= words.offsets[rows]) & (
                starts + rules.window_words <= words.offsets[rows + 1]
            )
            units = rolling_hashes(words.values, starts[in_bounds], rules.window_words)
            return Ragged(units, sizes_to_offsets(in_bounds.sum(axis=1))).to_lists()

        window_structs = make_struct_array(
            unit=sampled.units, before=hash_adjacent(-1), after=hash_adjacent(1)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(sampled.starts, words.offsets), window_structs
        )

    candidate_docs, _ = split_by_candidate_keys(texts, col("id"), shared.select("id"))
    windows_by_doc = candidate_docs.select(
        "id",
        per_text("text", _BOUNDARY_WINDOWS_SCHEMA, lambda: extract_batch).alias(
            "windows"
        ),
    )
    windows = windows_by_doc.select("id", inline("windows"))
    candidates, _ = split_by_candidate_keys(
        windows, col("unit"), boundaries.select("unit")
    )
    adjacent = when(col("side") == "before", col("before")).otherwise(col("after"))
    return candidates.join(boundaries, "unit").select(
        "id", "unit", "side", adjacent.alias("fringe")
    )


def _extend_passage_boundaries(
    texts: DataFrame, shared: DataFrame, rules: DeduplicationRules, scratch: Scratch
) -> DataFrame:
    """Return duplicate windows next to a document's own boundaries. Other occurrences only supply the minimum id."""
    boundaries = scratch.keep(_find_boundary_windows(shared, rules))
    adjacent = scratch.keep(
        _find_adjacent_windows(
            texts, shared, scratch.keep(boundaries.drop("id").distinct()), rules
        )
    )
    key = xxhash64(*boundaries.columns)
    window_hash = explode("fringe").alias("unit")
    candidates, _ = split_by_candidate_keys(
        adjacent, key, boundaries.select(key.alias("key"))
    )
    extensions = candidates.join(boundaries, boundaries.columns, "semi").select(
        "id", window_hash
    )
    first_docs = aggregate_for_join(
        adjacent.select("id", window_hash), ["unit"], F.min("id").alias("first")
    )
    return (
        extensions.join(first_docs, "unit")
        .where("id > first")
        .withColumn("goes", lit(True))
    )


def _find_shared_windows(units: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the (id, unit, start) of windows in multiple documents. `goes` is true in all but the first document."""
    with Scratch() as local_scratch:
        shared = find_shared_hashes(
            units.select("id", "unit", "start"), "unit", "id", local_scratch
        )
        return scratch.keep(
            shared.selectExpr("id", "unit", "start", "id > first AS goes")
        )


def _find_seed_sources(units: DataFrame, scratch: Scratch) -> DataFrame:
    """Group each document's shared `seeds` by `source`, the earlier document in which they first occur."""
    with Scratch() as local_scratch:
        duplicate_seeds = find_shared_hashes(
            units.select("id", "seed"), "seed", "id", local_scratch, only_later=True
        )
        pairs = duplicate_seeds.groupBy("id", col("first").alias("source"))
        return scratch.keep(pairs.agg(collect_set("seed").alias("seeds")))


def _extract_excerpts(
    texts: DataFrame, seed_sources: DataFrame, rules: DeduplicationRules, margin: int
) -> DataFrame:
    """Extract the text within `margin` words of each source's seeds. `version` distinguishes texts sharing an id."""
    sampling = rules.seeds
    id_type = texts.schema["id"].dataType.simpleString()

    def extract_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(batch["text"])
        source_lists = batch["loans"]
        seeds = _Windows.sampled(words, sampling)
        sources = source_lists.flatten()
        parent_rows = np.repeat(
            np.arange(len(source_lists)), source_lists.value_lengths()
        )
        rows = words.text_of(seeds.starts)
        source_seeds = Ragged.from_lists(sources.field("seeds"))
        positions = lookup_indices(
            seeds.units + rows, source_seeds.values + parent_rows[source_seeds.owners]
        )
        matches, source_indices = (
            np.flatnonzero(positions >= 0),
            source_seeds.owners[positions],
        )
        if not len(matches):
            return
        pair_keys = (
            rows[matches] << 32
            | sources.field("source")
            .dictionary_encode()
            .indices.to_numpy()[source_indices[matches]]
        )
        order = np.argsort(pair_keys, kind="stable")
        matches, pair_keys = matches[order], pair_keys[order]
        starts = np.maximum(
            seeds.starts[matches] - margin, words.offsets[rows[matches]]
        )
        ends = np.minimum(
            seeds.ends[matches] + margin, words.offsets[rows[matches] + 1]
        )
        is_new_excerpt = np.append(
            True, (pair_keys[1:] != pair_keys[:-1]) | (starts[1:] > ends[:-1])
        )
        matches, starts, ends = (
            matches[is_new_excerpt],
            starts[is_new_excerpt],
            ends[np.roll(is_new_excerpt, -1)],
        )
        excerpts = [
            words.data.values[a:b].tobytes()
            for a, b in zip(words.starts[starts], words.ends[ends - 1])
        ]
        doc_columns = {
            name: batch[name].take(rows[matches]) for name in ("id", "version")
        }
        excerpt_columns = {
            "skipped": starts - words.offsets[rows[matches]],
            "text": pa.array(excerpts, pa.string()),
        }
        yield pa.record_batch(
            {"source": sources.field("source").take(source_indices[matches])}
            | doc_columns
            | excerpt_columns
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_bounds(batch["text"]):
                yield from extract_batch(batch[rows])

    sources_by_doc = seed_sources.groupBy("id").agg(
        collect_list(struct("source", "seeds")).alias("loans")
    )
    candidate_docs, _ = split_by_candidate_keys(
        texts, col("id"), seed_sources.select("id")
    )
    matched_docs = candidate_docs.join(sources_by_doc, "id").withColumn(
        "version", xxhash64("text")
    )
    return matched_docs.mapInArrow(
        extract_partition,
        f"source {id_type}, id {id_type}, version long, skipped long, text string",
    )


def _find_similar_passages(
    texts: DataFrame,
    units: DataFrame,
    rules: DeduplicationRules,
    block_tokens: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the word ranges (`start`, `end`) of each (id, version) that match a passage in an earlier `source`.

    To limit skew, the excerpts for a frequently copied source are salted into buckets of up to roughly `block_tokens` words.
    """
    threshold = as_fraction(rules.threshold)
    margin = 2 * rules.min_words
    id_type = texts.schema["id"].dataType.simpleString()

    def align_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(batch["text"])
        excerpts = batch["excerpts"].flatten()
        shingles, matches = ngrams(words, rules.width), []
        parent_rows = np.repeat(
            np.arange(len(words)), batch["excerpts"].value_lengths()
        )
        for rows in slice_bounds(excerpts.field("text")):
            excerpt_batch = ExcerptBatch(excerpts.field("text")[rows], rules.width)
            source_rows, first_indices, counts = np.unique(
                parent_rows[rows], return_index=True, return_counts=True
            )
            for row, first, count in zip(
                source_rows.tolist(), first_indices.tolist(), counts.tolist()
            ):
                source = SourceIndex(
                    words[row], shingles[row], rules.width, rules.min_words, threshold
                )
                for i in range(first, first + count):
                    matches += [
                        (row, rows.start + i, *span)
                        for span in source.copied(*excerpt_batch[i])
                    ]
        if matches:
            source_indices, excerpt_indices, starts, ends = map(np.array, zip(*matches))
            ids, versions, offsets = (
                excerpts.field(name).take(excerpt_indices)
                for name in ("id", "version", "skipped")
            )
            spans = {
                "start": starts + offsets.to_numpy(),
                "end": ends + offsets.to_numpy(),
            }
            yield pa.record_batch(
                {
                    "source": batch["source"].take(source_indices),
                    "id": ids,
                    "version": versions,
                }
                | spans
            )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_bounds(batch["text"]):
                yield from align_batch(batch[rows])

    seed_sources = _find_seed_sources(units, scratch)
    skewed_keys = find_skewed_keys(
        seed_sources,
        "source",
        size("seeds").cast("long") * 2 * margin,
        block_tokens,
        scratch.keep,
    )
    excerpts_with_splits = with_split_counts(
        _extract_excerpts(texts, seed_sources, rules, margin), skewed_keys
    )
    buckets = excerpts_with_splits.groupBy(
        "source", pmod(xxhash64("id", "version", "skipped"), "parts").alias("part")
    )
    buckets = buckets.agg(
        collect_set(struct("id", "version", "skipped", "text")).alias("excerpts")
    )
    sources, _ = split_by_candidate_keys(
        texts.withColumnRenamed("id", "source"),
        col("source"),
        seed_sources.select("source"),
    )
    exploded_salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    sources = with_split_counts(sources.distinct(), skewed_keys).select(
        "source", "text", exploded_salt
    )
    joined = buckets.join(sources.hint("merge"), ["source", "part"])
    passages = joined.mapInArrow(
        align_partition,
        f"source {id_type}, id {id_type}, version long, start long, end long",
    )
    return scratch.advance(seed_sources, passages)


def _build_removal_plan(
    texts: DataFrame, rules: DeduplicationRules, block_tokens: int
) -> DataFrame:
    """Return the units to remove (`lost`) and first occurrences to keep (`held`) for each document with shared text.

    `copied` lists its near-duplicates of earlier passages, and `is_source` is true if a later passage matches its own.
    """
    with Scratch() as scratch:
        units = scratch.keep(_extract_units(texts, rules))
        similar = _find_similar_passages(texts, units, rules, block_tokens, scratch)
        windows = _find_shared_windows(units, scratch)
        extensions = _extend_passage_boundaries(texts, windows, rules, scratch)
        paragraphs = _cluster_paragraphs(
            texts,
            units.select("id", inline("paragraphs")),
            rules,
            block_tokens,
            scratch,
        )
        match_dfs = (_find_shared_members(paragraphs, "cluster"), windows, extensions)
        shared = reduce(
            DataFrame.union, (df.select("id", "unit", "goes") for df in match_dfs)
        )
        removed_units, retained_units = (
            collect_set(when(cond, col("unit"))) for cond in (col("goes"), ~col("goes"))
        )
        copies = similar.select("id", struct("version", "start", "end").alias("copy"))
        for df in (copies, similar.selectExpr("source AS id", "true AS is_source")):
            shared = shared.unionByName(df, allowMissingColumns=True)
        plan = shared.groupBy("id").agg(
            removed_units, retained_units, collect_set("copy"), F.count("is_source") > 0
        )
        return materialize(plan.toDF("id", "lost", "held", "copied", "is_source"))


def _mark_covered_words(
    words: Words, unit_groups: list[_Paragraphs | _Windows], unit_lists: pa.Array
) -> Ragged:
    """Return a mask per text of the words covered by a unit in `unit_lists`."""
    coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
    for group in unit_groups:
        is_listed = _is_unit_listed(group, words, unit_lists)
        coverage_deltas[group.starts[is_listed]] += 1
        coverage_deltas[group.ends[is_listed]] -= 1
    return Ragged(np.cumsum(coverage_deltas[:-1]) > 0, words.offsets)


def _remove_marked_words(
    words: Words, row: int, remove_mask: np.ndarray
) -> tuple[str, list[dict]]:
    """Return one text without the marked words, along with the removed spans as code point offsets.

    Each gap keeps the whitespace on the side with more line breaks, or on the outer side at either end of the text.
    """
    data = words.data[row][:-1].tobytes()
    word_slice = slice(words.offsets[row], words.offsets[row + 1])
    starts, ends = (
        offsets[word_slice] - words.data.offsets[row]
        for offsets in (words.starts, words.ends)
    )
    boundaries = [0]
    for first, stop in np.flatnonzero(
        np.diff(remove_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        left = ends[first - 1] if first else 0
        right = starts[stop] if stop < len(remove_mask) else len(data)
        more_breaks_after = data.count(b"\n", ends[stop - 1], right) > data.count(
            b"\n", left, starts[first]
        )
        trim_left = stop == len(remove_mask) or (first > 0 and more_breaks_after)
        boundaries += [left, ends[stop - 1]] if trim_left else [starts[first], right]
    segments = [
        data[start:end].decode()
        for start, end in zip(boundaries, [*boundaries[1:], len(data)])
    ]
    spans = (
        sizes_to_offsets([len(segment) for segment in segments])[1:-1]
        .reshape(-1, 2)
        .tolist()
    )
    return "".join(segments[::2]), [
        {"start": start, "end": end} for start, end in spans
    ]


def _clean_batch(
    texts: pa.Array,
    versions: pa.Array,
    removed_units: pa.Array,
    retained_units: pa.Array,
    copied_passages: pa.Array,
    is_source: pa.Array,
    rules: DeduplicationRules,
) -> pa.Array:
    words = Words(texts)
    unit_groups = [_Paragraphs(words, rules), _Windows.everywhere(words, rules)]
    remove_mask = _mark_covered_words(words, unit_groups, removed_units)
    retain_mask = _mark_covered_words(words, unit_groups, retained_units)
    for row, (version, passages) in enumerate(
        zip(versions.to_pylist(), copied_passages.to_pylist())
    ):
        for passage in passages or ():
            if passage["version"] == version:
                remove_mask[row][passage["start"] : passage["end"]] = True
    source_mask = is_source.fill_null(False).to_numpy(zero_copy_only=False)
    cleaned, spans = zip(
        *(
            _remove_marked_words(words, row, remove_mask[row])
            for row in range(len(words))
        )
    )
    n_removed = remove_mask.where(remove_mask.values).sizes
    return make_struct_array(
        text=pa.array(cleaned, pa.string()),
        has_repeats=(n_removed + retain_mask.where(retain_mask.values).sizes > 0)
        | source_mask,
        n_removed_words=n_removed,
        removed_spans=pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
    )


def _clean_text_column(text: str, plan: Column, rules: DeduplicationRules) -> Column:
    def clean(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *metadata in batches:
            for rows in slice_bounds(texts):
                yield _clean_batch(
                    texts[rows], *(column[rows] for column in metadata), rules
                )

    plan_fields = (plan[name] for name in ("lost", "held", "copied", "is_source"))
    return arrow_udf(clean, _CLEANED_SCHEMA).asNondeterministic()(
        sanitize_text(text), xxhash64(sanitize_text(text)), *plan_fields
    )


def remove_duplicate_passages(
    docs: DataFrame,
    rules: DeduplicationRules = DeduplicationRules(),
    id_column: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Remove passages from each row's text that already appear in a document with a smaller id.

    Each line is a paragraph. It is removed if a chain of matches with similarity of at least `rules.threshold` connects
    it to a paragraph in an earlier document. An exact duplicate of at least `rules.min_words` is always removed in full,
    regardless of position; an isolated one shorter than `rules.window_words` never is. An edited passage of at least
    `rules.min_words` is removed, regardless of line breaks, if it meets the threshold against a passage in a document
    where one of its seeds first occurs. Entirely new lines within it are kept.

    Adds the columns `has_repeats` (also true for the document that keeps a passage), `n_removed_words`, and
    `removed_spans` (zero-based, end-exclusive code point offsets into the original text).

    Duplicates within a document are kept. Rows with the same id count as one document, so duplicate rows get the same
    result. Rows with a null id or a null or empty text are passed through unchanged. A text may end up empty.
    Empty input produces empty output. `block_tokens` controls task size and does not affect the result.
    """
    texts = (
        docs.select(id_column, sanitize_text(text))
        .toDF("id", "text")
        .where("id IS NOT NULL")
    )
    plan = _build_removal_plan(texts, rules, block_tokens)
    temp_col = temp_column_name()
    candidate_docs, unaffected_docs = split_by_candidate_keys(
        docs, col(id_column), plan.select("id")
    )
    processed = with_lookup(candidate_docs, col(id_column), plan, temp_col)
    processed = processed.withColumn(
        temp_col, _clean_text_column(text, col(temp_col), rules)
    )
    default_result = struct(lit(None), lit(False), lit(0), array()).cast(
        processed.schema[temp_col].dataType
    )
    result = col(temp_col)
    new_text = when(result["n_removed_words"] > 0, result["text"]).otherwise(col(text))
    all_docs = processed.union(
        unaffected_docs.withColumn(temp_col, default_result)
    ).withColumn(text, new_text)
    return with_struct_fields(all_docs, result.dropFields("text")).drop(temp_col)
