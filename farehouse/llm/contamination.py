"""Detect benchmark contamination by finding short benchmark items inside long documents.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document that fully contains it. As in
LSH Ensemble (Zhu et al.), sets are therefore partitioned by size. Items are grouped into power-of-two size classes, and
each document is split into overlapping windows sized for each class. The containment threshold is converted to a
collision probability, which determines the number of hashes per class. Collisions produce candidates, which are
verified by computing exact containment against the whole document.

Items with too few words for a shingle, including long items in scripts without spaces, use exact matching instead.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from farehouse.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    make_struct_array,
    to_contiguous_array,
)
from farehouse.llm.frames import (
    per_text,
    sanitize_text,
    split_by_candidate_keys,
    text_digest,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from farehouse.llm.linking import as_fraction
from farehouse.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    normalise_bytes,
    minhash_signatures,
    ngrams,
    rolling_hashes,
    text_bytes,
)
from farehouse.operators.scratch import Scratch, materialize

BLOCK_BYTES = 16 * 2**20
# Estimated size of an item's signature, in addition to its text.
_ITEM_BYTES = 256
_MIN_SIZE_CLASS = 16
_MAX_PRESENCE_BITS = 22
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han, in which a word may end at any character.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3000-\u312f\u31f0-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class ContaminationRules:
    """An item has leaked if a document contains at least a `threshold` fraction of its distinct `width`-word shingles.

    An item exactly at the threshold is detected with probability at least `recall`; a full copy is far more likely to
    be detected. An item with fewer than `width` words has leaked if a document contains all of it and it has at least
    `least_bytes` bytes of normalised UTF-8.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.999
    least_bytes: int = 16

    def hashes_for(self, item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to reach the target recall.

        A hash collides if the item's minimum shingle occurs in the document and is also the minimum of a window.
        """
        collision_prob = self.threshold * item_size / (item_size + window_size)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def _grams(texts: pa.Array, width: int) -> Ragged:
    return ngrams(Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC), width)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as lowercase words separated by single spaces."""
    data = text_bytes(pc.utf8_lower(texts))
    normalised = Ragged(normalise_bytes(data.values, NOT_ALPHANUMERIC), data.offsets)
    return [
        b" ".join(normalised[row].tobytes().split()) for row in range(len(normalised))
    ]


def _splits_word(text: bytes, pos: int) -> bool:
    adjacent = (
        text[max(pos - 4, 0) : pos].decode(errors="ignore")[-1:]
        + text[pos : pos + 4].decode(errors="ignore")[:1]
    )
    return (
        len(adjacent) == 2
        and adjacent.isalnum()
        and not _UNSPACED_SCRIPT_PATTERN.search(adjacent)
    )


class _ExactMatchIndex:
    """Index for exact item matches in normalised text, keyed by a hash of each item's first `min_bytes` bytes."""

    def __init__(self, items: dict[int, bytes], min_bytes: int):
        self._least_bytes = min_bytes
        self._items = defaultdict(list)
        lengths_by_prefix = defaultdict(set)
        for item, text in items.items():
            if len(text) >= min_bytes:
                self._items[text].append(item)
                lengths_by_prefix[text[:min_bytes]].add(len(text))
        self._openings = self._hashes(
            lengths_by_prefix.keys(), np.arange(len(lengths_by_prefix)) * min_bytes
        )
        self._lengths = list(lengths_by_prefix.values())

    def _hashes(self, texts: Iterable[bytes], starts: np.ndarray) -> np.ndarray:
        return rolling_hashes(
            np.frombuffer(b"".join(texts), np.uint8), starts, self._least_bytes
        )

    def copies(self, texts: pa.Array) -> Iterator[int]:
        """Yield (text << 32 | item) for every exact match that starts and ends on a word boundary."""
        if not self._items:
            return
        normalised = _normalise_texts(texts)
        offsets = sizes_to_offsets([len(text) for text in normalised])
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self._least_bytes + 1, 0)
        )
        prefix_ids = lookup_indices(self._hashes(normalised, starts), self._openings)
        starts = starts[prefix_ids >= 0]
        prefix_ids = prefix_ids[prefix_ids >= 0]
        rows = np.searchsorted(offsets, starts, "right") - 1
        for row, start, prefix_id in zip(
            rows.tolist(), (starts - offsets[rows]).tolist(), prefix_ids.tolist()
        ):
            for length in self._lengths[prefix_id]:
                substring = normalised[row][start : start + length]
                items = self._items.get(substring)
                if items and not any(
                    _splits_word(normalised[row], pos)
                    for pos in (start, start + len(substring))
                ):
                    yield from (row << 32 | item for item in items)


class _SizeClassIndex:
    """MinHash signatures of items with at most `max_shingles` shingles, keyed by (hash index, value)."""

    def __init__(
        self,
        items: np.ndarray,
        sets: Ragged,
        max_shingles: int,
        rules: ContaminationRules,
    ):
        self.reach = max_shingles
        self.hashes = rules.hashes_for(int(sets.sizes.min()), 2 * max_shingles)
        signatures = minhash_signatures(sets.values, sets.offsets[:-1], self.hashes)
        keys = (np.arange(self.hashes)[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)]
        # A sparse bitmap over the values' low bits rejects nearly all lookups before the binary search.
        self._present = np.zeros(
            2 ** min(len(keys).bit_length() + 6, _MAX_PRESENCE_BITS), bool
        )
        self._present[signatures & len(self._present) - 1] = True

    def collisions(self, signatures: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Return (text << 32 | item) for every item that shares a hash with one of the window signatures."""
        hash_idx, window_idx = np.nonzero(
            self._present[signatures & len(self._present) - 1]
        )
        keys = hash_idx << 32 | signatures[hash_idx, window_idx]
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return (
            np.repeat(texts[window_idx], ends - starts) << 32
            | self._items[concat_ranges(starts, ends - starts)]
        )


class _BenchmarkMatcher:
    """Matches batches of texts against one block of benchmark items."""

    def __init__(self, items: pa.Table, rules: ContaminationRules):
        self._ids = to_contiguous_array(items["id"])
        self._width = rules.width
        self._least = as_fraction(rules.threshold)
        self._sets = _grams(to_contiguous_array(items["text"]), rules.width).as_sets()
        sizes = self._sets.sizes
        class_sizes = np.where(
            sizes > 0, 2 ** np.ceil(np.log2(np.maximum(sizes, _MIN_SIZE_CLASS))), 0
        ).astype(np.int64)
        class_rows = {
            size: np.flatnonzero(class_sizes == size)
            for size in np.unique(class_sizes[sizes > 0]).tolist()
        }
        self._classes = [
            _SizeClassIndex(rows, self._sets.take(rows), size, rules)
            for size, rows in class_rows.items()
        ]
        # In text without spaces, a copy's first and last words merge with their neighbours, so it loses two shingles.
        short_rows = np.flatnonzero(
            (sizes - 2) * self._least.denominator < sizes * self._least.numerator
        )
        short_texts = _normalise_texts(
            to_contiguous_array(items["text"]).take(short_rows)
        )
        self._verbatim = _ExactMatchIndex(
            dict(zip(short_rows.tolist(), short_texts)), rules.least_bytes
        )

    def _candidates(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield candidate (text << 32 | item) pairs for each size class.

        A window spans two adjacent tiles, and every second window becomes a tile of the next size, so the shingles
        only need to be hashed once.
        """
        if not self._classes:
            return
        tile_size = _MIN_SIZE_CLASS
        tile_counts = -(-shingles.sizes // _MIN_SIZE_CLASS)
        text_idx = np.repeat(np.arange(len(shingles)), tile_counts)
        tile_idx = concat_ranges(0, tile_counts)
        num_hashes = max(size_class.hashes for size_class in self._classes)
        tiles = minhash_signatures(
            shingles.values,
            shingles.offsets[text_idx] + tile_idx * tile_size,
            num_hashes,
        )
        classes_by_size = {size_class.reach: size_class for size_class in self._classes}
        while tile_size <= max(classes_by_size):
            next_tile = np.arange(len(text_idx)) + (np.diff(text_idx, append=-1) == 0)
            windows = np.minimum(tiles, tiles[:, next_tile])
            if size_class := classes_by_size.get(tile_size):
                yield size_class.collisions(windows[: size_class.hashes], text_idx)
            even = tile_idx % 2 == 0
            tile_size = 2 * tile_size
            tiles = windows[:, even]
            text_idx = text_idx[even]
            tile_idx = tile_idx[even] // 2

    def _overlaps(self, shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        doc_hashes = np.sort(shingles)
        item_sets = self._sets.take(items)
        found = (
            doc_hashes[
                np.searchsorted(doc_hashes, item_sets.values).clip(
                    max=len(doc_hashes) - 1
                )
            ]
            == item_sets.values
        )
        return item_sets.where(found).sizes

    def __call__(self, texts: pa.Array) -> pa.Array:
        shingles = _grams(texts, self._width)
        exact_matches = np.fromiter(self._verbatim.copies(texts), np.int64)
        pairs = np.unique(np.concatenate([exact_matches, *self._candidates(shingles)]))
        items = Ragged(
            pairs & 0xFFFFFFFF,
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(shingles))),
        )
        overlaps = Ragged(np.zeros(len(pairs), np.int64), items.offsets)
        for row in np.flatnonzero((items.sizes > 0) & (shingles.sizes > 0)):
            overlaps[row][:] = self._overlaps(shingles[row], items[row])
        sizes = np.maximum(self._sets.sizes[items.values], 1)
        is_exact_match = np.isin(pairs, exact_matches)
        overlaps.values[is_exact_match] = sizes[is_exact_match]
        is_leak = (
            overlaps.values * self._least.denominator >= sizes * self._least.numerator
        )
        leaks = make_struct_array(
            item_id=self._ids.take(items.values[is_leak]),
            containment=(overlaps.values / sizes)[is_leak],
        )
        return pa.ListArray.from_arrays(items.where(is_leak).offsets, leaks)


def _find_leaks(text: str, items_df: DataFrame, rules: ContaminationRules) -> Column:
    matcher = _BenchmarkMatcher(items_df.toArrow(), rules)
    result_type = f"array<struct<item_id: {items_df.schema['id'].dataType.simpleString()}, containment: double>>"
    return per_text(text, result_type, lambda: matcher)


def _with_merged_leaks(
    docs: DataFrame, text: str, leak_exprs: Iterable[Column], output_col: str
) -> DataFrame:
    """Add the merged leaks of all `leak_exprs` as `output_col`. Each scan stores only matches, once per distinct text."""
    digest = text_digest(text)
    with Scratch() as scratch:
        scans = (
            docs.select(digest, expr).toDF("digest", "leaks") for expr in leak_exprs
        )
        matches_df = reduce(
            DataFrame.union,
            (scratch.keep(scan.where("size(leaks) > 0").distinct()) for scan in scans),
        )
        merged_df = materialize(
            matches_df.groupBy("digest").agg(
                flatten(collect_list("leaks")).alias("leaks")
            )
        )
    candidates_df, remaining_df = split_by_candidate_keys(
        docs, digest, merged_df.select("digest")
    )
    no_leaks = array().cast(merged_df.schema["leaks"].dataType)
    joined_df = with_lookup(candidates_df, digest, merged_df, output_col).withColumn(
        output_col, coalesce(col(output_col)["leaks"], no_leaks)
    )
    return joined_df.union(remaining_df.withColumn(output_col, no_leaks))


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated`, the maximum `containment` (0 if clean) and `leaks` (item_id, containment) to each row.

    Words are compared in lowercase and without ASCII punctuation. The benchmark's size is computed, and it is broadcast
    in blocks of about `block_bytes`, each requiring one corpus scan. With one block no documents are shuffled; with
    several, the contaminated documents are joined with their leaks. The corpus is never materialized.

    An item with fewer than `rules.width` words only matches in full, with a containment of 1. If it is also shorter
    than `rules.least_bytes` it never matches, since so little text is not evidence of a leak. Documents with null text
    are clean, and items with null text match nothing. Duplicate items count once, an item with a null id is reported
    with a null id, and duplicate documents are preserved. An empty benchmark marks every document clean, and an empty
    input returns an empty result.
    """
    items_df = (
        benchmark.select(item_id, sanitize_text(item_text))
        .toDF("id", "text")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    leaks_col = temp_column_name()

    def find_block_leaks(block: int) -> Column:
        return _find_leaks(
            text,
            items_df.where(pmod(xxhash64("id", "text"), num_blocks) == block),
            rules,
        )

    if num_blocks == 1:
        scanned_df = docs.withColumn(leaks_col, find_block_leaks(0))
    else:
        scanned_df = _with_merged_leaks(
            docs, text, map(find_block_leaks, range(num_blocks)), leaks_col
        )
    summary = struct(
        (F.size(leaks_col) > 0).alias("contaminated"),
        coalesce(array_max(col(leaks_col)["containment"]), lit(0.0)).alias(
            "containment"
        ),
        sort_array(leaks_col).alias("leaks"),
    )
    return with_struct_fields(scanned_df, summary).drop(leaks_col)
