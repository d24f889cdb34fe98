"""Compact fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang) hashes each shingle once and keeps the minimum hash in each bin. Empty
bins are filled by optimal densification (Shrivastava), and only the lowest bits of each bin are stored (Li and König).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    isnotnull,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from farehouse.llm.arrays import Ragged, splitmix64
from farehouse.llm.frames import per_text
from farehouse.llm.words import Words, shingles

_EMPTY_BIN = np.uint64(2**64 - 1)
_WORD_BITS = 32
_PROBE_BATCH_SIZE = 2**14


def _compute_bin_minimums(sets: Ragged, bins: int) -> np.ndarray:
    """Return a (texts, bins) matrix with the minimum hash in each of `bins` equal ranges."""
    minimums = np.full(len(sets) * bins, _EMPTY_BIN)
    bin_idx = ((sets.values >> 32) * bins >> 32).astype(np.int64)
    np.minimum.at(minimums, sets.owners * bins + bin_idx, sets.values)
    return minimums.reshape(len(sets), bins)


def _densify(minimums: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence, which is the same for all texts.

    The copied hash is mixed with the empty bin's index so that accidental low-bit collisions stay independent.
    """
    bins = minimums.shape[1]
    is_filled = minimums != _EMPTY_BIN
    dense = minimums.copy()
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    offset = 0
    while len(rows):
        steps = min(_PROBE_BATCH_SIZE // len(rows) + 1, bins)
        probes = (
            (splitmix64(np.arange(offset * bins, (offset + steps) * bins)) % bins)
            .astype(np.int64)
            .reshape(steps, bins)
        )
        hits = is_filled[rows, probes[:, empty_bins]]
        found = hits.any(axis=0)
        source_bins = probes[hits[:, found].argmax(axis=0), empty_bins[found]]
        dense[rows[found], empty_bins[found]] = splitmix64(
            minimums[rows[found], source_bins] ^ splitmix64(empty_bins[found])
        )
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        offset = offset + steps
    return dense


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of `bins` * `bits` bits from `width`-word shingles.

    Fingerprints are only comparable if they were built with the same parameters.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins times bits a multiple of {_WORD_BITS}"
            )

    def _packed(self, texts: pa.Array) -> pa.Array:
        dense = _densify(
            _compute_bin_minimums(shingles(Words(texts), self.width), self.bins)
        )
        low_bits = (dense.astype(np.uint8) & 2**self.bits - 1).reshape(
            -1, 8 // self.bits
        )
        packed = sum(low_bits[:, i] << i * self.bits for i in range(low_bits.shape[1]))
        return Ragged(
            packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
        ).to_packed()

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of a whole text of any length. Null texts and texts with no words get all ones."""
        return per_text(text, "binary", lambda: self._packed)

    def with_fingerprints(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `fingerprint` column. Duplicate rows are preserved, and an empty input returns an empty result."""
        return docs.withColumn("fingerprint", self.fingerprint(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the estimated Jaccard similarity, from 0 to 1, or null if either fingerprint is null.

        Bins with different minimums match in their stored bits with probability 1 / 2^bits. This bias is corrected.
        """
        low_bit_mask = (2**_WORD_BITS - 1) // (2**self.bits - 1)

        def add_mismatches(acc: Column, start: Column) -> Column:
            left_word, right_word = (
                conv(F.hex(substring(side, start, 4)), 16, 10).cast("long")
                for side in (left, right)
            )
            diff_bits = mismatch_flags = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                mismatch_flags = mismatch_flags.bitwiseOR(shiftright(diff_bits, shift))
            return acc + bit_count(mismatch_flags.bitwiseAND(low_bit_mask))

        starts = sequence(lit(1), lit(self.bins * self.bits // 8), lit(4))
        match_rate = 1 - aggregate(starts, lit(0), add_mismatches) / self.bins
        collision_prob = 0.5**self.bits
        similarity = greatest(
            (match_rate - collision_prob) / (1 - collision_prob), lit(0.0)
        )
        return when(isnotnull(left) & isnotnull(right), similarity)
