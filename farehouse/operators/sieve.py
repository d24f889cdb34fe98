"""Bloom filters that let most rows skip the shuffle when a join or ranking affects only a few of them."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farehouse.operators.scratch import Scratch

# Up to this row count, shuffling everything is faster than searching for duplicates first.
FEW_ROWS = 100_000

# A key sets one bit in each of the 64-bit words of its slot. A slot takes 72 bytes in a broadcast.
_WORDS_PER_SLOT = 4
_KEYS_PER_SLOT = 32
_LEAST_SLOT_BITS, _MOST_SLOT_BITS = 12, 20
# Adding a key to a bitmap shuffles at most as much data as this many hashes.
_HASHES_PER_KEY = 3


def _hash_key(*key: Column | str) -> Column:
    """Hash the key to just enough bits to select a slot and a bit position in each of its words."""
    return shiftrightunsigned(
        xxhash64(*key), 64 - _MOST_SLOT_BITS - 6 * _WORDS_PER_SLOT
    )


def _slot_index(name: str, num_slots: int) -> Column:
    return expr(f"shiftright({name}, {6 * _WORDS_PER_SLOT}) % {num_slots}")


def _bit_mask_exprs(name: str) -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright({name}, {6 * word_index}) & 63))"
        for word_index in range(_WORDS_PER_SLOT)
    ]


@dataclass(frozen=True)
class Sieve:
    """Bloom filter over a set of keys, with no false negatives and a false positive rate of up to 3%.

    The `bitmap` is broadcast. It takes a few bytes per key and stops growing at 33 million keys, beyond which the
    false positive rate rises. Without a bitmap every row passes.
    """

    bitmap: DataFrame | None = None
    slots: int = 0
    key_count: int = 0

    @classmethod
    def of(cls, keys: DataFrame, key_count: int | None = None) -> "Sieve":
        """Build a filter from `keys`. Scans them twice unless `key_count`, the approximate distinct count, is given."""
        hashes = keys.select(_hash_key(*keys.columns).alias("hash"))
        if key_count is None:
            key_count = hashes.agg(approx_count_distinct("hash", 0.1)).first()[0]
        return cls._of_hashes(hashes, key_count)

    @classmethod
    def of_repeated(cls, keys: DataFrame, scratch: Scratch) -> "Sieve":
        """Build a filter for the duplicates in `keys`, shuffling only their hashes. Valid until `scratch` exits."""
        return (
            cls()
            if keys.count() <= FEW_ROWS
            else cls.of_repeated_among_many(keys, scratch)
        )

    @classmethod
    def of_shared(cls, left: DataFrame, right: DataFrame, scratch: Scratch) -> "Sieve":
        """Like `of_repeated`, for keys on both sides. A much smaller side prefilters the other before the shuffle."""
        side_counts = ((side.count(), side) for side in (left, right))
        (smaller_count, smaller_df), (larger_count, larger_df) = sorted(
            side_counts, key=lambda pair: pair[0]
        )
        if smaller_count + larger_count <= FEW_ROWS:
            return cls()
        if smaller_count <= min(
            larger_count // _HASHES_PER_KEY, _KEYS_PER_SLOT * 2**_MOST_SLOT_BITS
        ):
            larger_df, _ = cls.of(smaller_df, smaller_count).split(
                larger_df, *larger_df.columns
            )
        return cls.of_repeated_among_many(smaller_df.union(larger_df), scratch)

    @classmethod
    def of_repeated_among_many(cls, keys: DataFrame, scratch: Scratch) -> "Sieve":
        """Like `of_repeated`, but without counting the keys first."""
        hash_counts = keys.groupBy(_hash_key(*keys.columns).alias("hash")).count()
        duplicate_hashes = scratch.keep(hash_counts.where("count > 1").select("hash"))
        bloom_filter = cls._of_hashes(
            duplicate_hashes, duplicate_hashes.count()
        ).kept_in(scratch)
        scratch.release(duplicate_hashes)
        return bloom_filter

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key_count: int) -> "Sieve":
        num_slots = 2 ** min(
            max((key_count // _KEYS_PER_SLOT).bit_length(), _LEAST_SLOT_BITS),
            _MOST_SLOT_BITS,
        )
        word_exprs = (
            expr(f"bit_or({mask}) AS word{index}")
            for index, mask in enumerate(_bit_mask_exprs("hash"))
        )
        return cls(
            hashes.groupBy(_slot_index("hash", num_slots).alias("slot")).agg(
                *word_exprs
            ),
            num_slots,
            key_count,
        )

    @property
    def has_many_keys(self) -> bool:
        return self.key_count > FEW_ROWS

    def kept_in(self, scratch: Scratch) -> "Sieve":
        """Return a copy of the filter with its bitmap materialized. Valid until `scratch` exits."""
        return replace(self, bitmap=scratch.keep(self.bitmap))

    def mark(
        self, df: DataFrame, name: str, *key: Column | str, only: Column | bool = True
    ) -> DataFrame:
        """Add a boolean column `name` flagging the candidate rows of `split`. Rows failing `only` are not hashed."""
        is_eligible = lit(only).eqNullSafe(True)
        if self.bitmap is None:
            return df.withColumn(name, is_eligible)
        joined_df, is_candidate, temp_cols = self._looked_up(
            df, when(is_eligible, _hash_key(*key))
        )
        return joined_df.withColumn(name, is_eligible & is_candidate).drop(*temp_cols)

    def split(
        self, df: DataFrame, *key: Column | str, only: Column | bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate rows, whose key may be in the set, and the rest, without a shuffle.

        The key types must match those the filter was built from. Rows where `only` is not true are never candidates.
        """
        is_eligible = lit(only).eqNullSafe(True)
        if self.bitmap is None:
            return df.where(is_eligible), df.where(~is_eligible)
        joined_df, is_candidate, temp_cols = self._looked_up(df, _hash_key(*key))
        is_candidate &= is_eligible
        return joined_df.where(is_candidate).drop(*temp_cols), joined_df.where(
            ~is_candidate
        ).drop(*temp_cols)

    def _looked_up(
        self, df: DataFrame, key_hash: Column
    ) -> tuple[DataFrame, Column, list[str]]:
        """Return `df` joined to its bitmap slots, the membership predicate, and the temporary column names."""
        hash_col, slot_col, *word_cols = temp_cols = [
            f"_{uuid.uuid4().hex[:12]}" for _ in range(2 + _WORDS_PER_SLOT)
        ]
        bitmap = broadcast(self.bitmap.toDF(slot_col, *word_cols))
        joined_df = df.withColumn(hash_col, key_hash).join(
            bitmap, _slot_index(hash_col, self.slots) == col(slot_col), "left"
        )
        bit_checks = (
            f"(coalesce({word}, 0) & {mask}) != 0"
            for word, mask in zip(word_cols, _bit_mask_exprs(hash_col))
        )
        return joined_df, expr(" AND ".join(bit_checks)), temp_cols
