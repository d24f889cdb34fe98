"""FarmHash Fingerprint64 for strings of any length, used for surrogate keys and table checksums.

Spark has no built-in equivalent. Each batch is hashed as arrays of 64-bit words, with one pass per length bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from farehouse.shipping import register_module_by_value

register_module_by_value(__name__)

# The three multipliers from the FarmHash reference implementation, and its seed for long inputs.
_K0 = np.uint64(0xC3A5C85C97CB3127)
_K1 = np.uint64(0xB492B66FBE98F273)
_K2 = np.uint64(0x9AE16A3B2F90404F)
_SEED = 81
_BLOCK = 64


class _Texts:
    """A view of strings in a batch. `texts[i]` reads each one's little-endian word at byte i, from the end if i < 0."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._words = words
        self._starts = starts
        self.sizes = sizes
        self.multiplier = _K2 + 2 * sizes

    def __getitem__(self, offset: int) -> np.ndarray:
        return self._words[
            (
                self._starts + offset
                if offset >= 0
                else self._starts + self.sizes - abs(offset)
            )
        ]

    def where(self, selector: np.ndarray) -> "_Texts":
        return _Texts(self._words, self._starts[selector], self.sizes[selector])


def _rotate(word: np.ndarray, bits: int) -> np.ndarray:
    return word >> bits | word << 64 - bits


def _shift_mix(word: np.ndarray) -> np.ndarray:
    return word ^ word >> 47


def _hash_len_16(
    first: np.ndarray, second: np.ndarray, multiplier: np.ndarray
) -> np.ndarray:
    return (
        _shift_mix((second ^ _shift_mix((first ^ second) * multiplier)) * multiplier)
        * multiplier
    )


def _hash_len_1_to_3(texts: _Texts) -> np.ndarray:
    first = texts[0] & 0xFF
    middle = texts[0] >> texts.sizes // 2 * 8 & 0xFF
    last = texts[-1] & 0xFF
    return (
        _shift_mix((first + (middle << 8)) * _K2 ^ (texts.sizes + (last << 2)) * _K0)
        * _K2
    )


def _hash_len_4_to_7(texts: _Texts) -> np.ndarray:
    return _hash_len_16(
        texts.sizes + ((texts[0] & 0xFFFFFFFF) << 3),
        texts[-4] & 0xFFFFFFFF,
        texts.multiplier,
    )


def _hash_len_8_to_16(texts: _Texts) -> np.ndarray:
    head = texts[0] + _K2
    tail = texts[-8]
    multiplier = texts.multiplier
    return _hash_len_16(
        _rotate(tail, 37) * multiplier + head,
        (_rotate(head, 25) + tail) * multiplier,
        multiplier,
    )


def _mix_four_words(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, salt: np.ndarray
) -> tuple[np.ndarray, ...]:
    return _rotate(a + b, 43) + _rotate(c, 30) + d, a + _rotate(b + salt, 18) + c


def _mix_head_and_tail(texts: _Texts, head: np.ndarray) -> tuple[np.ndarray, ...]:
    return _mix_four_words(
        head, texts[8], texts[-8] * texts.multiplier, texts[-16] * _K2, _K2
    )


def _hash_len_17_to_32(texts: _Texts) -> np.ndarray:
    return _hash_len_16(*_mix_head_and_tail(texts, texts[0] * _K1), texts.multiplier)


def _hash_len_33_to_64(texts: _Texts) -> np.ndarray:
    head = texts[0] * _K2
    multiplier = texts.multiplier
    outer = _mix_head_and_tail(texts, head)
    inner = (outer[0] + texts[-32]) * multiplier, (
        _hash_len_16(*outer, multiplier) + texts[-24]
    ) * multiplier
    return _hash_len_16(
        *_mix_four_words(texts[16] * multiplier, texts[24], *inner, head), multiplier
    )


def _process_block(
    state: np.ndarray, texts: _Texts, offset: int, multiplier: np.ndarray, weight: int
) -> np.ndarray:
    """Return the seven-word hash state after processing the 64-byte block at `offset`."""

    def weak_hash_32(
        start: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        a = a + texts[start]
        total = a + texts[start + 8] + texts[start + 16]
        last = texts[start + 24]
        return total + last, _rotate(b + a + last, 21) + _rotate(total, 44) + a

    x, y, z, v0, v1, w0, w1 = state
    x = _rotate(x + y + v0 + texts[offset + 8], 37) * multiplier ^ w1 * weight
    y = (
        _rotate(y + v1 + texts[offset + 48], 42) * multiplier
        + v0 * weight
        + texts[offset + 40]
    )
    z = _rotate(z + w0, 33) * multiplier
    v = weak_hash_32(offset, v1 * multiplier, x + w0)
    w = weak_hash_32(offset + 32, z + w1, y + texts[offset + 16])
    return np.stack([z, y, x, *v, *w])


def _hash_len_over_64(texts: _Texts) -> np.ndarray:
    state = np.zeros((7, len(texts.sizes)), np.uint64)
    seed = np.full_like(texts.sizes, _SEED)
    state[0], state[1] = seed * _K2 + texts[0], seed * _K1 + 113
    state[2] = _shift_mix(state[1] * _K2 + 113) * _K2
    offset = 0
    active_rows = np.arange(len(texts.sizes))
    while len(active_rows := active_rows[texts.sizes[active_rows] > offset + _BLOCK]):
        state[:, active_rows] = _process_block(
            state[:, active_rows], texts.where(active_rows), offset, _K1, 1
        )
        offset += _BLOCK
    multiplier = _K1 + ((state[2] & 0xFF) << 1)
    state[5] += (texts.sizes - 1) % _BLOCK
    state[3] += state[5]
    state[5] += state[3]
    x, y, z, v0, v1, w0, w1 = _process_block(state, texts, -_BLOCK, multiplier, 9)
    return _hash_len_16(
        _hash_len_16(v0, w0, multiplier) + _shift_mix(y) * _K0 + z,
        _hash_len_16(v1, w1, multiplier) + x,
        multiplier,
    )


# Hash function for each length bucket, keyed by minimum input length in bytes.
_HASHERS_BY_MIN_LENGTH: dict[int, Callable[[_Texts], np.ndarray]] = {
    1: _hash_len_1_to_3,
    4: _hash_len_4_to_7,
    8: _hash_len_8_to_16,
    17: _hash_len_17_to_32,
    33: _hash_len_33_to_64,
    65: _hash_len_over_64,
}


def fingerprints(texts: pa.Array) -> pa.Array:
    """Return the signed fingerprint of each string's UTF-8 bytes, preserving nulls."""
    # Pad each string with eight bytes so every read can fetch a full 64-bit word.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), bytes(8), b""
    )
    padded_sizes = pc.binary_length(padded).to_numpy().astype(np.uint64)
    words = np.ndarray(
        max(int(padded_sizes.sum()) - 7, 0), "<u8", padded.buffers()[2], strides=(1,)
    )
    batch = _Texts(words, np.cumsum(padded_sizes) - padded_sizes, padded_sizes - 8)
    hashes = np.full(len(texts), _K2)
    length_buckets = np.digitize(batch.sizes, list(_HASHERS_BY_MIN_LENGTH))
    for bucket, hasher in enumerate(_HASHERS_BY_MIN_LENGTH.values(), start=1):
        hashes[length_buckets == bucket] = hasher(batch.where(length_buckets == bucket))
    return pa.array(
        hashes.view(np.int64), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def fingerprint64(text: str) -> int:
    return fingerprints(pa.array([text]))[0].as_py()


def fingerprint_udf():
    """Return the vectorized Arrow UDF, suitable for `spark.udf.register`."""
    return arrow_udf(fingerprints, "bigint")


def farm_fingerprint(text: Column) -> Column:
    return fingerprint_udf()(text)
