"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    Ragged,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    to_contiguous_array,
)

# Word separators: either ASCII whitespace or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 2**19
_SLICE_ROWS = 1024
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices to bound memory use. A text larger than `max_bytes` gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def text_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes with a trailing newline. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return Ragged(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def normalise_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Lowercase A-Z, replace separators with spaces, and append eight spaces of padding."""
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(data.tobytes().translate(table) + b" " * 8, np.uint8)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        splitmix64(chunks ^ splitmix64(offsets)), sizes_to_offsets(chunk_counts)[:-1]
    )
    return hashes


class Words(Ragged):
    """One row of word hashes per text, with A-Z lowercased. `starts` and `ends` are byte offsets into `data.values`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data = text_bytes(texts)
        cleaned = normalise_bytes(self.data.values, separators)
        boundaries = np.flatnonzero(np.diff(cleaned != ord(" "), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        super().__init__(
            _hash_words(cleaned, self.starts, self.ends),
            np.searchsorted(self.starts, self.data.offsets),
        )

    def line_ends(self) -> np.ndarray:
        return np.flatnonzero(self.data.values == ord("\n"))

    def split_at(self, byte_offsets: np.ndarray) -> Ragged:
        """Split the words into rows at `byte_offsets` and at the end of each text. Empty rows are omitted."""
        return Ragged(
            self.values,
            np.union1d(np.searchsorted(self.starts, byte_offsets), self.offsets),
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_idx, "right") - 1


def phrase_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` consecutive words at each index in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes *= _MULTIPLIER
        hashes += words[offset:][starts]
    return splitmix64(hashes)


def rolling_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of the `length` consecutive words at each index in `starts`.

    The cost is independent of `length`. The values differ from those of `phrase_hashes`.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), base)) for base in (_MULTIPLIER, _INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return splitmix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


def ngrams(words: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of `width` words, in order. Rows with fewer words produce none."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        phrase_hashes(words.values, concat_ranges(words.offsets[:-1], counts), width),
        sizes_to_offsets(counts),
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Like `ngrams`, but pad non-empty rows shorter than `width` so that they produce one shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return ngrams(Ragged(padded, sizes_to_offsets(words.sizes + pad_sizes)), width)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return the distinct shingles of each text, splitting words on whitespace. Requires at least one text."""
    texts = to_contiguous_array(texts)
    return Ragged.stacked(
        [shingles(Words(texts[rows]), width).as_sets() for rows in slice_bounds(texts)]
    )


def minhash_signatures(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute MinHash signatures for the non-empty segments of `hashes` that begin at `starts`.

    The result has shape (num_permutations, len(starts)).
    """
    hashes32 = hashes.astype(np.uint32)
    multipliers = splitmix64(np.arange(num_permutations)).astype(np.uint32) | 1
    return np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )
