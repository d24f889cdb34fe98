"""Ragged array utilities. Variable-length rows are stored in flat arrays for vectorized processing of text batches."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Ragged:
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        lists = to_contiguous_array(column)
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_packed(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> "Ragged":
        rows = column.to_pylist()
        offsets = (
            sizes_to_offsets([len(row) for row in rows]) // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(rows), dtype), offsets)

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def as_sets(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert to an array column. Spark has no unsigned types, so hashes are viewed as int64 and may be negative."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)

    def to_packed(self) -> pa.BinaryArray:
        """Convert to a binary column, which Spark transfers without per-element serialization."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )
