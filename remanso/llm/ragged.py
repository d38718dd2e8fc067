"""Ragged arrays: variable-length rows in one flat numpy array, for vectorized processing of many texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build from values and their row indices, which must be non-decreasing."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build a zero-copy view of the bytes in an Arrow string or binary array, which must have no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().to_numpy()
        )

    @classmethod
    def of_hashes(cls, array: pa.Array) -> "Ragged":
        """Reinterpret lists of 64-bit hashes as unsigned, since Spark only has signed integers."""
        signed = cls.of_lists(array)
        return cls(signed.values.view(np.uint64), signed.offsets)

    @classmethod
    def interleave(
        cls, is_first: np.ndarray, first: "Ragged", second: "Ragged"
    ) -> "Ragged":
        """Interleave rows, taking the next from `first` where `is_first` is true and from `second` otherwise."""
        combined = cls.of_lengths(
            np.append(first.values, second.values),
            np.append(first.lengths, second.lengths),
        )
        return combined.take(
            np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first))
            - 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.slices(self.offsets[row_indices], self.lengths[row_indices])

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Return a ragged array whose rows are the given slices of the flat values."""
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def keep(self, indices: np.ndarray) -> "Ragged":
        """Filter each row to the values at the given flat indices, which must be ascending."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Sum each row, preserving the dtype of the values."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_rows[row].sort()
        return sorted_rows.keep(find_run_starts(sorted_rows.values, self.rows))

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_signed_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def to_binaries(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
