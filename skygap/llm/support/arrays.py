"""NumPy utilities for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 output function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row as float64. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=np.float64
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def rolling_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window: int,
) -> np.ndarray:
    """Reduce the trailing ``window`` values at each position by doubling. The combined ranges may overlap."""
    result, span = values.copy(), 1
    while span < window:
        step = min(span, window - span)
        result[step:] = combine(result[step:], result[:-step])
        span += step
    return result


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) index pair."""
        dtype = np.uint32 if num_rows << column_bits < 2**32 else np.uint64
        cells, counts = count_values(
            rows.astype(dtype, copy=False) << dtype(column_bits)
            | columns.astype(dtype, copy=False)
        )
        offsets = np.searchsorted(
            cells, np.arange(num_rows + 1, dtype=dtype) << dtype(column_bits)
        )
        return cls(offsets, (cells & dtype(2**column_bits - 1)).astype(np.intp), counts)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return row_sums(weights[self.columns] * self.values, self.offsets)

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row of this matrix."""
        return np.bincount(
            self.columns,
            np.repeat(weights, np.diff(self.offsets)) * self.values,
            num_columns,
        )
