"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array.

Row ``i`` of such an array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-mixed bits: the golden ratio, and one from SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map each position in the flat array to its row index."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The spans combined in a step may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of two unsigned integers."""
    hashes = left * _GOLDEN_RATIO_64
    hashes += right
    hashes ^= hashes >> np.uint64(29)
    hashes *= _HASH_MIX_MULTIPLIER
    return hashes


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of every node by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
