"""NumPy helpers for variable-length lists stored contiguously in a flat array.

List `i` is `values[bounds[i]:bounds[i + 1]]`, so `bounds` corresponds to Arrow's list offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to list offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_lists(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list along the first axis, returning 0 for empty lists."""
    non_empty = np.flatnonzero(np.diff(bounds))
    reduced = ufunc.reduceat(values, bounds[non_empty])
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_bounds(is_start: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that begin where `is_start` is true."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each list as binary. Spark copies binary in bulk, but arrays element by element."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
