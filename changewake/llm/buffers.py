"""Conversions between segmented NumPy arrays and Arrow binary and list columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changewake.llm.text import lengths_to_bounds


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary``: return the flattened values and each element's slice bounds."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    cells = cells.cast(pa.large_binary())
    bounds = lengths_to_bounds(pc.binary_length(cells).to_numpy()) // dtype.itemsize
    if not bounds[-1]:
        return np.empty(0, dtype), bounds
    _, offsets, data = cells.buffers()
    byte_offset = np.frombuffer(offsets, np.int64)[cells.offset]
    return np.frombuffer(data, dtype, bounds[-1], byte_offset), bounds


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array with one list per slice ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the consecutive runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and 0-based positions in each group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_bounds(counts)[group_indices],
    )
