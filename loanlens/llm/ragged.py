"""Helpers for ragged arrays: variable-length lists stored as a flat NumPy array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning zero for empty lists."""
    non_empty = lengths > 0
    result = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return result


def bounded_slices(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield row slices within ``max_size`` and ``max_rows``. An oversized row is yielded alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def row_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each list as a binary value, which avoids per-element processing in Spark."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Decode a ``binary_array`` into a flat array of values."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
