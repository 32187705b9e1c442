"""NumPy helpers for ragged arrays: many short sequences stored as a flat array of values plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of values to gather per batch of row pairs, sized to fit in the CPU cache.
_GATHER_VALUES = 2**16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. `group_ids` must be sorted."""
    return (
        np.arange(len(group_ids))
        - lengths_to_offsets(np.bincount(group_ids))[group_ids]
    )


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, stop) batches, each with a total size of at most `limit` plus one item."""
    starts = np.flatnonzero(is_run_start(np.cumsum(sizes, dtype=np.int64) // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the sequences as a binary column, which Spark transfers much faster than an array column."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into values and offsets. The column must not contain nulls."""
    buffers = column.to_pylist()
    lengths = (
        np.fromiter(map(len, buffers), np.int64, len(buffers))
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), lengths_to_offsets(lengths)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def paired_dot_products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of `left[i]` and `right[j]`."""
    products = np.empty(len(i), left.dtype)
    batch_size = max(1, _GATHER_VALUES // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(i[batch], axis=0), right.take(j[batch], axis=0)
        )
    return products
