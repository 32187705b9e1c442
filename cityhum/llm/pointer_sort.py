"""Multikey quicksort of pointers to words in a byte buffer (Bentley and Sedgewick, 1997), without copying the words.

Each slice of pointers is three-way partitioned around a pivot key, which is eight bytes of a word. The less-than and
greater-than partitions are split again on the same bytes, and the equal partition on the next eight. Each step is
vectorised across all slices.
"""

from collections.abc import Iterator

import numpy as np

from cityhum.llm.arrays import lengths_to_offsets, spans

KEY_BYTES = 8
# Words with a common prefix of this many bytes are compared on their entire remaining suffix as one final key.
_STEPWISE_BYTES = 64
# Bit masks that keep the first 0 to 8 bytes of a key.
_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n_bytes) for n_bytes in range(KEY_BYTES + 1)], np.uint64
)


def _keys(
    buffer: bytes, starts: np.ndarray, stops: np.ndarray, is_final_key: bool
) -> np.ndarray:
    """Return integer sort keys for the next bytes of each word. A zero low byte means the word is exhausted."""
    if is_final_key:
        suffixes = np.array(
            [
                buffer[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ],
            object,
        )
        return np.unique(suffixes, return_inverse=True)[1] << 8
    windows = np.ndarray(len(buffer) - KEY_BYTES + 1, ">u8", buffer, strides=(1,))
    return windows[starts] & _MASKS.take(stops - starts, mode="clip")


def _sort_slices(
    order: np.ndarray,
    pointers: np.ndarray,
    keys: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort the given slices of `order` in place by key, yielding the position, size and key of each equal partition."""
    rng = np.random.default_rng(0)
    while len(sizes):
        offsets = lengths_to_offsets(sizes)
        pivots = keys.take(
            offsets[:-1] + (rng.random(len(sizes)) * sizes).astype(np.int64)
        )
        repeated_pivots = np.repeat(pivots, sizes)
        less, equal, greater = (
            np.flatnonzero(op(keys, repeated_pivots))
            for op in (np.less, np.equal, np.greater)
        )
        n_less, n_equal = (
            np.diff(np.searchsorted(partition, offsets)) for partition in (less, equal)
        )
        order[spans(positions + n_less, n_equal)] = pointers.take(equal)
        yield positions + n_less, n_equal, pivots

        remaining = np.concatenate([less, greater])
        pointers, keys = pointers.take(remaining), keys.take(remaining)
        positions = np.concatenate([positions, positions + n_less + n_equal])
        sizes = np.concatenate([n_less, sizes - n_less - n_equal])
        positions = positions[sizes > 0]
        sizes = sizes[sizes > 0]


def sort_pointers(
    buffer: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices stably sorted in byte order, and a mask marking the start of each run of equal words.

    Words must not contain null bytes, and `buffer` must have `KEY_BYTES` of padding after the last word.
    """
    order = np.arange(len(starts))
    is_run_start = np.zeros(len(starts), bool)
    positions = np.array([0])
    sizes = np.array([len(starts)])
    depth = 0
    while sizes.any():
        pointers = order.take(spans(positions, sizes))
        keys = _keys(
            buffer,
            starts.take(pointers) + depth,
            stops.take(pointers),
            depth == _STEPWISE_BYTES,
        )
        positions, sizes, pivots = map(
            np.concatenate, zip(*_sort_slices(order, pointers, keys, positions, sizes))
        )
        is_run_start[positions] = True
        needs_sorting = (sizes > 1) & (pivots & 0xFF > 0)
        positions = positions[needs_sorting]
        sizes = sizes[needs_sorting]
        depth = depth + KEY_BYTES
    return order, is_run_start
