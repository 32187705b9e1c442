"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of a 64-bit word select how many values are packed into the 60-bit payload, lowest bits first. Values
wider than 60 bits are escaped: a word with selector 0 holds the high bits and precedes the word with the
remaining bits. Words never span blocks, so each block can be decoded independently.

Stream layout: the value count, the word offset of each block, the end offset, and then the encoded words.
"""

import numpy as np

from cityhum.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
_CHUNK_VALUES = 1024 * BLOCK_VALUES


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    padding = -len(values) % BLOCK_VALUES
    window_max = np.pad(
        values, (0, padding), constant_values=np.iinfo(values.dtype).max
    ).reshape(-1, BLOCK_VALUES)
    selectors = np.full(window_max.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-n_extra], window_max[:, n_extra:])
        fits = window_max < 1 << BITS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    steps = np.array(COUNTS, np.uint8).take(selectors)
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _encode_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and the word count of each block."""
    selectors = _densest_selectors(values)
    starts = _word_starts(selectors)
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bits = BITS[selector]
        value_starts = starts[word_indices]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(COUNTS[selector] if bits else 0):
            packed |= (
                values[slot:].take(value_starts) & np.uint64((1 << bits) - 1)
            ) << slot * bits
        words[word_indices] = packed
    high_bits = values[starts] >> np.uint64(_PAYLOAD_BITS)
    escape_indices = np.flatnonzero(high_bits)
    block_ids = np.concatenate([starts, starts[escape_indices]]) // BLOCK_VALUES
    return np.insert(words, escape_indices, high_bits[escape_indices]), np.bincount(
        block_ids
    )


def encode_stream(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit or 64-bit values as a stream of 64-bit words."""
    chunks = [
        _encode_blocks(values[start : start + _CHUNK_VALUES])
        for start in range(0, len(values), _CHUNK_VALUES)
    ]
    offsets = lengths_to_offsets(
        [size for _, sizes in chunks for size in sizes.tolist()]
    )
    return np.concatenate(
        [
            np.append(len(values), offsets).astype(np.uint64),
            *(words for words, _ in chunks),
        ]
    )


def _block_offsets(stream: np.ndarray) -> np.ndarray:
    """Return the start offset of each block in the stream, followed by the stream's end offset."""
    header_size = 2 + -(-int(stream[0]) // BLOCK_VALUES)
    return header_size + stream[1:header_size].astype(np.int64)


def split_streams(words: np.ndarray) -> list[np.ndarray]:
    """Split the concatenated streams in `words`. Raises ValueError if the last stream is truncated."""
    streams = []
    while len(words):
        offsets = _block_offsets(words)
        if not len(offsets) or offsets[-1] > len(words):
            raise ValueError("The stream is incomplete")
        streams.append(words[: offsets[-1]])
        words = words[offsets[-1] :]
    return streams


def decode_stream(
    stream: np.ndarray, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the values at positions [`start`, `stop`), decoding only the blocks that contain them."""
    stop = int(stream[0]) if stop is None else stop
    offsets = _block_offsets(stream)
    words = stream[offsets[start // BLOCK_VALUES] : offsets[-(-stop // BLOCK_VALUES)]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.intp)
    escape_indices = np.flatnonzero((selectors == 0) & (words != 0))
    counts = np.array(COUNTS).take(selectors)
    counts[escape_indices] = 0
    starts = lengths_to_offsets(counts)
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bits = BITS[selector]
        value_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector] if bits else 0):
            values[slot:][value_starts] = (packed >> slot * bits) & (1 << bits) - 1
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values[start % BLOCK_VALUES :][: stop - start]
