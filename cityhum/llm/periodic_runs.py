"""Detect and collapse periodic runs (tandem repeats) in text, such as those left by looping generators and scrapers.

A *run* is a maximal span of words with smallest period q that is at least two periods long.
If q is between 2b - 1 and 4b - 2, the run contains a full aligned block of b words that recurs q words later.
For b = 1, 2, 4, ... each block is therefore matched against that window of distances by exact convolution, and each
match is extended in both directions. A text of n words takes about n log(n) ** 2 steps, however repetitive it is.

Texts are processed independently, so there is no shuffle and a failed task can simply be retried.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cityhum.llm.arrays import is_run_start, lengths_to_offsets, owners, to_lists
from cityhum.llm.ntt import find_occurrences
from cityhum.llm.texts import EncodedWords, map_texts, split_words, with_struct_fields

MIN_LENGTH = 12

_RESULT_SCHEMA = (
    "struct<n_words: bigint, n_dropped: bigint, "
    "runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
)
# Number of words convolved or compared per batch, sized to fit in the CPU cache.
_CELLS = 2**16
_NO_NEXT_OCCURRENCE = 2**62


def _encode_words(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as the position of its first occurrence in its text, and compute the distance to its next one.

    Words from different texts therefore never match. A sentinel code that matches nothing follows the last word.
    """
    n_words = len(words.indices)
    pairs = np.sort(words.indices.astype(np.int64) << 32 | np.arange(n_words))
    order = pairs & 0xFFFFFFFF
    is_first = is_run_start(pairs >> 32) | is_run_start(
        owners(words.offsets).take(order)
    )
    codes = np.full(n_words + 1, n_words)
    gaps = np.full(n_words, _NO_NEXT_OCCURRENCE)
    codes[order] = order[is_first].take(np.cumsum(is_first) - 1)
    gaps[order[:-1]] = np.where(is_first[1:], _NO_NEXT_OCCURRENCE, np.diff(order))
    return codes, gaps


def _find_enclosing_runs(
    runs: np.ndarray, starts: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the enclosing run that repeats at least twice within each block, or else the block's bounds.

    Two such runs overlap by less than a block, so only the last one starting at or before the block can contain it.
    """
    candidates = runs[:2, (2 * runs[2] <= block) & (runs[1] - runs[0] >= block)]
    start, stop = np.pad(candidates, ((0, 0), (1, 0)))[
        :, np.searchsorted(candidates[0], starts, "right")
    ]
    is_enclosed = stop >= starts + block
    return np.where(is_enclosed, start, starts), np.where(
        is_enclosed, stop, starts + block
    )


def _find_seeds(
    codes: np.ndarray, starts: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return block matches as (start, distance), keeping only the first of adjacent blocks with the same distance."""
    min_distance = 2 * block - 1
    block_idx = np.arange(block)[:, None]
    window_idx = np.arange(min_distance, 2 * min_distance + block)[:, None]
    batches = np.array_split(
        starts, min(len(starts), 4 * block * len(starts) // _CELLS + 1)
    )
    matches = np.hstack(
        [
            find_occurrences(
                codes[pos + block_idx], codes.take(pos + window_idx, mode="clip")
            )
            for pos in batches
        ]
    )
    matches[:, 1:] &= ~(matches[:, :-1] & (np.diff(starts) == block))
    shifts, blocks = np.nonzero(matches)
    return starts[blocks], min_distance + shifts


def _first_mismatch(
    codes: np.ndarray, places: np.ndarray, distances: np.ndarray, step: int
) -> np.ndarray:
    """Scan from each position by `step` to find the first word that differs from the one `distances` words later."""
    places, active, width = places.copy(), np.arange(len(places)), 1
    while len(active):
        width = max(1, min(2 * width, _CELLS // len(active)))
        probes = places[active, None] + step * np.arange(width)
        mismatches = codes.take(probes, mode="wrap") != codes.take(
            probes + distances[active, None], mode="wrap"
        )
        has_mismatch = mismatches.any(axis=1)
        places[active] += step * np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active = active[~has_mismatch]
    return places


def _extend_seeds(
    codes: np.ndarray,
    runs: np.ndarray,
    starts: np.ndarray,
    periods: np.ndarray,
    block: int,
) -> np.ndarray:
    """Extend each seed to the maximal span with its distance as a period. Return rows of starts, stops and periods.

    Only a block inside a known run can have many seeds. Seeds that stay within that run would rediscover it and are
    skipped. The others are known to match for as long as both occurrences remain inside their runs.
    """
    (start, stop), (next_start, next_stop) = (
        _find_enclosing_runs(runs, pos, block) for pos in (starts, starts + periods)
    )
    matched = np.stack(
        [
            np.maximum(start, next_start - periods),
            np.minimum(stop, next_stop - periods),
            periods,
        ]
    )
    start, stop, periods = matched[:, start != next_start]
    start = _first_mismatch(codes, start - 1, periods, -1) + 1
    stop = _first_mismatch(codes, stop, periods, 1)
    return np.stack([start, stop + periods, periods])


def find_runs(words: EncodedWords, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Return all runs as rows of starts, stops and periods, sorted by start and period. Positions are batch-wide."""
    codes, gaps = _encode_words(words)
    runs = np.zeros((3, 0), np.int64)
    block = 1
    max_words = np.diff(words.offsets).max(initial=0)
    while (max_distance := 4 * block - 2) <= max_words:
        # A block can only seed a new run if all its words recur within range and its window extends past its own run.
        starts = np.flatnonzero(gaps <= max_distance) * block
        window_stops = np.minimum(
            starts + max_distance + block,
            words.offsets[np.searchsorted(words.offsets, starts, "right")],
        )
        starts = starts[window_stops > _find_enclosing_runs(runs, starts, block)[1]]
        if len(starts):
            spans = _extend_seeds(
                codes, runs, *_find_seeds(codes, starts, block), block
            )
            runs = np.hstack(
                [
                    runs,
                    spans[
                        :, spans[1] - spans[0] >= np.maximum(min_length, 2 * spans[2])
                    ],
                ]
            )
            runs = runs[:, np.lexsort(runs[::-1])]
            # Deduplicate, since multiples of a run's period produce the same span.
            runs = runs[:, is_run_start(runs[0]) | is_run_start(runs[1])]
        block = 2 * block
        gaps = np.maximum(gaps[:-1:2], gaps[1::2])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _summarize_runs(texts: pa.Array, min_length: int) -> pa.Array:
    words = split_words(texts)
    starts, stops, periods = find_runs(words, min_length)
    run_offsets = np.searchsorted(starts, words.offsets)
    fields = starts - words.offsets[owners(run_offsets)], stops - starts, periods
    runs = to_lists(
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]), run_offsets
    )

    drop_starts, drop_stops = (
        np.bincount(pos, minlength=len(words.indices) + 1)
        for pos in (starts + periods, stops)
    )
    keep_mask = np.cumsum(drop_starts - drop_stops)[:-1] == 0
    collapsed_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    collapsed_words = to_lists(
        words.distinct.cast(pa.string()).take(words.indices[keep_mask]),
        collapsed_offsets,
    )
    n_words = np.diff(words.offsets).astype(np.int64)
    columns = (
        n_words,
        n_words - np.diff(collapsed_offsets),
        runs,
        pc.binary_join(collapsed_words, " "),
    )
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_dropped", "runs", "collapsed"]
    )


def detect_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, text: str = "text"
) -> DataFrame:
    """Add each text's `n_words`, `n_dropped`, its `runs` of at least `min_length` words, and its `collapsed` form.

    Words are split on ASCII whitespace and compared exactly. A run has a zero-based `start`, a `length` and a
    `period`, all in words. Runs may overlap and are sorted by start, then period. `collapsed` drops every word
    that lies in a run after its first period, and joins the remaining words with single spaces.

    A null or blank text has no words, no runs and an empty `collapsed`. Long texts are searched in full, using memory
    proportional to their length. All rows are preserved, including duplicates, and empty input gives empty output.
    Other columns pass through unchanged, nulls included, unless an output column of the same name overwrites them.
    """
    return with_struct_fields(
        docs,
        map_texts(
            partial(_summarize_runs, min_length=min_length), _RESULT_SCHEMA, text
        ),
    )
