"""Plan sequence packing (bin packing) from a histogram of piece lengths.

The number of distinct lengths is bounded by the sequence capacity, so plan size and cost do not depend on corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_TERMS = 3


class PackingPattern(NamedTuple):
    """An ordered combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


class SubsetSumIndex:
    """Track the remaining pieces and the number of ways to reach each sum with one, two or three of their lengths.

    The tables are indexed by sum. They hold the powers of a generating polynomial with one term per length,
    so a length can be added or removed using the binomial theorem.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = Counter(counts)
        self._ways = np.zeros((_MAX_TERMS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in counts:
            self._update(length, 1)

    def _update(self, length: int, sign: int) -> None:
        for n_terms in range(_MAX_TERMS, 0, -1):
            for n_uses in range(1, n_terms + 1):
                sums = self._ways[n_terms, n_uses * length :]
                sums += (
                    sign**n_uses
                    * comb(n_terms, n_uses)
                    * self._ways[n_terms - n_uses, : len(sums)]
                )

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove this combination from the index as many times as possible and return the resulting pattern."""
        required = Counter(lengths)
        repeats = min(
            self.counts[length] // n_uses for length, n_uses in required.items()
        )
        for length, n_uses in required.items():
            self.counts[length] -= repeats * n_uses
            if not self.counts[length]:
                self._update(length, -1)
        return PackingPattern(lengths, repeats)

    def complete(
        self, selected: tuple[int, ...], gap: int, n_terms: int
    ) -> tuple[int, ...] | None:
        """Extend `selected` with `n_terms` pieces that fill `gap` exactly, or return None if that is impossible.

        Pieces of similar length are preferred. This saves short pieces, which fit almost anywhere, for later.
        """
        if not self._ways[n_terms, gap]:
            return None
        if not n_terms:
            return selected
        candidates = np.flatnonzero(
            self._ways[1, : gap + 1] * self._ways[n_terms - 1, gap::-1]
        )
        for length in candidates[candidates * n_terms >= gap].tolist():
            if self._is_left(length, selected) and (
                fit := self.complete((*selected, length), gap - length, n_terms - 1)
            ):
                return fit
        return None

    def longest(self, selected: tuple[int, ...], max_length: int) -> int | None:
        """Return the largest length up to `max_length` that is still available after taking `selected`, if any."""
        lengths = np.flatnonzero(self._ways[1, : max_length + 1])[::-1].tolist()
        return next(
            (length for length in lengths if self._is_left(length, selected)), None
        )

    def _is_left(self, length: int, selected: tuple[int, ...]) -> bool:
        return self.counts[length] > selected.count(length)


def _find_exact_fit(
    index: SubsetSumIndex, first_length: int, capacity: int
) -> tuple[int, ...] | None:
    """Find lengths that fill a sequence exactly. If three more are not enough, add the longest that fits and retry."""
    selected = (first_length,)
    gap = capacity - first_length
    while True:
        for n_terms in range(_MAX_TERMS + 1):
            if fit := index.complete(selected, gap, n_terms):
                return fit
        length = index.longest(selected, gap)
        if length is None:
            return None
        selected, gap = (*selected, length), gap - length


def _best_fit_decreasing(counts: Counter, capacity: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequence with room. Identical sequences are updated as a batch."""
    patterns_by_gap = []
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            idx = bisect_left(patterns_by_gap, (length,))
            gap, (lengths, n_available) = (
                patterns_by_gap.pop(idx)
                if idx < len(patterns_by_gap)
                else (capacity, PackingPattern((), count))
            )
            per_seq = min(gap // length, count)
            n_used = min(n_available, count // per_seq)
            insort(
                patterns_by_gap,
                (
                    gap - per_seq * length,
                    PackingPattern(lengths + (length,) * per_seq, n_used),
                ),
            )
            if lengths and n_used < n_available:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(lengths, n_available - n_used)),
                )
            count -= n_used * per_seq
    return [pattern for _, pattern in patterns_by_gap]


def _pack_residuals(
    exact_fits: list[PackingPattern], residuals: list[PackingPattern], capacity: int
) -> list[PackingPattern]:
    counts = Counter()
    for lengths, repeats in residuals:
        for length in lengths:
            counts[length] += repeats
    return exact_fits + _best_fit_decreasing(counts, capacity)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits for the longest pieces first, then best-fit decreasing.

    The last exact fits consist of short pieces that may be more useful in the residuals' gaps. They are repacked
    with the residuals if that saves sequences, so the plan is never worse than best-fit decreasing alone.
    """
    index = SubsetSumIndex(counts, capacity)
    exact_fits, residuals = [], []
    for length in sorted(counts, reverse=True):
        while index.counts[length]:
            if lengths := _find_exact_fit(index, length, capacity):
                exact_fits.append(index.consume(lengths))
            else:
                residuals.append(index.consume((length,)))
    cutoffs = (
        max(0, len(exact_fits) + 1 - 2**power)
        for power in range(len(exact_fits).bit_length() + 1)
    )
    plans = (
        _pack_residuals(exact_fits[:cutoff], exact_fits[cutoff:] + residuals, capacity)
        for cutoff in cutoffs
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))
