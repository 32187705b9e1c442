"""Tests for periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityhum.llm import ntt, periodic_runs
from cityhum.llm.periodic_runs import detect_periodic_runs, find_runs
from cityhum.llm.texts import split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import get_physical_plan


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, sorted by start and then period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            word == shifted_word for word, shifted_word in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def find_runs_per_text(
    texts: list[str], min_length: int = 12
) -> list[list[tuple[int, int, int]]]:
    words = split_words(pa.array(texts))
    runs = find_runs(words, min_length).T.tolist()
    return [
        [
            (start - text_start, stop - start, period)
            for start, stop, period in runs
            if text_start <= start < text_end
        ]
        for text_start, text_end in zip(
            words.offsets.tolist(), words.offsets[1:].tolist()
        )
    ]


def fibonacci_word(n_steps: int) -> str:
    previous, word = "b", "a"
    for _ in range(n_steps):
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize(("prime", "generator"), ntt.PRIMES)
def test_convolved_squared_differences_are_exact(prime, generator):
    assert (prime - 1) % ntt.MAX_WINDOW_SIZE == 0 and pow(
        generator, (prime - 1) // 2, prime
    ) == prime - 1
    rng = np.random.default_rng(1)
    for block_size in (1, 2, 8, 64):
        blocks, windows = (
            rng.integers(2**32, size=(n_rows, 3))
            for n_rows in (block_size, 3 * block_size - 1)
        )
        segments = (
            windows[shift : shift + block_size].astype(object)
            for shift in range(2 * block_size)
        )
        expected = [
            (((blocks - segment) ** 2).sum(axis=0) % prime).tolist()
            for segment in segments
        ]
        assert (
            ntt.squared_differences(blocks, windows, prime, generator).tolist()
            == expected
        )


def test_sum_equal_to_first_prime_does_not_cause_false_positive():
    prime, generator = ntt.PRIMES[0]
    first_root = next(
        root for root in range(1, 2**16) if ((prime - root**2) ** 0.5).is_integer()
    )
    block = np.zeros((2, 1), int)
    window = np.array([[first_root], [int((prime - first_root**2) ** 0.5)], [0], [0]])
    assert ntt.squared_differences(block, window, prime, generator)[0] == 0
    assert ntt.find_occurrences(block, window).ravel().tolist() == [False, False, True]


REPETITIVE_TEXTS = st.recursive(
    st.text("abc", max_size=6),
    lambda inner: st.builds(
        lambda prefix, unit, n: (prefix + unit * n)[:300],
        inner,
        inner,
        st.integers(1, 9),
    ),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_TEXTS, min_size=1, max_size=4), st.sampled_from([2, 5, 12, 40])
)
def test_nested_repeats_match_reference(texts, min_length):
    assert find_runs_per_text([" ".join(text) for text in texts], min_length) == [
        reference_runs(text, min_length) for text in texts
    ]


def test_detects_two_copy_repeats_at_every_period_and_alignment():
    for period in range(6, 140):
        unit = [f"w{i}" for i in range(period)]
        texts = [
            " ".join([*map(str, range(offset)), *unit, *unit])
            for offset in range(0, 70, 3)
        ]
        assert find_runs_per_text(texts) == [
            [(offset, 2 * period, period)] for offset in range(0, 70, 3)
        ]
        assert find_runs_per_text([" ".join(unit + unit[:-1])] * 2) == [[], []]


@pytest.mark.parametrize(
    "letters",
    [
        fibonacci_word(14),
        "ab" * 200 + "a" + "ab" * 200,
        ("a" * 70 + "b") * 9,
        ("abc" * 30 + "ab") * 8,
    ],
)
def test_highly_repetitive_texts_match_reference(letters):
    assert find_runs_per_text([" ".join(letters)]) == [reference_runs(letters)]


def test_long_repeats_are_not_rescanned_for_each_distance(monkeypatch):
    comparison_counts = []
    original_scan = periodic_runs._first_mismatch

    def counting_scan(codes, positions, distances, step):
        mismatch_positions = original_scan(codes, positions, distances, step)
        comparison_counts.append(np.abs(mismatch_positions - positions).sum())
        return mismatch_positions

    monkeypatch.setattr(periodic_runs, "_first_mismatch", counting_scan)
    n = 30_000
    uniform_runs, interrupted_runs, shifted_runs = find_runs_per_text(
        ["a " * n, "a " * n + "b " + "a " * n, "a b " * n + "a " + "a b " * n]
    )
    assert uniform_runs == [(0, n, 1)] and interrupted_runs == [
        (0, n, 1),
        (n + 1, n, 1),
    ]
    assert {period for _, _, period in shifted_runs} == {2, *range(7, 2 * n, 2)}
    assert sum(comparison_counts) < 100 * n


def test_runs_are_detected_only_via_convolution(monkeypatch):
    monkeypatch.setattr(ntt, "squared_differences", lambda *_: 1)
    assert find_runs_per_text(["a " * 50, "a b c " * 50]) == [[], []]


def test_detected_runs_and_collapsed_texts_match_reference(spark):
    rng = random.Random(3)
    periodic_texts = [
        f"{generate_text(n, 30)}\n"
        + f"{generate_text(-n, n)}\t" * rng.randint(2, 5)
        + generate_text(n, 7)
        for n in range(1, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        *periodic_texts[:2],
        "é é " * 12,
        "x " * 11,
        "No no " * 6,
        "😀\x0b" * 13,
    ]
    result_df = detect_periodic_runs(documents(spark, texts))
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = reference_runs(words)
        assert (list(map(tuple, row.runs)), row.collapsed) == (
            runs,
            reference_collapse(words, runs),
        )
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(row.collapsed.encode().split()),
        )


def test_scans_very_long_text_without_truncation(spark):
    unit = " ".join(map(str, range(150_000)))
    (row,) = detect_periodic_runs(
        documents(spark, [f"first {unit} {unit} " + "stop " * 12])
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 300_000, 150_000), (300_001, 12, 1)]
    assert row.collapsed == f"first {unit} stop"


def test_handles_column_name_collisions_duplicate_rows_and_empty_input(spark):
    column_types = {
        "doc_id": pa.int64(),
        "body": pa.string(),
        "Runs": pa.string(),
        "row": pa.int32(),
    }
    docs = table(spark, [(None, "ha ha ha", "mine", 7)] * 2, **column_types)
    result_df = detect_periodic_runs(docs, min_length=3, text="body")
    assert result_df.columns == [
        "doc_id",
        "body",
        "row",
        "n_words",
        "n_dropped",
        "runs",
        "collapsed",
    ]
    assert result_df.collect() == [(None, "ha ha ha", 7, 3, 2, [(0, 3, 1)], "ha")] * 2
    assert detect_periodic_runs(documents(spark, [])).collect() == []
    assert detect_periodic_runs(documents(spark, [None])).collect() == [
        (0, None, 0, 0, [], "")
    ]
