"""Tests for term counts and source divergence against Python and SQL references. All texts are synthetic."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityhum.llm import queries
from cityhum.llm.arrays import lengths_to_offsets
from cityhum.llm.definitions import SOURCE_DIVERGENCE_SQL
from cityhum.llm.pointer_sort import KEY_BYTES, sort_pointers
from cityhum.llm.source_divergence import SourceDivergence, share
from cityhum.llm.term_counts import count_terms
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, run_sql, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ROWS = [
    *(
        (generate_text(n, 60, lang), lang, f"s{min(n % 9, 6)}")
        for lang in ("en", "de")
        for n in range(45)
    ),
    *(
        (text, *group)
        for text in EDGE_CASE_TEXTS
        for group in ((None, None), ("", "é"), (None, "z"), ("en", ""))
    ),
    *[("Tie TIE tied @tied[É]é`x{y}z_0ÿ", "en", "😀")] * 3,
    ("", "en", "silent"),
    ("once", "rare", "a"),
    (None, "rare", "b"),
    *[("alone", "single", "a")] * 3,
    (generate_text(1, 3_000), "en", "\uffff"),
]


def make_corpus_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string(), source=pa.string())


def reference_counts(rows) -> tuple[Counter, Counter]:
    term_freqs, doc_freqs = Counter(), Counter()
    for text, lang, source in rows:
        terms = re.findall(
            "[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        term_freqs.update((lang or "", source or "", term) for term in terms)
        doc_freqs.update((lang or "", source or "", term) for term in set(terms))
    return term_freqs, doc_freqs


def reference_report(rows, top: int) -> list[tuple]:
    term_freqs, doc_freqs = reference_counts(rows)
    groups = {(lang or "", source or "") for _, lang, source in rows}
    report = []

    def compute_smoothed_shares(counts: dict[str, int]) -> dict[str, int]:
        total = sum(counts.values()) + len(counts)
        return {
            term: 1 + 10**9 * (count + 1) // total for term, count in counts.items()
        }

    for lang in {lang for lang, _ in groups}:
        sources = [source for group_lang, source in groups if group_lang == lang]
        vocab = {
            term
            for *_, term in doc_freqs
            if sum(doc_freqs[lang, source, term] for source in sources) >= 3
        }
        p = {
            source: compute_smoothed_shares(
                {term: term_freqs[lang, source, term] for term in vocab}
            )
            for source in sources
        }
        q = compute_smoothed_shares(
            {
                term: sum(term_freqs[lang, source, term] for source in sources)
                for term in vocab
            }
        )
        sections = {
            (source, part): [] for source in sources for part in ("pair", "term")
        }
        for src, other_src in permutations(sources, 2):
            sections[src, "pair"].append(
                (
                    -sum(
                        (p[src][t] - p[other_src][t]) ** 2 // p[other_src][t]
                        for t in vocab
                    ),
                    other_src,
                )
            )
        for src in sources:
            overrepresented = (
                t for t in vocab if term_freqs[lang, src, t] and p[src][t] > q[t]
            )
            sections[src, "term"] = sorted(
                (-((p[src][t] - q[t]) ** 2 // q[t]), t) for t in overrepresented
            )[:top]
        for key, entries in sections.items():
            report += [
                (lang, *key, item, -neg_score, rank)
                for rank, (neg_score, item) in enumerate(sorted(entries), 1)
            ]
    return sorted(report)


WORDS = st.builds(
    lambda n, suffix: ("a" * n + suffix).encode(),
    st.sampled_from([1, 7, 8, 15, 63, 64, 90]),
    st.text("abé"),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(WORDS, max_size=60))
def test_pointer_sort_is_lexicographic_and_stable(words):
    words += words[::3]
    offsets = lengths_to_offsets(np.array([len(word) for word in words], int))
    order, is_run_start = sort_pointers(
        b"".join(words) + b"z" * KEY_BYTES, offsets[:-1], offsets[1:]
    )
    assert order.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert [words[index] for index in order[is_run_start]] == sorted(set(words))


@pytest.mark.parametrize("shard_bytes", [100, 3_000, 10**7])
def test_term_counts_are_independent_of_shard_boundaries(spark, shard_bytes):
    term_freqs, doc_freqs = reference_counts(ROWS)
    expected = sorted(
        (*key, count, doc_freqs[key]) for key, count in term_freqs.items()
    )
    assert (
        collect_sorted_rows(count_terms(make_corpus_df(spark, ROWS), shard_bytes))
        == expected
    )


def test_report_matches_reference_on_edge_case_rows(spark):
    docs = make_corpus_df(spark, ROWS).selectExpr(
        "*", "1 AS term", "NULL AS occurrences", "'x' AS rank"
    )
    divergence = SourceDivergence(docs)
    expected = reference_report(ROWS, top=7)
    assert collect_sorted_rows(divergence.report(top=7)) == expected
    assert ("rare", "b", "pair", "a", 0, 1) in expected
    assert_same_rows(
        divergence.report().toArrow(),
        run_sql(SOURCE_DIVERGENCE_SQL, documents=make_corpus_df(spark, ROWS)),
    )
    assert collect_sorted_rows(divergence.pairs(strip_sources=3, tile_shares=50)) == [
        row for row in expected if row[2] == "pair"
    ]


def test_report_is_empty_when_input_has_no_rows_or_terms(spark):
    assert SourceDivergence(make_corpus_df(spark, [])).report().collect() == []
    assert (
        SourceDivergence(make_corpus_df(spark, [(None, None, None)])).report().collect()
        == []
    )


def test_shares_are_exact_when_scaled_count_overflows(spark):
    counts = [
        (0, 3),
        (2**33, 2**34 + 1),
        (10**13 - 1, 3 * 10**13 + 1),
        (2**62, 2**62 + 1),
    ]
    actual = (
        spark.createDataFrame(counts, "n bigint, total bigint")
        .select(share("n", "total"))
        .collect()
    )
    assert actual == [(1 + 10**9 * (count + 1) // total,) for count, total in counts]


def test_query_matches_sql_definition(spark, sample_dir):
    report_df = queries.source_differences(spark, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(report_df)
    )
    assert_same_rows(
        report_df.toArrow(), run_sql(SOURCE_DIVERGENCE_SQL, documents=sample_dir)
    )
