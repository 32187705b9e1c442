"""Tests for the Jaccard similarity join against brute-force results."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cityhum.llm import jaccard_join, queries
from cityhum.llm.definitions import DUPLICATE_DOCUMENTS_SQL
from cityhum.llm.jaccard_join import JaccardJoin
from cityhum.llm.pairing import deal_into_tiles
from cityhum.llm.shingles import SimilarityConfig, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    measure_shuffle_writes,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows


def get_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def generate_edge_case_texts() -> list[str | None]:
    """Generate texts covering a near-duplicate cluster, a transitive chain, near-threshold pairs and a shared passage."""
    rng = random.Random(0)
    base_words = generate_text(0, 150).split()
    shared_passage = generate_text(1, 60)
    near_duplicates = [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < 0.015 else word
            for word in base_words
        )
        for _ in range(70)
    ]
    near_duplicates += [
        " ".join(text.split()[: rng.randrange(125, 150)])
        for text in near_duplicates[:8]
    ]
    chain = [
        make_numbered_words(1_000 + 8 * step, 1_100 + 8 * step) for step in range(25)
    ]
    near_threshold = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
    ]
    shared_passage_texts = [
        f"{generate_text(seed, seed % 12)}\n{shared_passage}" for seed in range(2, 50)
    ]
    tokenization_cases = [
        "One two",
        "ONE\x0b\x0ctwo ",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    long_texts = [
        make_numbered_words(5_000, 25_000),
        make_numbered_words(5_500, 25_500),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *chain,
        *near_threshold,
        *shared_passage_texts,
        *tokenization_cases,
        *long_texts,
    ]


@pytest.mark.parametrize("fan_out", [4, 1_024])
def test_components_match_brute_force_with_small_tiles_and_blocks(spark, fan_out):
    texts = generate_edge_case_texts()
    docs_df = documents(
        spark, texts, random.Random(1).sample(range(-50, 1_000), len(texts))
    )
    join = JaccardJoin(
        docs_df, fragments=3, strip_sets=8, block_bytes=20_000, fan_out=fan_out
    )
    assert_same_rows(
        join.components().toArrow(), run_sql(DUPLICATE_DOCUMENTS_SQL, documents=docs_df)
    )


def test_frequency_count_shuffle_scales_near_linearly_with_corpus_size(spark):
    def measure_shuffle(n_blocks: int):
        docs_df = documents(
            spark, [generate_text(seed, 400)[:1_992] for seed in range(5 * n_blocks)]
        )
        return measure_shuffle_writes(
            spark,
            build_shingle_sets(
                docs_df, SimilarityConfig(), 2, block_bytes=10_000, fan_out=4
            ).collect,
        )

    assert (measure_shuffle(64) < 6.5 * measure_shuffle(16)).all()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=55)]
)
def test_finds_each_similar_class_pair_exactly_once(spark, similarity):
    texts = generate_edge_case_texts()
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(class_ids)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    join = JaccardJoin(documents(spark, texts), similarity, strip_sets=16)
    assert collect_sorted_rows(join.classes()) == [
        (doc_id, len(shingles), class_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_rows(join.pairs(), "class_a", "class_b", "n_shared", "n_union")
        == expected
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def make_variant(variant_id: int, n_edits: int) -> str:
        return " ".join(
            [
                make_numbered_words(0, 150 - n_edits),
                *(f"edit{variant_id}.{position}" for position in range(n_edits)),
            ]
        )

    # With 20 words replaced, a variant falls below the threshold for the full text but still matches the truncated one.
    texts = [
        make_numbered_words(0, 150),
        make_numbered_words(0, 130),
        *(make_variant(i, 2 + i % 2 * 18) for i in range(300)),
    ]
    active_counts = []
    original_deal_into_tiles = jaccard_join.deal_into_tiles

    def spy_deal_into_tiles(members_df, *args):
        active_counts.append(members_df.filter(args[-1]).count())
        return original_deal_into_tiles(members_df, *args)

    monkeypatch.setattr(jaccard_join, "deal_into_tiles", spy_deal_into_tiles)
    for corpus, n_components in ((texts, 1), ([texts[0], *texts[2:]], 151)):
        components_df = JaccardJoin(documents(spark, corpus)).components()
        assert components_df.select("component_id").distinct().count() == n_components
    assert max(active_counts) <= 3


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first = generate_text(1)
    second = generate_text(2)
    third = generate_text(3)
    rows = [
        (5, first),
        (3, f"{first} More."),
        (None, first),
        (3, second),
        (7, third),
        (7, third),
    ]
    rows += [
        (8, None),
        (9, None),
        (9, None),
        (None, generate_text(4)),
        (None, generate_text(5)),
    ]
    docs_df = table(
        spark,
        [(*row, "mine") for row in rows],
        doc_id=pa.int64(),
        text=pa.string(),
        key=pa.string(),
    )
    expected = [
        (3, f"{first} More."),
        (3, second),
        (7, third),
        (8, None),
        (9, None),
        (None, generate_text(4)),
        (None, generate_text(5)),
    ]
    actual = collect_sorted_rows(JaccardJoin(docs_df).deduplicated())
    assert len(actual) == len(expected) and set(actual) == {
        (*row, "mine") for row in expected
    }


def test_empty_input_returns_empty_results(spark):
    join = JaccardJoin(documents(spark, []))
    assert [
        result_df.count()
        for result_df in (join.pairs(), join.classes(), join.deduplicated())
    ] == [0, 0, 0]


def test_tiles_cover_each_pair_with_an_active_member_exactly_once(spark):
    members_df = spark.range(61).selectExpr(
        "id AS node", "if(id < 60, 'crowd', 'alone') AS name"
    )
    tiles = {}
    for row in deal_into_tiles(
        members_df, ["name"], lit(1), 8, col("node") < 20
    ).collect():
        tiles.setdefault((row.left, row.right), []).append(row)
    pairs = [
        (a.node, b.node)
        for (left, right), rows in tiles.items()
        for a, b in combinations(sorted(rows), 2)
        if left == right or a.strip != b.strip
    ]
    assert sorted(pairs) == [(a, b) for a, b in combinations(range(60), 2) if a < 20]
    assert max(map(len, tiles.values())) <= 30


def test_duplicate_documents_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(DUPLICATE_DOCUMENTS_SQL, documents=sample_dir)
    assert_same_rows(queries.duplicate_documents(spark, sample_dir).toArrow(), expected)
