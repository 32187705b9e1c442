"""Tests for temperature-based source mixing: exponent selection and per-source token quotas."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cityhum.llm import queries
from cityhum.llm.mixing import MixTarget, mix_sources, weigh_sources
from tests.llm.support import table
from tests.support import get_physical_plan, collect_sorted_rows

SOURCE_SIZES = [90_000, 6_000, 3_000, 1_000]
COLUMNS = {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}


def compute_mixing_stats(spark, target: MixTarget) -> tuple[float, float, float]:
    """Return the exponent, the normalized entropy of the weights and the maximum epochs of any source."""
    weights_df = weigh_sources(
        table(spark, [(size,) for size in [*SOURCE_SIZES, 0]], n_tokens=pa.int64()),
        target,
    )
    shares, exponents, weights = np.array(
        collect_sorted_rows(weights_df, "share", "exponent", "weight")
    ).T
    assert weights == pytest.approx(shares**exponents / (shares**exponents).sum())
    return (
        exponents[0],
        -(weights * np.log(weights)).sum() / np.log(4),
        (target.budget * weights / shares).max(),
    )


def test_exponent_converges_to_target_entropy(spark):
    _, entropy, epochs = compute_mixing_stats(
        spark, MixTarget(entropy=0.8, max_epochs=50)
    )
    assert 0.8 <= entropy < 0.80001 and epochs < 50


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, entropy, epochs = compute_mixing_stats(
        spark, MixTarget(entropy=0.99, max_epochs=3, budget=0.5)
    )
    assert 2.9999 < epochs <= 3 and entropy < 0.99


def test_handles_extreme_entropy_targets_and_rejects_invalid_budget(spark):
    assert compute_mixing_stats(spark, MixTarget(entropy=0.1))[0] == 1
    assert compute_mixing_stats(spark, MixTarget(entropy=1, max_epochs=100))[
        1
    ] == pytest.approx(1)
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)


def test_sources_meet_quotas_regardless_of_partitioning(spark):
    sources = ["web"] * 16 + ["books"] * 3 + [None]
    rows = [(i, sources[i % 20], "word " * (i % 13)) for i in range(2_000)]
    docs = table(spark, [*rows, (-1, "wordless", None)], **COLUMNS).selectExpr(
        "*", "'mine' AS draw", "'old' AS epoch"
    )
    target = MixTarget(entropy=1, max_epochs=10)
    mixed_df = mix_sources(docs, target)
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        "draw",
        "epoch",
        "block_order",
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )

    token_counts = Counter()
    epochs_by_doc = defaultdict(list)
    mixed_rows = collect_sorted_rows(mixed_df)
    for doc_id, source, text, _, epoch, _ in mixed_rows:
        token_counts[source] += len(text.split())
        epochs_by_doc[doc_id].append(epoch)
    quota = sum(i % 13 for i in range(2_000)) / 3
    assert token_counts == {source: pytest.approx(quota, abs=7) for source in sources}
    assert all(epochs == list(range(len(epochs))) for epochs in epochs_by_doc.values())
    epoch_counts = {
        source: {
            len(epochs_by_doc[doc_id])
            for doc_id, doc_source, _ in rows
            if doc_source == source
        }
        for source in sources
    }
    assert epoch_counts == {"web": {0, 1}, "books": {2, 3}, None: {6, 7}}
    assert collect_sorted_rows(mix_sources(docs.repartition(7), target)) == mixed_rows


def test_mix_matches_sequential_read_of_permuted_blocks(spark):
    rows = [(i, "ab"[i % 5 == 0], "word " * (i % 7 + 1)) for i in range(180)]
    docs, expected = table(spark, rows, **COLUMNS), []
    quota = math.floor(sum(len(text.split()) for *_, text in rows) / 2 + 0.5)
    # The reference uses Spark only for hashing. The block counts, 12 and 6, are the square roots of the source sizes.
    hashed_df = docs.selectExpr(
        "*", "xxhash64(0, doc_id, text) AS draw", "explode(sequence(0L, 3L)) AS epoch"
    )
    block_order_expr = (
        "xxhash64(struct(source), epoch, pmod(draw, if(source = 'a', 12, 6))) AS turn"
    )
    ordered_rows = collect_sorted_rows(
        hashed_df.selectExpr(
            "source", "epoch", block_order_expr, "draw", "doc_id", "text"
        )
    )
    tokens_read = Counter()
    for source, epoch, block_order, _, doc_id, text in ordered_rows:
        if tokens_read[source] + len(text.split()) / 2 <= quota:
            expected.append((doc_id, epoch, block_order))
        tokens_read[source] += len(text.split())
    assert collect_sorted_rows(
        mix_sources(docs, MixTarget(entropy=1)), "doc_id", "epoch", "block_order"
    ) == sorted(expected)


def test_handles_explicit_token_counts_edge_case_rows_and_empty_input(spark):
    docs = table(
        spark,
        [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (2, "a", "y " * 500_000)],
        **COLUMNS,
    )
    assert collect_sorted_rows(mix_sources(docs, tokens=lit(3)), "doc_id", "epoch") == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
    ]
    assert mix_sources(docs.limit(0)).count() == 0


def test_sample_mix_meets_token_budget(spark, sample_dir):
    lengths = [
        len(text.split())
        for (text,) in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
        )
    ]
    (total_tokens,) = (
        queries.source_mix(spark, sample_dir).agg(F.sum("n_tokens")).first()
    )
    assert total_tokens == pytest.approx(queries.MIX.budget * sum(lengths), rel=0.02)
