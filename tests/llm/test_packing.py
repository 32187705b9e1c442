"""Tests that packing places each piece once, leaves no gaps and uses no more sequences than best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cityhum.llm import queries
from cityhum.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cityhum.llm.packing_plan import plan_sequences
from cityhum.llm.tokenization import tokenize, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import collect_sorted_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_plan_fills_remaining_capacity_with_up_to_three_available_pieces():
    assert plan_sequences({70: 4, 30: 1, 15: 3, 10: 3, 4: 1}, 100) == [
        ((70, 30), 1),
        ((70, 15, 15), 1),
        ((70, 10, 10, 10), 1),
        ((70, 15, 4), 1),
    ]


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [51, 27, 26, 23, 23] * 60
    assert sum(repeats for _, repeats in plan_sequences(Counter(lengths), 100)) == 90
    assert best_fit_decreasing(lengths, 100) == 110


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.just(10**12)))
def test_plan_uses_each_piece_exactly_once(counts):
    used_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            used_counts[length] += repeats
    assert used_counts == counts


@pytest.mark.parametrize("median", [40, 300, 700, 1100])
def test_lognormal_lengths_need_no_more_sequences_than_best_fit(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.9, 5_000).astype(int)
        % 2048
        + 1
    ).tolist()
    assert sum(
        repeats for _, repeats in plan_sequences(Counter(lengths), 2048)
    ) <= best_fit_decreasing(lengths, 2048)


def test_assembled_sequences_preserve_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(seed, 3 * seed) for seed in range(30)),
    ]
    path = tokenizer_path(queries.TOKENIZER)
    docs = documents(
        spark, [*texts, texts[-1], "no id"], [*range(len(texts)), len(texts) - 1, None]
    )
    packed_df = pack_pieces(
        split_into_pieces(tokenize(docs.selectExpr("*", "0 AS ids"), path, 0), 64), 64
    )
    count_sequences(packed_df, 64)

    actual_pieces = Counter()
    for row in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual_pieces.update(
            (doc_id, tuple(piece)) for doc_id, piece in zip(row.doc_ids, pieces)
        )
    tokenizer = Tokenizer.from_file(path)
    assert actual_pieces == Counter(
        (doc_id, piece)
        for doc_id, text in docs.collect()
        for piece in batched(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 64
        )
    )


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    rows = [(length, "kept", -1) for length in [5] * 3_000 + [1, 2, 3, 4, 10]]
    packed_df = pack_pieces(
        table(spark, rows, length=pa.int32(), rank=pa.string(), offset=pa.int32()), 10
    )
    assert packed_df.columns == ["length", "rank", "sequence_id", "offset"]
    assert count_sequences(packed_df.filter("rank = 'kept'"), 10) == 1_502


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(table(spark, [], length=pa.int64())).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (2049,), (7,)], length=pa.int64()))


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = [
        (
            doc_id,
            index,
            index * 2048,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, text in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
        for index, token_ids in enumerate(
            batched([*tokenizer.encode(text, add_special_tokens=False).ids, 0], 2048)
        )
    ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )
