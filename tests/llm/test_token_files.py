"""Tests for tokenization, Simple-8b encoding and token files, using a reference tokenizer and round trips."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from cityhum.llm import queries, token_files
from cityhum.llm.simple8b import (
    BITS,
    BLOCK_VALUES,
    COUNTS,
    decode_stream,
    encode_stream,
    split_streams,
)
from cityhum.llm.token_files import SIGNATURE, read_token_files, write_token_files
from cityhum.llm.tokenization import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(max_examples=60, deadline=None, database=None)
CHARACTERS = st.sampled_from(" \t\n\x0b\x0c\r\x1c\x85\xa0\u0301'sΣİ.1") | st.characters(
    codec="utf-8"
)
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str(), end_id=2, memory_bytes=4_000)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.drops_white_space
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_encodes_full_text_when_tokenizer_preserves_whitespace():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [generate_text(1), "", "  two  spaces\n"]
    encoder = Encoder(tokenizer.to_str(), end_id=2)
    assert not encoder.drops_white_space
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("change", ["added token", "normalizer", "pattern"])
def test_encodes_full_text_when_tokenizer_merges_words(tokenizer, change):
    modified_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    texts = ["From New York to new  york"]
    if change == "added token":
        modified_tokenizer.add_tokens(["New York"])
    elif change == "normalizer":
        modified_tokenizer.normalizer = normalizers.Replace("New York", "nyc")
    else:
        modified_tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(r"new york|\p{L}+"), "removed", invert=True
        )
    expected = [reference_token_ids(modified_tokenizer, text) for text in texts]
    assert (
        encode_to_lists(Encoder(modified_tokenizer.to_str(), end_id=2), texts)
        == expected
        != [reference_token_ids(tokenizer, *texts)]
    )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_values_into_one_word(selector):
    values = np.full(COUNTS[selector], 2 ** BITS[selector] - 1, np.uint64)
    expected_word = selector << 60 | 2 ** (COUNTS[selector] * BITS[selector]) - 1
    assert encode_stream(values).tolist() == [len(values), 0, 1, expected_word]


def test_escapes_values_wider_than_60_bits():
    assert encode_stream(np.array([9 << 60 | 5], np.uint64)).tolist() == [
        1,
        0,
        2,
        9,
        15 << 60 | 5,
    ]


@HYPOTHESIS_SETTINGS
@given(RUNS, st.data())
def test_stream_round_trips_full_and_partial_ranges(runs, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    stream = encode_stream(values)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert np.array_equal(decode_stream(stream), values)
    assert np.array_equal(decode_stream(stream, start, stop), values[start:stop])


def test_splits_concatenated_streams_and_rejects_truncated_stream():
    values = np.random.default_rng(0).integers(
        0, 2**15, 1100 * BLOCK_VALUES + 1, np.uint32
    )
    words = np.concatenate([encode_stream(values[:3]), encode_stream(values)])
    assert np.array_equal(decode_stream(split_streams(words)[1]), values)
    assert words.nbytes < 2.02 * len(values)
    with pytest.raises(ValueError, match="incomplete"):
        split_streams(words[:-1])


def test_files_contain_all_token_ids_in_document_order(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(40)),
        generate_text(1, 30_000),
    ]
    doc_ids = [
        None,
        2**63 - 1,
        -(2**63),
        *(i * 37 % 101 for i in range(len(texts) - 3)),
    ]
    docs = documents(spark, [*texts, texts[9]], [*doc_ids, doc_ids[9]]).selectExpr(
        "*", "1 AS tie", "'x' AS ids"
    )
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        docs, output_dir, tokenizer_path(queries.TOKENIZER), 2, file_tokens=2_000
    )

    sorted_docs = collect_sorted_rows(docs, "doc_id", "text")
    expected_tokens = [reference_token_ids(tokenizer, text) for _, text in sorted_docs]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            sorted_docs,
            accumulate(map(len, expected_tokens), initial=0),
            expected_tokens,
        )
    ]
    files = sorted(Path(output_dir).glob("*.s8b"))
    assert [(file.name,) for file in files] == collect_sorted_rows(
        manifest, "file"
    ) and len(files) > 3
    streams_per_file = (
        split_streams(np.frombuffer(file.read_bytes().removeprefix(SIGNATURE), "<u8"))
        for file in files
    )
    assert np.array_equal(
        np.concatenate([decode_stream(streams[-1]) for streams in streams_per_file]),
        np.concatenate(expected_tokens),
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path(queries.TOKENIZER), 2)


def test_task_retry_writes_each_document_exactly_once(spark, tmp_path, monkeypatch):
    original_create_file = token_files.create_file

    def fail_on_first_attempt(directory, name):
        if name.endswith("02.s8b") and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made-up loss of an executor")
        return original_create_file(directory, name)

    monkeypatch.setattr(token_files, "create_file", fail_on_first_attempt)
    docs = documents(spark, [generate_text(seed) for seed in range(60)])
    output_dir = tmp_path / "tokens"
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_path(queries.TOKENIZER), 2, file_tokens=500
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert len(list(output_dir.glob("*.s8b"))) == manifest.count() > 12


def test_empty_input_produces_no_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert (
        write_token_files(
            documents(spark, []), output_dir, tokenizer_path(queries.TOKENIZER), 2
        ).count()
        == 0
    )
    assert read_token_files(spark, output_dir).count() == 0


def test_sample_corpus_round_trips_with_matching_checksums(
    spark, tokenizer, sample_dir
):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected_tokens = [reference_token_ids(tokenizer, text) for _, text in docs]
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(
            docs, accumulate(map(len, expected_tokens), initial=0), expected_tokens
        )
    ]
