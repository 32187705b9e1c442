"""Tokenize documents with a pretrained tokenizer from the `tokenizers` library."""

import json
import os
import re
import unicodedata
from collections.abc import Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from cityhum.llm.arrays import lengths_to_offsets, runs, spans, to_binary
from cityhum.llm.texts import (
    WorkerCachedBroadcast,
    map_texts,
    split_words,
    iter_text_batches,
)

# Token ids are serialized as a single binary value of little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Memory limit for each worker's cache of token ids by word.
MEMORY_BYTES = 56 * 2**20
# The word cache is scanned once per batch, so large batches amortize the cost.
BATCH_BYTES = 10 * 2**20

# A tokenizer call uses about 100 times as much memory as its input text.
_CALL_BYTES = 2**16
_GATHER_BATCH_WORDS = 2**15
# Tokenizer steps that process each word independently, and steps that split on whitespace and discard it.
_WORDWISE_NORMALIZERS = {"Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents"}
_COLLAPSING_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORDWISE_SPLITTERS = {"ByteLevel", "Digits", "Punctuation", "Split"}
_WHITE_SPACE_SPLITTERS = {"BertPreTokenizer", "Whitespace", "WhitespaceSplit"}
# Matches regexes built only from letters and character classes that exclude whitespace, with no lookaround.
_PATTERN_WITHIN_WORDS = re.compile(
    r"(?:[\w'|]|\\p\{[LMN]\}|\[(?:\^\\s)?(?:\\p\{[LMN]\})+\]|\+|\{1,\d+\})+"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def drops_white_space(config: dict) -> bool:
    """Return whether the config guarantees that no token, including added tokens, spans or depends on whitespace."""
    first, *rest = _get_component_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    keeps_matches = (
        first["type"] == "Split" and first["invert"] and first["behavior"] == "Removed"
    )
    keeps_words = (
        keeps_matches
        and _PATTERN_WITHIN_WORDS.fullmatch(first["pattern"].get("Regex", ""))
        is not None
    )
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    added_text = unicodedata.normalize(
        "NFKD", "".join(token["content"] for token in config["added_tokens"])
    )
    return (
        (first["type"] in _WHITE_SPACE_SPLITTERS or keeps_words)
        and all(step["type"] in _WORDWISE_SPLITTERS for step in rest)
        and all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSING_NORMALIZER
            for step in normalizers
        )
        and not re.search(r"\s", added_text)
        and not config["model"].get("dropout")
    )


class Encoder:
    """Encodes batches of texts, appending `end_id` to each text and adding no other special tokens.

    Most words in a corpus are repeats. If the tokenizer discards whitespace, a text's token ids are the
    concatenation of its words' ids, so ids are cached by word and only cache misses are tokenized.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, memory_bytes: int = MEMORY_BYTES
    ):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memory_bytes = memory_bytes
        self._id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._words, self._ids = pa.array([], pa.string()), np.zeros(0, self._id_type)
        self._offsets = np.zeros(1, np.int32)
        self.drops_white_space = drops_white_space(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_by_word(texts) if self.drops_white_space else self._ask(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id).astype(
            np.uint32
        ), offsets + np.arange(len(offsets))

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [self._ids[:0]], []
        for batch in iter_text_batches(texts, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        matches = pc.index_in(self._words, value_set=words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        new_words = words.distinct.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_offsets = self._ask(new_words)
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate(
            [self._offsets, len(self._ids) + new_offsets[1:]], dtype=np.int32
        )
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes + offsets.nbytes
            <= self._memory_bytes
        ):
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                offsets,
            )

        starts = offsets[cache_indices]
        lengths = offsets[cache_indices + 1] - offsets[cache_indices]
        id_chunks, text_lengths = [], []
        for batch_start, batch_end in runs(np.diff(words.offsets), _GATHER_BATCH_WORDS):
            batch_offsets = words.offsets[batch_start : batch_end + 1]
            indices = words.indices[batch_offsets[0] : batch_offsets[-1]]
            token_counts = lengths.take(indices)
            id_chunks.append(ids.take(spans(starts.take(indices), token_counts)))
            text_lengths.append(
                np.diff(
                    lengths_to_offsets(token_counts)[batch_offsets - batch_offsets[0]]
                )
            )
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.concatenate(text_lengths)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> WorkerCachedBroadcast:
    """Broadcast an `Encoder` that is cached per worker. Executors do not need a copy of the tokenizer file."""
    return WorkerCachedBroadcast(
        spark,
        partial(Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id),
    )


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with `doc_id`, the `keep` columns, `ids` and `n_tokens`.

    Both `ids` and `n_tokens` include `end_id`, which is the only token of an empty text.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)
    ids = map_texts(
        lambda texts: to_binary(*encoder.get().encode(texts)),
        "binary",
        "text",
        BATCH_BYTES,
    )
    return docs.select("doc_id", *keep, ids.alias("ids")).withColumn(
        "n_tokens", expr(f"length(ids) div {ID_BYTES}")
    )
