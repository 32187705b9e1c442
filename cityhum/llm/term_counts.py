"""Compute term and document frequencies per language and source.

A term is a sequence of ASCII letters and non-ASCII characters, with ASCII letters lowercased. Each task splits its
documents into shards, builds a pointer to the start of every term in a shard's Arrow buffer, and sorts the pointers.
Equal terms are then adjacent and ordered by language, source and document, so all counts are run lengths. Only counts
are shuffled: even a heavily skewed term or source emits at most one row per shard and group.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityhum.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    owners,
    runs,
    spans,
    to_binary,
)
from cityhum.llm.pointer_sort import KEY_BYTES, sort_pointers
from cityhum.llm.texts import release_memory, sanitize_text

GROUP_KEY = ["lang", "source"]
SHARD_BYTES = 10 * 2**20

_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences bigint, documents bigint"
)
_SEPARATOR = re.compile(rb"[^A-Za-z\x80-\xff]")
# Translation table that lowercases ASCII letters and maps separator bytes to zero.
_CASE_FOLD_TABLE = _SEPARATOR.sub(b"\0", bytes(range(256))).lower()


def _count_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    shard = shard.sort_by([(name, "ascending") for name in GROUP_KEY])
    texts = pc.binary_join_element_wise(shard["text"].cast(pa.binary()), b"", b" ")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    content = texts.buffers()[2][: offsets[-1]].to_pybytes().translate(
        _CASE_FOLD_TABLE
    ) + bytes(KEY_BYTES)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(content, np.uint8) > 0, prepend=False)
    )
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()

    order, is_new_term = sort_pointers(content, starts, stops)
    doc_indices = owners(np.searchsorted(starts, offsets)).take(order)
    is_new_lang, is_new_source = (
        is_run_start(shard[name].dictionary_encode().indices.to_numpy())
        for name in GROUP_KEY
    )
    group_starts = np.flatnonzero(
        is_new_term
        | is_run_start(np.cumsum(is_new_lang | is_new_source).take(doc_indices))
    )

    distinct = order[is_new_term]
    lengths = stops[distinct] - starts[distinct]
    terms = to_binary(
        np.frombuffer(content, np.uint8).take(spans(starts[distinct], lengths)),
        lengths_to_offsets(lengths),
    )
    counts = {
        **{
            name: shard[name].take(doc_indices.take(group_starts)) for name in GROUP_KEY
        },
        "term": terms.cast(shard["lang"].type).take(
            np.cumsum(is_new_term.take(group_starts)) - 1
        ),
        "occurrences": np.diff(group_starts, append=len(order)),
        "documents": np.diff(
            lengths_to_offsets(is_new_term | is_run_start(doc_indices)).take(
                np.append(group_starts, len(order))
            )
        ),
    }
    return pa.record_batch(counts)


def _count_long_text(row: pa.RecordBatch, shard_bytes: int) -> list[pa.RecordBatch]:
    """Count terms in a text larger than a shard by chunking at term boundaries. It still counts as one document."""
    text = row["text"][0].as_buffer().to_pybytes()
    start = 0
    chunk_counts = []
    while start < len(text):
        separator = _SEPARATOR.search(text, start + shard_bytes)
        stop = separator.end() if separator else len(text)
        chunk_counts.append(
            _count_shard(
                row.select(GROUP_KEY).append_column(
                    "text", pa.array([text[start:stop]])
                )
            )
        )
        start = stop
    aggregations = [("occurrences", "sum"), ("documents", "max")]
    merged = (
        pa.Table.from_batches(chunk_counts)
        .group_by([*GROUP_KEY, "term"], use_threads=False)
        .aggregate(aggregations)
    )
    return merged.rename_columns(chunk_counts[0].schema.names).to_batches()


def _count_partition(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_index in np.flatnonzero(sizes > shard_bytes):
            yield from _count_long_text(batch.slice(row_index, 1), shard_bytes)
        short_text_indices = np.flatnonzero(sizes <= shard_bytes)
        for start, stop in runs(sizes[short_text_indices], shard_bytes):
            yield _count_shard(batch.take(short_text_indices[start:stop]))
    release_memory()


def count_terms(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Count `occurrences` and `documents` per `lang`, `source` and `term`. Nulls are treated as empty strings.

    The result is partitioned by `lang` and `term`, so a term's sources can be compared without another shuffle.
    """
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    shard_counts = texts.mapInArrow(
        partial(_count_partition, shard_bytes=shard_bytes), _COUNTS_SCHEMA
    )
    totals = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    return (
        shard_counts.repartition("lang", "term")
        .groupBy(*GROUP_KEY, "term")
        .agg(*totals)
    )
