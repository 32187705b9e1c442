"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored as sorted arrays of hashes.

Spark smooths the counts of all n-grams without pruning. The arrays are sharded by hash and written to a shared
folder. Workers cache as many shards as fit in their memory budget and read the rest on demand.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, expr, first

from cityhum.llm.arrays import from_binary, is_run_start, spans
from cityhum.llm.pairing import map_groups
from cityhum.llm.texts import CHUNK_CHARACTERS, map_characters
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize
from cityhum.sources import filesystem
from cityhum.sources.task_files import create_file, open_file

SHARD_ENTRIES = 2**20
# Maximum size of each worker's shard cache.
MEMORY_BYTES = 128 * 2**20

# Bytes per character in the binary encoding of an n-gram.
_SYMBOL_BYTES = 4
# Shard file layout: the sorted keys, followed by their values and then their model indices.
_SHARD_ARRAYS = {"key": np.int64, "value": np.float32, "model": np.int32}
_BOUNDARY = ord(" ")
# Unigrams back off to a uniform distribution over this many characters, the same for every language.
_ALPHABET_SIZE = 2**16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams: `indices` refer to rows of `distinct`, and `offsets` delimit the texts."""

    indices: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray


class StoredModels(NamedTuple):
    """Metadata for the shards that hold the models' discounted n-gram probabilities and context backoff weights."""

    folder: str
    n_models: int
    shard_sizes: list[int]


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BOUNDARY
    )


def _hash_factors(order: int) -> np.ndarray:
    return np.array(
        [pow(_HASH_MULTIPLIER, position + 1, 2**64) for position in range(order)],
        np.uint64,
    )


def _keys(symbols: np.ndarray, is_context: bool) -> np.ndarray:
    """Hash each row together with its length and whether it is a context or an n-gram."""
    hashes = (symbols * _hash_factors(symbols.shape[1])).sum(axis=1, dtype=np.uint64)
    return (hashes + np.uint64(2 * symbols.shape[1] + is_context)).view(np.int64)


def extract_ngrams(
    texts: list[str], order: int, prefixes: list[str] | None = None
) -> NGrams:
    """Extract a lowercase n-gram for each letter and each end of word. Unicode marks count as letters.

    If `prefixes` is given, the texts are chunks, and each prefix holds the previous chunk's last `order` - 1 symbols.
    """
    padding = order - 1
    padded = (
        [f"{' ' * padding}{text} " for text in texts]
        if prefixes is None
        else list(map(str.__add__, prefixes, texts))
    )
    symbols, offsets = map_characters(padded, _encode_character, np.uint32)
    is_letter = symbols != _BOUNDARY
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[spans(offsets[:-1], np.full(len(texts), padding))] = True
    keep_indices = np.flatnonzero(keep_mask)
    symbols = symbols.take(keep_indices)
    offsets = np.searchsorted(keep_indices, offsets)

    window_hashes = np.zeros(len(symbols) - padding, np.uint64)
    for position, factor in enumerate(_hash_factors(order)):
        window_hashes += symbols[position : position + len(window_hashes)] * factor
    starts = spans(offsets[:-1], np.diff(offsets) - padding)
    encoded = pa.array(window_hashes.take(starts)).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[indices] = starts
    return NGrams(
        indices,
        offsets - padding * np.arange(len(offsets)),
        symbols[distinct_starts[:, None] + np.arange(order)],
    )


def iter_ngram_chunks(
    texts: list[str], order: int, chunk_size: int = CHUNK_CHARACTERS
) -> Iterator[NGrams]:
    """Yield the n-grams of the texts, processing `chunk_size` characters of each text at a time."""
    texts, prefixes = [f"{text} " for text in texts], [" " * (order - 1)] * len(texts)
    for start in range(0, max(map(len, texts)), chunk_size):
        grams = extract_ngrams(
            [text[start : start + chunk_size] for text in texts], order, prefixes
        )
        yield grams
        for row, text in enumerate(texts):
            if (
                len(text) > start + chunk_size
                and grams.offsets[row] < grams.offsets[row + 1]
            ):
                prefixes[row] = "".join(
                    map(
                        chr,
                        grams.distinct[grams.indices[grams.offsets[row + 1] - 1], 1:],
                    )
                )


def smooth_counts(counts: DataFrame) -> DataFrame:
    """Apply Kneser-Ney smoothing to each `model`'s highest-order n-gram counts.

    In the result, `value` is the discounted probability of `gram`, or its backoff weight if `is_context`.
    Lower-order n-grams use continuation counts: the number of distinct preceding characters. Group sizes are
    bounded by the alphabet size.
    """
    starts_sql = f"sequence(1, length(gram) - {_SYMBOL_BYTES}, {_SYMBOL_BYTES})"
    suffixes = counts.selectExpr(
        "model", f"explode(transform({starts_sql}, at -> substring(gram, at))) AS gram"
    ).distinct()
    continuation_counts = suffixes.groupBy(
        "model", expr(f"substring(gram, {_SYMBOL_BYTES + 1})")
    ).count()
    grams = materialize(
        counts.select("model", "gram", "count")
        .union(continuation_counts)
        .withColumn("size", F.length("gram"))
    )

    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = grams.groupBy("model", "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_window = Window.partitionBy("model", "context")
    context_total = F.sum("count").over(context_window)
    return (
        join_dimension(grams, discounts, ["model", "size"])
        .withColumn("context", expr(f"substring(gram, 1, size - {_SYMBOL_BYTES})"))
        .select(
            "*",
            ((col("count") - col("discount")) / context_total).alias("probability"),
            (F.sum("discount").over(context_window) / context_total).alias("backoff"),
            (col("gram") == first("gram").over(context_window)).alias("leads"),
        )
        .selectExpr(
            "model",
            "leads",
            "stack(2, gram, false, probability, context, true, backoff)",
        )
        .toDF("model", "leads", "gram", "is_context", "value")
        .filter("leads OR NOT is_context")
        .drop("leads")
    )


def _hash_ngrams(grams: pa.Array, is_context: pa.Array) -> pa.Array:
    symbols, offsets = from_binary(grams, np.uint32)
    type_codes = 2 * np.diff(offsets) + is_context.to_numpy(zero_copy_only=False)
    keys = np.empty(len(grams), np.int64)
    for type_code in np.unique(type_codes).tolist():
        rows = np.flatnonzero(type_codes == type_code)
        keys[rows] = _keys(
            symbols[offsets[rows, None] + np.arange(type_code // 2)], type_code % 2
        )
    return pa.array(keys)


def _write_shard(entries: pa.Table, folder: str) -> pa.Table:
    entries = entries.sort_by("key")
    with create_file(folder, str(entries["shard"][0])) as file:
        for name, dtype in _SHARD_ARRAYS.items():
            file.write(entries[name].to_numpy().astype(dtype))
    return pa.table({"shard": entries["shard"][:1], "size": [len(entries)]})


def estimate_models(
    counts: DataFrame, n_models: int, folder: str, shard_entries: int = SHARD_ENTRIES
) -> StoredModels:
    """Smooth n-gram counts of order 2 or higher and write the models to a new folder accessible to all executors."""
    folder = filesystem.qualify_path(counts.sparkSession, folder)
    n_shards = 2 * counts.count() // shard_entries + 1
    hashed = smooth_counts(counts).withColumn(
        "key", arrow_udf(_hash_ngrams, "bigint")("gram", "is_context")
    )
    entries = hashed.select(
        *_SHARD_ARRAYS, expr(f"pmod(shiftright(key, 32), {n_shards}) AS shard")
    )
    shard_stats = map_groups(
        entries,
        ["shard"],
        partial(_write_shard, folder=folder),
        "shard long, size long",
    )
    shard_sizes = dict(shard_stats.collect())
    return StoredModels(
        folder, n_models, [shard_sizes.get(shard_id, 0) for shard_id in range(n_shards)]
    )


class CharacterModels:
    """Worker-side scorer that loads and caches the shards of stored models on demand."""

    def __init__(self, stored: StoredModels, memory_bytes: int = MEMORY_BYTES):
        self._stored = stored
        self._kept = {}
        self._room = memory_bytes

    def _shard(self, shard_id: int) -> list[np.ndarray]:
        if shard_id in self._kept:
            return self._kept[shard_id]
        n_entries = self._stored.shard_sizes[shard_id]
        with open_file(f"{self._stored.folder}/{shard_id}") as file:
            arrays = [
                np.frombuffer(file.read(n_entries * dtype().itemsize), dtype)
                for dtype in _SHARD_ARRAYS.values()
            ]
        if (n_bytes := sum(array.nbytes for array in arrays)) <= self._room:
            self._kept[shard_id], self._room = arrays, self._room - n_bytes
        return arrays

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up sorted keys and return a (model, key) matrix of values, with 0 for missing entries."""
        result = np.zeros((self._stored.n_models, len(keys)), np.float32)
        shard_ids = (keys >> 32) % len(self._stored.shard_sizes)
        sort_indices = np.argsort(shard_ids, kind="stable")
        for key_indices in np.split(
            sort_indices, np.flatnonzero(is_run_start(shard_ids[sort_indices]))
        )[1:]:
            if self._stored.shard_sizes[shard_ids[key_indices[0]]]:
                shard_keys, values, model_ids = self._shard(shard_ids[key_indices[0]])
                start, stop = (
                    np.searchsorted(shard_keys, keys[key_indices], side)
                    for side in ("left", "right")
                )
                entry_indices = spans(start, stop - start)
                result[
                    model_ids[entry_indices], np.repeat(key_indices, stop - start)
                ] = values[entry_indices]
        return result

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return a (model, n-gram) matrix of the probability of each n-gram's last character given its context."""
        suffixes = [grams[:, -length:] for length in range(1, grams.shape[1] + 1)]
        lookup_keys = np.array(
            [(_keys(suffix[:, :-1], True), _keys(suffix, False)) for suffix in suffixes]
        )
        unique_keys, inverse = np.unique(lookup_keys, return_inverse=True)
        probs = np.full((self._stored.n_models, len(grams)), 1 / _ALPHABET_SIZE)
        for model_probs, values in zip(probs, self._look_up(unique_keys)):
            backoffs = np.where(values > 0, values, 1)
            for context_indices, gram_indices in inverse.reshape(lookup_keys.shape):
                model_probs *= backoffs.take(context_indices)
                model_probs += values.take(gram_indices)
        return probs

    def cross_entropies(
        self, texts: list[str], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, model) matrix of cross-entropies and each text's n-gram count.

        Cross-entropy is measured in nats per n-gram, and is 0 for a text with no n-grams.
        """
        totals = np.zeros((len(texts), self._stored.n_models))
        n_grams = np.zeros(len(texts), np.int64)
        for grams in iter_ngram_chunks(texts, order):
            n_grams += np.diff(grams.offsets)
            non_empty = np.flatnonzero(np.diff(grams.offsets))
            for model_id, surprisals in enumerate(
                -np.log(self.probabilities(grams.distinct))
            ):
                totals[non_empty, model_id] += np.add.reduceat(
                    surprisals.take(grams.indices), grams.offsets[non_empty]
                )
        return totals / np.maximum(n_grams, 1)[:, None], n_grams
