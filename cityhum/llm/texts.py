"""Utilities for running vectorized Python functions over full texts with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from cityhum.llm.arrays import lengths_to_offsets, runs
from cityhum.operators.rows import column

# Target size of a batch of texts; a larger text gets its own batch.
BATCH_BYTES = 2**20
# Operations that store several values per character process texts in chunks of this length.
CHUNK_CHARACTERS = 2**20


class WorkerCachedBroadcast:
    """A lazily built object that is broadcast once per executor and cached across tasks by each Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        """Return the cached object, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `indices` point into `distinct`, and `offsets` mark the text boundaries."""

    indices: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise a reused worker retains the peak allocations of both Arrow and malloc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Iterate over the texts in consecutive batches of bounded size."""
    return (
        texts[start:stop]
        for start, stop in runs(pc.binary_length(texts).to_numpy(), batch_bytes)
    )


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    col_name: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF. The arrays it receives contain no nulls."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        sanitize_text(col_name)
    )


def wrap(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, nesting all original columns in a `row` struct to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_result(wrapped: DataFrame, result: Column) -> DataFrame:
    """Restore the original columns and append the fields of the `result` struct, replacing same-named columns."""
    combined = wrapped.select("row", result.alias("result"))
    original_names, result_names = (field.dataType.names for field in combined.schema)
    passthrough_names = [
        name for name in original_names if name.lower() not in result_names
    ]
    return combined.select(
        *(col("row")[name].alias(name) for name in passthrough_names), "result.*"
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing same-named columns."""
    return unpack_result(wrap(df, result=result), col("result"))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return EncodedWords(
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
        encoded.dictionary,
    )


def map_characters(
    texts: list[str], encode_fn: Callable[[str], int], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's code and the per-text offsets, calling `encode_fn` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [
        encode_fn(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(text) for text in texts]
    )
