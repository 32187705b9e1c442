"""Read and write a corpus as binary files of Simple-8b encoded token ids.

Each file has a signature followed by four streams (see `simple8b`): document id validity flags, delta-encoded
document ids, document lengths, and the concatenated token ids. Files are ordered by name. The `_manifest`
Parquet table is written last and lists each file with the global offset of its first token.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from cityhum.llm.arrays import lengths_to_offsets, runs, to_binary
from cityhum.llm.simple8b import decode_stream, encode_stream, split_streams
from cityhum.llm.texts import WorkerCachedBroadcast, release_memory, sanitize_text
from cityhum.llm.tokenization import BATCH_BYTES, broadcast_encoder
from cityhum.session import materialize
from cityhum.sources import filesystem
from cityhum.sources.task_files import create_file, open_file

SIGNATURE = b"S8BTOKS1"
# Roll over to a new file after this many token ids, which take about two bytes each.
FILE_TOKENS = 2**22

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"
_DECODE_BATCH_TOKENS = 2**19


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encoder: WorkerCachedBroadcast, file_tokens: int
) -> Iterator[list[tuple]]:
    """Tokenize documents and yield one list of (document ids, lengths, token ids) chunks per output file."""
    chunks, n_tokens = [], 0
    for batch in batches:
        for start, stop in runs(
            pc.binary_length(batch["text"]).to_numpy(),
            min(BATCH_BYTES, 2 * file_tokens),
        ):
            token_ids, offsets = encoder.get().encode(batch["text"][start:stop])
            chunks.append((batch["doc_id"][start:stop], np.diff(offsets), token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WorkerCachedBroadcast,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for file_index, chunks in enumerate(
        _iter_file_contents(batches, encoder, file_tokens)
    ):
        doc_ids, lengths, token_ids = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        token_ids = np.concatenate(token_ids)
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        id_deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
        file_name = f"part-{partition_id:08d}-{file_index:06d}.s8b"
        with create_file(folder, file_name) as file:
            file.write(SIGNATURE)
            for values in (
                has_id.astype(np.uint64),
                id_deltas.astype(np.uint64),
                lengths.astype(np.uint64),
                token_ids,
            ):
                file.write(encode_stream(values))
        entry = {
            "file": file_name,
            "n_documents": len(lengths),
            "n_tokens": len(token_ids),
            "start": token_offset,
            "task": partition_id,
        }
        yield pa.RecordBatch.from_pylist([entry])
        token_offset += len(token_ids)
        release_memory()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each `text` without truncation, append `end_id`, and write the token ids in ascending `doc_id` order.

    Returns the manifest. Null or empty texts produce only `end_id`, and a document is never split across files.
    Null document ids sort first, and rows with duplicate ids are all written, ordered by text hash. Other
    columns are ignored, and empty input produces an empty manifest. Raises FileExistsError if `folder` exists.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    folder = filesystem.qualify_path(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    # Add the text hash and input partition id to the range key so a skewed doc_id can be split across partitions.
    sorted_docs = (
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            sanitize_text("text").alias("text"),
        )
        .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
    )
    write_partition = partial(
        _write_files, folder=folder, encoder=encoder, file_tokens=file_tokens
    )
    files = materialize(
        sorted_docs.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, task bigint")
    )

    tokens_per_task = dict(files.groupBy("task").sum("n_tokens").collect())
    task_offsets = accumulate(
        (
            tokens_per_task.get(task, 0)
            for task in range(max(tokens_per_task, default=0))
        ),
        initial=0,
    )
    task_start = expr(
        f"array({', '.join(f'{offset}L' for offset in task_offsets)})[int(task)]"
    )
    files.withColumn("start", col("start") + task_start).drop("task").write.parquet(
        f"{folder}/_manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, document count, token count and global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/*.parquet")


def _read_file(path: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        if file.read(len(SIGNATURE)) != SIGNATURE:
            raise ValueError(f"{path} is not a token file")
        *index_streams, token_stream = split_streams(
            np.frombuffer(file.read(), np.uint64)
        )
    has_id, id_deltas, lengths = (
        decode_stream(stream).astype(np.int64) for stream in index_streams
    )
    doc_ids = pa.array(np.cumsum(id_deltas), mask=has_id == 0)
    offsets = lengths_to_offsets(lengths)
    for start, stop in runs(lengths, _DECODE_BATCH_TOKENS):
        token_ids = decode_stream(token_stream, offsets[start], offsets[stop]).astype(
            np.uint32
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": token_offset + offsets[start:stop],
                "n_tokens": lengths[start:stop],
                "ids": to_binary(token_ids, lengths_to_offsets(lengths[start:stop])),
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start` (global token offset), `n_tokens` and binary `ids`."""
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(f"{folder}/{entry['file']}", entry["start"])

    files = read_manifest(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
