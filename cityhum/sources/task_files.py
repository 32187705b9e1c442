"""Executor-side file I/O for formats that Spark has no writer for."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

GZIP_SUFFIX = ".gz"


def _get_fs_and_path(qualified_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe="/:@")
    )


@contextmanager
def create_file(qualified_folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so task retries leave one complete copy.

    Unused Arrow memory is then released, since the worker would otherwise hold it for its whole lifetime.
    """
    fs, folder = _get_fs_and_path(qualified_folder)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")
    pa.default_memory_pool().release_unused()


def open_file(qualified_path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _get_fs_and_path(qualified_path)
    return fs.open_input_file(path)


def write_partitions(
    df: DataFrame, write_fn: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Call `write_fn` on each partition's record batches. It must be idempotent, since tasks may be retried."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_fn(batches)
        yield from ()

    df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
