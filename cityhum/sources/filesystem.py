"""Helpers for directory listings and small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PATH = "org.apache.hadoop.fs.Path"
_PARTS_PER_REQUEST = 1_000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists or, as a glob pattern, matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is missing or an empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding those Spark treats as hidden, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df`, including empty ones, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file paths of `df` in the same format as `qualify_path`."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles()]


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises FileExistsError if `target` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system supports native file concatenation."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: list[str], target: str) -> None:
    """Concatenate part files from one directory into `target` using the file system's native concat."""
    merged = ()
    for batch in batched(parts, _PARTS_PER_REQUEST):
        sources = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, _PATH), len(merged + batch)
        )
        for index, part in enumerate(merged + batch):
            sources[index] = _get_fs_and_path(spark, part)[1]
        # Some file systems append to the concat target and others overwrite it, so it must be empty.
        merged = (f"{batch[0]}.joined",)
        fs, hadoop_path = _get_fs_and_path(spark, *merged)
        fs.create(hadoop_path, False).close()
        fs.concat(hadoop_path, sources)
    rename(spark, *merged, target)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory for intermediate files and delete it on exit."""
    temp_dir = f"{parent}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises FileExistsError if it already exists."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")
