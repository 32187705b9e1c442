"""Crash-safe overwrites of outputs at fixed paths that any tool can read.

A failure at any step of the commit protocol leaves either the old or the new output:

1. Stage the new output in `_drafts`, next to the output path.
2. Record in the output's `_journal` that the staged output is complete.
3. Move the previous output to `_replaced`, from where it can be restored.
4. Rename the staged output to the output path.

The path is missing only between steps 3 and 4. A reader or later run that finds it missing completes step 4 from
the journal. The journal also distinguishes an output that was never published from one that has been lost.
Outputs are never deleted, and a directory containing anything other than an output of this library is rejected.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cityhum.sources import filesystem
from cityhum.sources.versions import Version, commit, find_latest_version

_MARKER = "_PUBLISHED"


def _sibling_path(path: str, folder: str, suffix: str = "") -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/{folder}/{name}{suffix}"


def _finish_commit(
    spark: SparkSession, path: str, journal_entry: Version
) -> str | None:
    """Finish a journaled commit and return the output's location, which is the staging path if it cannot be moved."""
    staging_path = _sibling_path(path, "_drafts", journal_entry.manifest["suffix"])
    # The writer or another reader may rename it first, and a reader may lack write permission.
    with suppress(OSError, Py4JJavaError):
        filesystem.rename(spark, staging_path, path)
    return next(
        (
            candidate
            for candidate in (staging_path, path)
            if filesystem.exists(spark, candidate)
        ),
        None,
    )


def resolve_output_path(spark: SparkSession, path: str) -> str | None:
    """Return the location to read the output at `path` from, recovering an interrupted overwrite if needed.

    Returns None if the path is missing and was never published. Raises FileNotFoundError if the output was lost.
    """
    last_seen = Version(0, {})
    while not filesystem.exists(spark, path):
        path = filesystem.qualify_path(spark, path)
        journal_entry = find_latest_version(
            spark, _sibling_path(path, "_journal"), last_seen
        )
        if not journal_entry.number:
            return None
        if journal_entry == last_seen:
            raise FileNotFoundError(f"{path} was published, but is no longer there")
        if resolved_path := _finish_commit(spark, path, last_seen := journal_entry):
            return resolved_path
    return path


def require_output_path(spark: SparkSession, path: str) -> str:
    """Like `resolve_output_path`, but also raise FileNotFoundError if the output never existed."""
    if resolved_path := resolve_output_path(spark, path):
        return resolved_path
    raise FileNotFoundError(path)


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    journal_path = _sibling_path(path, "_journal")
    suffix = f"-{uuid.uuid4().hex}"
    staging_path = _sibling_path(path, "_drafts", suffix)
    latest_entry = find_latest_version(spark, journal_path)
    if latest_entry.number and not filesystem.exists(spark, path):
        _finish_commit(spark, path, latest_entry)
    yield staging_path
    commit(spark, journal_path, latest_entry, {"suffix": suffix})
    # Check the staging path last: if a reader has already finished the commit, `path` holds the new output.
    if filesystem.exists(spark, path) and filesystem.exists(spark, staging_path):
        backup_path = _sibling_path(path, "_replaced", suffix)
        filesystem.make_folder(spark, backup_path.rpartition("/")[0])
        filesystem.rename(spark, path, backup_path)
    try:
        filesystem.rename(spark, staging_path, path)
    except (OSError, Py4JJavaError):
        if filesystem.exists(spark, staging_path) or not filesystem.exists(spark, path):
            raise


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new, fully qualified staging directory that is renamed to `path` if the block succeeds.

    Raises FileExistsError if `path` exists and is neither an empty directory nor a previous output, or if a
    concurrent run publishes there first.
    """
    path = filesystem.qualify_path(spark, path)
    if not (
        filesystem.is_missing_or_empty(spark, path)
        or filesystem.exists(spark, f"{path}/{_MARKER}")
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    with _staged_overwrite(spark, path) as staging_dir:
        yield staging_dir
        filesystem.create_text(spark, staging_dir, _MARKER, "")


@contextmanager
def publishing_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Like `publishing`, but for a single file. An existing file at `path` is backed up; a directory is rejected."""
    path = filesystem.qualify_path(spark, path)
    if filesystem.exists(spark, path) and not filesystem.is_file(spark, path):
        raise FileExistsError(f"{path} is a folder")
    with _staged_overwrite(spark, path) as staging_path:
        yield staging_path


def publish_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)
