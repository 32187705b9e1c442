"""Versioned manifests for incrementally maintained tables. A change is committed when its manifest is created."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cityhum.sources import filesystem

_MANIFEST_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 has an empty manifest and represents the state before the first write."""

    number: int
    manifest: dict

    def next_folder(self) -> str:
        """Return a unique directory name for the next version's data."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"


def _manifest_file_name(number: int) -> str:
    return f"{number:012d}.json"


def read_version(spark: SparkSession, path: str, number: int) -> Version:
    """Load the given version from its manifest file."""
    return Version(
        number,
        json.loads(
            filesystem.read_text(
                spark, f"{path}/{_MANIFEST_DIR}/{_manifest_file_name(number)}"
            )
        ),
    )


def find_latest_version(
    spark: SparkSession, path: str, last_seen: Version = Version(0, {})
) -> Version:
    """Return the latest committed version.

    Version numbers are contiguous, so an exponential search from `last_seen` avoids listing the directory.
    """

    def is_missing(number: int) -> bool:
        return not filesystem.exists(
            spark, f"{path}/{_MANIFEST_DIR}/{_manifest_file_name(number)}"
        )

    step = 1
    while not is_missing(last_seen.number + step):
        step *= 2
    if step == 1:
        return last_seen
    number = (
        bisect_left(
            range(last_seen.number + step),
            True,
            lo=last_seen.number + step // 2 + 1,
            key=is_missing,
        )
        - 1
    )
    return read_version(spark, path, number)


def commit(spark: SparkSession, path: str, base: Version, manifest: dict) -> None:
    """Commit `manifest` as the version after `base`. Raises FileExistsError if another writer committed first."""
    filesystem.create_text(
        spark,
        f"{path}/{_MANIFEST_DIR}",
        _manifest_file_name(base.number + 1),
        json.dumps(manifest),
    )
