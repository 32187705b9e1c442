"""A Parquet table with exactly-once batch ingestion, at a cost that scales with batch size rather than table size."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cityhum.sources import filesystem
from cityhum.sources.versions import Version, commit, find_latest_version

_PARTITION_COLUMN = "part"
# When a partition has more deltas than this, its newest deltas are compacted into one.
MAX_DELTAS = 12


class BatchId(NamedTuple):
    """Identifies a batch of changes. Batch numbers from a source may arrive out of order."""

    source: str
    number: int = 0


def day_partition_expr(time_col: str) -> str:
    """Return a SQL expression that partitions by the calendar day of a non-null timestamp column."""
    return f"to_date({time_col})"


def hash_partition_expr(spark: SparkSession, key: str) -> str:
    """Return a hash partitioning expression with one bucket per cluster core, for tables without a timestamp."""
    return f"pmod(xxhash64({key}), {spark.sparkContext.defaultParallelism})"


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add a new number to inclusive ranges, merging any it connects. A sequence without gaps needs one range."""
    start = next((low for low, high in ranges if high == number - 1), number)
    end = next((high for low, high in ranges if low == number + 1), number)
    return sorted(
        [*(bounds for bounds in ranges if not start <= bounds[0] <= end), [start, end]]
    )


def _count_deltas_to_compact(deltas: list[dict]) -> int:
    """Count the deltas to compact: the newest two, plus each older one while it is at most twice their total size."""
    count = 2
    while count < len(deltas) and deltas[-count - 1]["bytes"] <= 2 * sum(
        delta["bytes"] for delta in deltas[-count:]
    ):
        count += 1
    return count


class PartitionedTable:
    """A merge-on-read table whose manifest tracks each partition's deltas and the batches applied so far.

    Each batch is stored as a delta, and readers merge the deltas with `combine`, which must be associative and
    commutative. The data and batch ID are committed atomically. Only one writer at a time is supported.
    `partitioning` is a SQL expression; an existing table keeps the one it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._combine = combine or (lambda df: df)
        self._version = find_latest_version(spark, path)
        self._partitioning = self._version.manifest.get("partitioning", partitioning)

    @property
    def partition(self) -> Column:
        """The partition value of each row, as a string column."""
        return expr(self._partitioning).cast("string")

    def version(self) -> Version:
        """Return the latest committed version."""
        self._version = find_latest_version(self.spark, self.path, self._version)
        return self._version

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self.version().manifest.get("partitions", {}))

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied to the table."""
        ranges = self.version().manifest.get("applied", {}).get(batch_id.source, [])
        return any(start <= batch_id.number <= end for start, end in ranges)

    def read(
        self,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot of the whole table or of the given partitions.

        If `matching`, a DataFrame of key columns, is given, only rows with those keys are merged and returned.
        """
        manifest = self.version().manifest
        if not manifest:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        selected = {
            name: deltas
            for name, deltas in manifest["partitions"].items()
            if partitions is None or name in partitions
        }
        df = self._scan(selected)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi").select(
                df.columns
            )
        return (
            self._combine(df)
            if any(len(deltas) > 1 for deltas in selected.values())
            else df
        )

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`."""
        base = self.version()
        retained = {
            name: deltas
            for name, deltas in base.manifest.get("partitions", {}).items()
            if name not in partitions
        }
        self._commit(
            base,
            df,
            retained | {name: [delta] for name, delta in self._write(base, df).items()},
        )

    def merge(self, changes: DataFrame, batch_id: BatchId) -> bool:
        """Combine `changes` and append them as a delta. An already applied batch is a no-op and returns False."""
        if self.has_applied(batch_id):
            return False
        self._compact()
        base = self.version()
        changes = self._combine(changes)
        partitions = dict(base.manifest.get("partitions", {}))
        for name, delta in self._write(base, changes).items():
            partitions[name] = [*partitions.get(name, []), delta]
        self._commit(base, changes, partitions, batch_id)
        return True

    def _compact(self) -> None:
        """Compact partitions that exceed `MAX_DELTAS`. Size tiering (1.5x growth) limits write amplification."""
        base = self.version()
        partitions = dict(base.manifest.get("partitions", {}))
        to_compact = {
            name: deltas[-_count_deltas_to_compact(deltas) :]
            for name, deltas in partitions.items()
            if len(deltas) > MAX_DELTAS
        }
        if to_compact:
            compacted_df = self._combine(self._scan(to_compact))
            new_deltas = self._write(base, compacted_df)
            for name, deltas in to_compact.items():
                partitions[name] = partitions[name][: -len(deltas)] + (
                    [new_deltas[name]] if name in new_deltas else []
                )
            self._commit(base, compacted_df, partitions)

    def _scan(self, partitions: dict[str, list[dict]]) -> DataFrame:
        paths = [
            f"{self.path}/{delta['folder']}/{_PARTITION_COLUMN}={name}"
            for name, deltas in partitions.items()
            for delta in deltas
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._version.manifest["schema"])
        ).parquet(*paths)

    def _write(self, base: Version, df: DataFrame) -> dict[str, dict]:
        """Write one delta per partition. Rebalancing avoids small files while splitting oversized partitions."""
        folder = base.next_folder()
        data_path = f"{self.path}/{folder}"
        df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(data_path)
        return {
            name.partition("=")[2]: {
                "folder": folder,
                "bytes": filesystem.total_size(self.spark, f"{data_path}/{name}"),
            }
            for name in filesystem.list_names(self.spark, data_path)
        }

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        partitions: dict,
        batch_id: BatchId | None = None,
    ) -> None:
        applied = dict(base.manifest.get("applied", {}))
        if batch_id:
            applied[batch_id.source] = _add_to_ranges(
                applied.get(batch_id.source, []), batch_id.number
            )
        manifest = {
            "partitioning": self._partitioning,
            "schema": df.schema.jsonValue(),
            "partitions": {
                name: deltas for name, deltas in partitions.items() if deltas
            },
            "applied": applied,
        }
        commit(self.spark, self.path, base, manifest)
