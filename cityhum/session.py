"""Session configuration, the shared scratch directory and reliable checkpoints that survive executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Settings required for correct results or skew handling. They can be changed at runtime.
REQUIRED_SETTINGS = {
    # Days and hours are in UTC, and timestamps without a time zone are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Read nanosecond timestamps, which pandas writes, as longs instead of failing.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings that keep all cores busy on small inputs and have no effect on large ones.
# Values already set on the session take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Target rows per task. Grouping or sorting this many measurements needs a few hundred MB.
TASK_ROWS = 1_000_000
# Approximate minimum size of a raw or aggregated measurement row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def _lower_size(spark: SparkSession, setting: str, n_bytes: int) -> None:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(setting).strip().lower()
    ).groups()
    if n_bytes < int(number) * 1024 ** " kmgtp".index(unit):
        spark.conf.set(setting, n_bytes)


def tune_partition_sizes(spark: SparkSession, n_rows: int, n_bytes: int) -> None:
    """Tune the session's scan and shuffle partitions to about `TASK_ROWS` rows each for a table of this size.

    Spark sizes partitions by compressed bytes, and measurements are so small that one task would otherwise
    aggregate tens of millions of rows. Settings that already produce smaller partitions are left unchanged.
    """
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    if n_tasks > 1:
        _lower_size(
            spark,
            "spark.sql.files.maxPartitionBytes",
            math.ceil(n_bytes * TASK_ROWS / n_rows),
        )
        _lower_size(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            TASK_ROWS * _SHUFFLED_ROW_BYTES,
        )
        if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set("spark.sql.shuffle.partitions", n_tasks)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("cityhum").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cityhum-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_dir(spark)}/cityhum/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and evaluate the aggregate `metric` in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("figure")))
    return checkpointed_df, observation.get["figure"]


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same job."""
    return checkpoint_with_metric(df, count("*"))


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `checkpoint`, but backed by Parquet, which allows column pruning and gives accurate size statistics.

    A checkpoint inherits its plan's size estimate, which multiplies with every self-join in a loop.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_dir(spark)
    return run_in_parallel(spark, *(df.checkpoint for df in dfs))
