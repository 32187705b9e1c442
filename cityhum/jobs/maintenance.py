"""Incremental updates for stored layers.

Every change to a `PartitionedTable` is a single commit, so an interrupted run leaves the last
complete version readable. Replayed batches are detected and skipped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from cityhum.functions.geometry import vertex_count
from cityhum.functions.numbers import weighted_mean
from cityhum.operators.noise import LEVELS, READING_KEY, with_string_key
from cityhum.operators.shapes import get_latest_records, to_wgs84
from cityhum.operators.traffic import TOTAL_KEY, dated, sum_flows, traffic_totals
from cityhum.session import checkpoint, run_in_parallel, new_scratch_path
from cityhum.sources import filesystem
from cityhum.sources.outputs import publish_parquet
from cityhum.sources.partitioned import (
    BatchId,
    PartitionedTable,
    day_partition_expr,
    hash_partition_expr,
)

INITIAL_LOAD = BatchId("initial load")


def _sum_partial_totals(parts: DataFrame) -> DataFrame:
    return sum_flows(
        parts,
        TOTAL_KEY,
        *(F.sum(name).alias(name) for name in ("n_rows", "upload_rows")),
    )


def _get_latest_records(
    versions: DataFrame, keys: list[str], revision: str
) -> DataFrame:
    """Return the row with the highest `revision` per key. A null revision marks the initial load and ranks lowest."""
    value_columns = (
        name for name in versions.columns if name not in (*keys, "was_loaded")
    )
    latest_values = (
        max_by(name, struct(revision)).alias(name) for name in value_columns
    )
    return versions.groupBy(keys).agg(
        *latest_values, bool_or("was_loaded").alias("was_loaded")
    )


def daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of finalized totals for `backfill_days`, partitioned by begin date."""
    return PartitionedTable(spark, path, day_partition_expr("begin_at"))


def sums_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of partial aggregates for `merge_traffic`, partitioned by begin date."""
    return PartitionedTable(
        spark, path, day_partition_expr("begin_at"), _sum_partial_totals
    )


def reading_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the readings table for `upsert_readings`, partitioned by begin date."""
    return PartitionedTable(
        spark,
        path,
        day_partition_expr("begin_at"),
        partial(_get_latest_records, keys=READING_KEY, revision="file_id"),
    )


def building_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the buildings table for `upsert_buildings`, hash-partitioned by primary key."""
    return PartitionedTable(
        spark,
        path,
        hash_partition_expr(spark, "pk"),
        partial(_get_latest_records, keys=["pk"], revision="update_row"),
    )


def merge_traffic(
    table: PartitionedTable,
    traffic_df: DataFrame,
    batch: BatchId,
    uploaded: bool = False,
) -> bool:
    """Merge cleaned rows into the stored totals, writing only the batch's sums. Return False for a replayed batch.

    The table stores sums rather than means, so a total stays exact even if it previously had no positive flow;
    `finalize_totals` converts the sums to speeds. For each total, `n_rows` counts all input rows and
    `upload_rows` counts the late-arriving ones flagged by `uploaded`.
    """
    return table.merge(
        dated(traffic_df).withColumns(
            {"n_rows": lit(1), "upload_rows": lit(int(uploaded))}
        ),
        batch,
    )


def rebuild_days(
    table: PartitionedTable, traffic_df: DataFrame, days: Sequence[str]
) -> None:
    """Overwrite the stored totals for the given days (`YYYY-MM-DD`), leaving other partitions untouched."""
    table.replace(
        traffic_totals(traffic_df.filter(table.partition.isin(list(days)))), days
    )


def find_pending_days(table: PartitionedTable, traffic_df: DataFrame) -> list[str]:
    """Return the days that have dated rows but are not yet in the table's manifest, oldest first."""
    days_df = (
        dated(traffic_df)
        .select(to_date("begin_at").alias("begin_at"))
        .distinct()
        .select(table.partition)
    )
    return sorted({day for (day,) in days_df.collect()} - set(table.partitions()))


def backfill_days(
    table: PartitionedTable,
    traffic_df: DataFrame,
    days_per_commit: int = 7,
    should_stop: Callable[[list[str]], bool] = lambda pending: False,
) -> list[str]:
    """Backfill totals for all uncommitted days, oldest first, and return the days that are still pending.

    All days are aggregated in a single pass and then committed in groups. A failed run keeps its committed groups,
    and the next run skips them. Leftover files for uncommitted days are never read, since no manifest references
    them. `should_stop` is called with the pending days before each commit and can return True to end the run.
    """
    totals_df = traffic_totals(
        traffic_df.filter(~table.partition.isin(table.partitions()))
    )
    staging_dir = new_scratch_path(table.spark, "days")
    totals_df.withColumn("day", table.partition).hint(
        "rebalance", "day"
    ).write.partitionBy("day").parquet(staging_dir)
    pending = [
        name.removeprefix("day=")
        for name in filesystem.list_names(table.spark, staging_dir)
    ]
    while pending and not should_stop(pending):
        group, pending = pending[:days_per_commit], pending[days_per_commit:]
        table.replace(
            table.spark.read.schema(totals_df.schema).parquet(
                *(f"{staging_dir}/day={day}" for day in group)
            )
        )
    return pending


def summarize_days(totals_df: DataFrame) -> DataFrame:
    """Summarize stored totals by begin date: row and road counts, vehicles, mean speed and latest end time."""
    return totals_df.groupBy(to_date("begin_at").alias("begin_day")).agg(
        count("*").alias("n_totals"),
        count_distinct("road_id").alias("n_roads"),
        F.sum("vehicles").alias("vehicles"),
        weighted_mean("speed", "vehicles").alias("speed"),
        F.max("end_at").alias("max_end"),
    )


def _upsert(
    table: PartitionedTable, updates_df: DataFrame, revision: str, batch: BatchId
) -> bool:
    return table.merge(
        updates_df.withColumn("was_loaded", col(revision).isNull()), batch
    )


def upsert_outcome(revision: str) -> Column:
    """Classify a stored row as `kept`, `replaced` or `inserted` relative to the initial load."""
    return expr(
        f"CASE WHEN {revision} IS NULL THEN 'kept' WHEN was_loaded THEN 'replaced' ELSE 'inserted' END"
    )


def load_readings(table: PartitionedTable, readings_df: DataFrame) -> bool:
    """Initialize the stored noise layer with the current readings."""
    return upsert_readings(
        table,
        with_string_key(readings_df).withColumn("file_id", lit(None).cast("long")),
        INITIAL_LOAD,
    )


def upsert_readings(
    table: PartitionedTable, updates_df: DataFrame, batch: BatchId
) -> bool:
    """Upsert incoming readings. Each replaces the entire stored row, unless that row came from a later file."""
    return _upsert(
        table, updates_df.select(*READING_KEY, *LEVELS, "file_id"), "file_id", batch
    )


def _upsert_shapes(
    table: PartitionedTable, shapes_df: DataFrame, update_row: Column, batch: BatchId
) -> bool:
    updates_df = shapes_df.select(
        "pk", update_row.alias("update_row"), "height", "pop", "shape"
    )
    return _upsert(table, updates_df, "update_row", batch)


def load_buildings(table: PartitionedTable, buildings_df: DataFrame) -> bool:
    """Initialize the WGS84 building layer with the current buildings, including those without readable geometry."""
    return _upsert_shapes(
        table,
        to_wgs84(get_latest_records(buildings_df, "pk")),
        lit(None).cast("long"),
        INITIAL_LOAD,
    )


def upsert_buildings(
    table: PartitionedTable, updates_df: DataFrame, batch: BatchId, quarantine_dir: str
) -> bool:
    """Upsert the buildings that have a primary key and valid, non-empty geometry.

    Rejected rows are written as received, plus a `problem` column, to a per-batch table in `quarantine_dir`.
    """
    rejection_reason = (
        when(col("pk").isNull(), "missing_key")
        .when(col("problem").isNotNull(), col("problem"))
        .when(vertex_count("shape") == 0, "empty_geometry")
    )
    validated_df = checkpoint(
        to_wgs84(updates_df).withColumn("problem", rejection_reason)
    )
    rejected_df = validated_df.filter("problem IS NOT NULL").select("row_no", "problem")
    applied, _ = run_in_parallel(
        table.spark,
        lambda: _upsert_shapes(
            table, validated_df.filter("problem IS NULL"), col("row_no"), batch
        ),
        lambda: publish_parquet(
            updates_df.join(rejected_df, "row_no"),
            f"{quarantine_dir}/{batch.source}-{batch.number}",
        ),
    )
    return applied
