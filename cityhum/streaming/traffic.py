"""Streaming jobs for traffic measurements."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, lit, row_number

from cityhum.jobs.maintenance import merge_traffic, sums_table
from cityhum.operators.layers import join_roads
from cityhum.operators.rows import keep_last
from cityhum.operators.shapes import get_latest_records, to_wgs84
from cityhum.operators.timeline import list_frames
from cityhum.operators.traffic import (
    INTERVAL,
    TOTAL_KEY,
    clean_traffic,
    dated,
    finalize_totals,
    filter_regular,
    sum_flows,
)
from cityhum.session import checkpoint_with_metric
from cityhum.sources.catalog import write_catalog
from cityhum.sources.outputs import publish_parquet
from cityhum.sources.partitioned import BatchId, day_partition_expr, hash_partition_expr
from cityhum.streaming.job import LiveJob


class TrafficJob(LiveJob):
    """Base class for jobs that consume a single stream of raw traffic measurements."""

    feeds = ("traffic_counts",)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return clean_traffic(*streams)


class LiveTrafficLayer(TrafficJob):
    """Incrementally updates the stored totals, accepting arbitrarily late measurements.

    Geometry is joined at read time to avoid rewriting it with every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, roads: DataFrame):
        super().__init__(spark, folder)
        self.roads = roads
        self.totals = sums_table(spark, f"{folder}/totals")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_traffic(self.totals, batch_df, batch_id)

    def result(self) -> DataFrame:
        layer = join_roads(
            finalize_totals(self.totals.read()),
            to_wgs84(get_latest_records(self.roads, "road_id")),
        )
        return layer.select(
            *TOTAL_KEY,
            "vehicles",
            "speed",
            "speed_relative",
            "n_rows",
            "road_row",
            "lon",
            "lat",
        )


class LiveTimeline(TrafficJob):
    """Maintains each interval's row counts and legend range, and the `intervals` catalog.

    The catalog changes only when a new interval appears. A late row can change a minimum or maximum total
    and narrow the range, so the range is recomputed for each interval in a batch.
    An interval's latest record is the one with the highest `n_rows`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = sums_table(spark, f"{folder}/totals")
        self.timeline = self.table(
            "timeline",
            day_partition_expr("begin_at"),
            partial(keep_last, keys=INTERVAL, order="n_rows"),
        )
        self.catalog_path = f"{folder}/intervals"

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_traffic(self.totals, batch_df, batch_id)
        if not self.timeline.has_applied(batch_id):
            intervals = dated(batch_df).select(INTERVAL).distinct()
            intervals, partitions = checkpoint_with_metric(
                intervals, collect_set(self.totals.partition)
            )
            agg_exprs = (
                F.sum("n_rows").alias("n_rows"),
                count("*").alias("n_totals"),
                F.min("flow").alias("min_vehicles"),
                F.max("flow").alias("max_vehicles"),
            )
            self.timeline.merge(
                self.totals.read(partitions, intervals)
                .groupBy(INTERVAL)
                .agg(*agg_exprs),
                batch_id,
            )
        write_catalog(list_frames(self.timeline.read()), self.catalog_path)

    def result(self) -> DataFrame:
        return self.timeline.read()


class LiveSlidingFlow(TrafficJob):
    """Maintains flow and speed per road over 15-minute windows that slide every 5 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = self.table(
            "windows", day_partition_expr("window_start"), self._combine
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return sum_flows(
            df, ["road_id", "window_start"], F.sum("n_rows").alias("n_rows")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        window = F.window("begin_at", "15 minutes", "5 minutes")
        windowed = filter_regular(batch_df).select(
            "*", window.start.alias("window_start"), lit(1).alias("n_rows")
        )
        self.windows.merge(windowed, batch_id)

    def result(self) -> DataFrame:
        return finalize_totals(self.windows.read()).select(
            "road_id", "window_start", "n_rows", "vehicles", "speed"
        )


class LiveRoadState(TrafficJob):
    """Maintains each road's two latest intervals and publishes the roads changed by batch n to `changes/n`.

    Two rows per road are enough: an interval that drops out of the latest two can never re-enter them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.newest = self.table(
            "newest", hash_partition_expr(spark, "road_id"), self._combine
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = sum_flows(
            df, ["road_id", "begin_at"], F.max("batch_no").alias("batch_no")
        )
        recency_window = Window.partitionBy("road_id").orderBy(desc("begin_at"))
        return sums.withColumn("age", row_number().over(recency_window)).filter(
            "age <= 2"
        )

    def _states(self, roads: DataFrame | None = None) -> DataFrame:
        state_columns = ("begin_at", "vehicles", "speed", "speed_relative")
        return (
            finalize_totals(self.newest.read(matching=roads))
            .groupBy("road_id")
            .agg(
                *(
                    expr(f"max({name}) FILTER (WHERE age = 1) AS {name}")
                    for name in state_columns
                ),
                expr("max(begin_at) FILTER (WHERE age = 2) AS previous_begin"),
                expr("max(vehicles) FILTER (WHERE age = 2) AS previous_vehicles"),
                F.max("batch_no").alias("batch_no"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        updates = filter_regular(batch_df).withColumn("batch_no", lit(batch_id.number))
        self.newest.merge(updates, batch_id)
        changed = (
            self._states(updates.select("road_id"))
            .filter(col("batch_no") == batch_id.number)
            .drop("batch_no")
        )
        publish_parquet(changed, f"{self.folder}/changes/{batch_id.number}")

    def result(self) -> DataFrame:
        return self._states().drop("batch_no")
