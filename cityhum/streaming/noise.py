"""Streaming jobs for noise readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, equal_null, expr, lit

from cityhum.operators.intervals import merge_intervals
from cityhum.operators.joins import join_dimension, disable_broadcast
from cityhum.operators.noise import (
    LEVELS,
    READING_KEY,
    join_buildings,
    clean_noise,
    current_readings,
    usable_readings,
)
from cityhum.operators.passing_traffic import (
    to_traffic_steps,
    sum_steps,
    with_overlapping_traffic,
)
from cityhum.operators.rows import keep_last
from cityhum.operators.shapes import get_latest_records
from cityhum.operators.traffic import clean_traffic
from cityhum.session import (
    checkpoint,
    checkpoint_all,
    checkpoint_with_metric,
    run_in_parallel,
    materialize,
)
from cityhum.sources.partitioned import BatchId, PartitionedTable, day_partition_expr
from cityhum.streaming.job import LiveJob

ALERT_DB = 70.0


def _filter_alert_readings(readings: DataFrame) -> DataFrame:
    return (
        usable_readings(readings)
        .filter(col("laeq") >= ALERT_DB)
        .select(*READING_KEY, "laeq")
    )


def _checkpoint_with_min_date(readings: DataFrame) -> tuple[DataFrame, str | None]:
    return checkpoint_with_metric(readings, expr("string(to_date(min(begin_at)))"))


def _read_overlapping_rows(table: PartitionedTable, changes: DataFrame) -> DataFrame:
    """Read the rows that overlap or adjoin their building's time range in `changes`.

    The table must be partitioned by end date.
    """
    time_ranges = changes.groupBy("pk").agg(
        F.min("begin_at").alias("begin_at"), F.max("end_at").alias("end_at")
    )
    time_ranges, min_date = _checkpoint_with_min_date(time_ranges)
    time_ranges = disable_broadcast(time_ranges)
    stored = table.read(
        [day for day in table.partitions() if min_date and day >= min_date],
        time_ranges.select("pk"),
    )
    candidates = join_dimension(
        stored, time_ranges.toDF("pk", "since", "until"), "pk", "inner"
    )
    return candidates.filter("end_at >= since AND begin_at <= until").select(
        stored.columns
    )


class LiveNoiseLayer(LiveJob):
    """Maintains the latest reading per building and interval, by highest `row_no` regardless of arrival order."""

    feeds = ("noise_readings",)

    def __init__(self, spark: SparkSession, folder: str, buildings: DataFrame):
        super().__init__(spark, folder)
        self.buildings = buildings
        self.readings = self.table(
            "readings", day_partition_expr("begin_at"), current_readings
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return clean_noise(*streams)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.readings.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        layer = join_buildings(
            self.readings.read(), get_latest_records(self.buildings, "pk")
        )
        return layer.select("row_no", *READING_KEY, *LEVELS, "height", "pop")


class LiveNoiseAlerts(LiveJob):
    """Maintains one alert per contiguous period in which a building was reported at or above `ALERT_DB`.

    A late row can extend an alert or merge two. Alerts are partitioned by end date, because a new
    row can only affect those that end after it begins. Each batch writes its merged alerts and
    retracts the superseded ones by writing them again with a negated `n_rows`.
    """

    feeds = ("noise_readings",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", day_partition_expr("end_at"), self._combine)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        alert_readings = _filter_alert_readings(
            clean_noise(*streams, measures=["laeq"])
        )
        return alert_readings.selectExpr(
            *READING_KEY, "1L AS n_rows", "laeq AS peak_laeq"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("n_rows").alias("n_rows"), F.max("peak_laeq").alias(
            "peak_laeq"
        )
        return df.groupBy(READING_KEY).agg(*agg_exprs).filter("n_rows != 0")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.alerts.has_applied(batch_id):
            return
        batch_df = checkpoint(batch_df)
        affected = (
            checkpoint(_read_overlapping_rows(self.alerts, batch_df))
            if self.alerts.partitions()
            else batch_df.limit(0)
        )
        merged = merge_intervals(
            batch_df.unionByName(affected), "pk", {"n_rows": F.sum, "peak_laeq": F.max}
        )
        self.alerts.merge(
            merged.unionByName(affected.withColumn("n_rows", -col("n_rows"))), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveNoiseTrafficMatch(LiveJob):
    """Joins each current reading at or above `ALERT_DB` to the traffic near its building during its interval.

    Each stream is merged into its own table. The join is then recomputed only for the buildings and time ranges
    that a batch affects. A match whose reading is revised below the threshold gets a tombstone with a null `laeq`.
    `nearby_roads` maps each building's `pk` to the `road_id`s that pass it.
    """

    feeds = ("noise_readings", "traffic_counts")

    def __init__(self, spark: SparkSession, folder: str, nearby_roads: DataFrame):
        super().__init__(spark, folder)
        self.near = materialize(nearby_roads.select("pk", "road_id"))
        self.readings = self.table(
            "readings", day_partition_expr("end_at"), current_readings
        )
        self.traffic = self.table("traffic", day_partition_expr("step_at"), sum_steps)
        self.matches = self.table(
            "matches",
            day_partition_expr("end_at"),
            partial(keep_last, keys=READING_KEY, order="batch_no"),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        noise, traffic = streams
        return clean_noise(noise, ["laeq"]).unionByName(
            to_traffic_steps(clean_traffic(traffic)), allowMissingColumns=True
        )

    def _match(self, readings: DataFrame) -> DataFrame:
        """Join readings at or above `ALERT_DB` to the stored traffic for their roads and dates."""
        date_range = expr(
            "array(string(to_date(min(begin_at))), string(to_date(max(end_at))))"
        )
        alert_readings, (min_date, max_date) = checkpoint_with_metric(
            _filter_alert_readings(readings), date_range
        )
        roads = (
            disable_broadcast(self.near)
            .join(alert_readings.select("pk").distinct(), "pk")
            .select("road_id")
        )
        partitions = [
            day
            for day in self.traffic.partitions()
            if min_date and min_date <= day <= max_date
        ]
        return with_overlapping_traffic(
            alert_readings,
            self.traffic.read(partitions, disable_broadcast(roads)),
            self.near,
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.matches.has_applied(batch_id):
            return
        readings, steps = checkpoint_all(
            current_readings(batch_df.select("row_no", *READING_KEY, "laeq")),
            sum_steps(batch_df.filter("step_at IS NOT NULL")),
        )
        run_in_parallel(
            self.spark,
            lambda: self.readings.merge(readings, batch_id),
            lambda: self.traffic.merge(steps, batch_id),
        )

        time_bounds = (agg_fn("step_at").cast("timestamp") for agg_fn in (F.min, F.max))
        road_ranges = steps.groupBy("road_id").agg(*time_bounds)
        building_ranges = join_dimension(
            disable_broadcast(self.near), road_ranges, "road_id", "inner"
        ).drop("road_id")
        affected = checkpoint(
            _read_overlapping_rows(
                self.readings, readings.select(READING_KEY).union(building_ranges)
            )
        )
        changes = self._match(affected)
        if self.matches.partitions():
            non_alert_keys = affected.filter(
                ~equal_null(col("laeq") >= ALERT_DB, lit(True))
            ).select(READING_KEY)
            (partitions,) = non_alert_keys.agg(
                collect_set(self.matches.partition)
            ).first()
            tombstones = self.matches.read(
                partitions, disable_broadcast(non_alert_keys)
            ).select(READING_KEY)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.matches.merge(
            changes.withColumn("batch_no", lit(batch_id.number)), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read().filter("laeq IS NOT NULL").drop("batch_no")
