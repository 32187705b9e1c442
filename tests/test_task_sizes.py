"""Tests that task count scales with input size while rows per task stay bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cityhum import session
from cityhum.operators import variables
from cityhum.plans.city import City
from cityhum.plans.live.queries import stream_timeline
from cityhum.plans.playback import queries as playback
from cityhum.plans.traffic.queries import class_flow_speed
from cityhum.sources import tables
from tests.support import get_physical_plan

N_ROADS, N_STEPS, TASK_ROWS = 2_000, 100, 10_000
SPLIT, MERGED, PARTITIONS = SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.shuffle.partitions",
)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write 20 files of synthetic traffic counts, with one bus per road and time step."""
    data_dir = str(tmp_path_factory.mktemp("busy"))
    spark.range(0, N_ROADS * N_STEPS, 1, 20).selectExpr(
        f"string(id % {N_ROADS}) AS road_id",
        f"timestamp_ntz'2026-05-12' + make_dt_interval(0, 0, int(id div {N_ROADS} * 5)) AS begin_at",
        "begin_at + INTERVAL 5 MINUTES AS end_at",
        "'bus' AS vclass",
        *(f"1D AS {name}" for name in ("entered", "exited", "speed", "speed_relative")),
    ).write.parquet(tables.table_path(data_dir, "traffic_counts"))
    return data_dir


@pytest.fixture
def city(spark, busy_dir, monkeypatch):
    """Yield a City over `busy_dir`, sized for 20 tasks. Restore the Spark config on teardown."""
    monkeypatch.setattr(session, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(tables, "_UNCOUNTED_BYTES", 0)
    original_conf = {key: spark.conf.get(key, None) for key in SETTINGS}
    yield City(spark, busy_dir)
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


def assert_small_tasks(city: City) -> None:
    counts_df = city.table("traffic_counts")
    for df in (counts_df, counts_df.repartition("road_id", "begin_at")):
        assert (
            max(
                n_rows
                for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
            )
            < 2 * TASK_ROWS
        )


def test_tuning_preserves_config_that_yields_smaller_tasks(city):
    user_conf = {SPLIT: "1KB", MERGED: "2k", PARTITIONS: "50"}
    for key, value in user_conf.items():
        city.spark.conf.set(key, value)
    session.tune_partition_sizes(city.spark, 20 * TASK_ROWS, 2**20)
    assert {key: city.spark.conf.get(key) for key in user_conf} == user_conf


def test_stream_timeline_limits_task_size(city):
    assert [
        row.n_totals for row in stream_timeline(city.spark, city.data_dir).collect()
    ] == [N_ROADS] * N_STEPS
    assert_small_tasks(city)


def test_class_flow_speed_limits_task_size(city):
    assert (
        class_flow_speed(city.spark, city.data_dir).filter("flow_share = 1").count()
        == N_ROADS * N_STEPS
    )
    assert_small_tasks(city)


def test_global_value_ranges_limits_task_size(city):
    assert {
        row.n_values
        for row in playback.global_value_ranges(city.spark, city.data_dir).collect()
    } == {200_000}
    assert_small_tasks(city)


def get_scan_stages(df) -> list[str]:
    """Return the physical plan of each file scan stage, from its Exchange down to its FileScan."""
    return [
        fragment.rpartition("Exchange")[2]
        for fragment in get_physical_plan(df).split("FileScan")[:-1]
    ]


def test_class_flow_speed_avoids_buffering_whole_row_groups(city):
    flows_df = class_flow_speed(city.spark, city.data_dir)
    (stage,) = get_scan_stages(flows_df)
    assert (
        "Aggregate" not in stage and get_physical_plan(flows_df).count("Exchange") == 1
    )


def test_global_value_ranges_avoids_buffering_whole_row_groups(city, monkeypatch):
    stages = []

    def checkpoint_spy(df):
        stages.extend(get_scan_stages(df))
        return session.checkpoint(df)

    monkeypatch.setattr(variables, "checkpoint", checkpoint_spy)
    playback.global_value_ranges(city.spark, city.data_dir)
    assert len(stages) == 1 and "Aggregate" not in stages[0]
