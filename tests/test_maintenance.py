"""Persisted layers stay consistent across interruptions, replays and out-of-order batches."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from cityhum.jobs import maintenance
from cityhum.operators.noise_files import deduplicate_readings, parse_records
from cityhum.operators.traffic import finalize_totals
from cityhum.plans.city import City
from cityhum.plans.maintenance import queries
from cityhum.sources import partitioned
from cityhum.sources.partitioned import BatchId
from tests.support import (
    assert_same_rows,
    at,
    with_row_counter,
    collect_sorted_rows,
    make_traffic_df,
)


def test_late_batch_corrects_total_with_no_positive_flow(spark, tmp_path):
    table = maintenance.sums_table(spark, str(tmp_path))
    for batch_name, flow, speed in (
        ("early", -2.0, 10.0),
        ("late", 6.0, 4.0),
        ("late", 6.0, 4.0),
    ):
        batch_df = make_traffic_df(
            spark, [(None, at("08:00"), at("08:05"), "bus", flow, flow, speed, 1.0)]
        )
        maintenance.merge_traffic(
            table, batch_df, BatchId(batch_name), uploaded=batch_name == "late"
        )
    assert collect_sorted_rows(
        finalize_totals(table.read()), "vehicles", "speed", "n_rows", "upload_rows"
    ) == [(4, 1, 2, 1)]


def test_backfill_resumes_after_crash_and_rebuilds_single_days(
    spark, awkward_dir, tmp_path, monkeypatch
):
    city = City(spark, awkward_dir)
    table = maintenance.daily_table(spark, str(tmp_path))
    original_commit = partitioned.commit
    days = maintenance.find_pending_days(table, city.traffic())

    def crash_before_second_commit(spark, path, base, manifest):
        if base.number == 1:
            raise InterruptedError
        original_commit(spark, path, base, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "commit", crash_before_second_commit)
        maintenance.backfill_days(table, city.traffic(), days_per_commit=2)
    committed_partitions = table.version().manifest["partitions"]
    assert sorted(committed_partitions) == days[:2]
    assert len(list(tmp_path.glob("v*/part=*"))) == len(days[:4]) > 2

    assert (
        maintenance.backfill_days(
            table, city.traffic(), should_stop=lambda pending: True
        )
        == days[2:]
    )
    assert maintenance.backfill_days(table, city.traffic()) == []
    all_partitions = table.version().manifest["partitions"]
    assert committed_partitions.items() <= all_partitions.items()
    assert_same_rows(table.read().toArrow(), city.totals().toArrow())

    maintenance.rebuild_days(
        table, city.traffic().withColumn("flow", lit(0.0)), ["2026-05-13"]
    )
    rebuilt_partitions = table.version().manifest["partitions"]
    assert [
        day
        for day in rebuilt_partitions
        if rebuilt_partitions[day] != all_partitions[day]
    ] == ["2026-05-13"]
    assert collect_sorted_rows(
        table.read(["2026-05-13"]).select("vehicles").distinct()
    ) == [(0,)]


def test_month_long_backfill_reads_input_once(spark, tmp_path):
    rows = [
        (
            "a",
            at("08:00") + timedelta(day),
            at("08:05") + timedelta(day),
            "bus",
            *[1.0] * 4,
        )
        for day in range(30)
    ]
    (df, n_read), table = with_row_counter(
        make_traffic_df(spark, rows)
    ), maintenance.daily_table(spark, str(tmp_path))
    maintenance.backfill_days(table, df)
    assert n_read.value == len(table.partitions()) == table.read().count() == 30


def test_replaying_older_noise_files_leaves_readings_unchanged(
    spark, awkward_dir, tmp_path
):
    queries.noise_layer_upsert(spark, awkward_dir, str(tmp_path))
    table = maintenance.reading_table(spark, str(tmp_path / "readings"))
    before = table.read().toArrow()
    older_df = City(spark, awkward_dir).table("noise_files").filter("file_id < 750000")
    assert maintenance.upsert_readings(
        table, deduplicate_readings(parse_records(older_df)), BatchId("sent again")
    )
    assert_same_rows(table.read().toArrow(), before)


def test_building_upsert_is_idempotent_and_quarantines_invalid_rows_with_reason(
    spark, awkward_dir, tmp_path
):
    queries.building_layer_upsert(spark, awkward_dir, str(tmp_path))
    table = maintenance.building_table(spark, str(tmp_path / "buildings"))
    quarantine_dir = str(tmp_path / "quarantine")
    before = collect_sorted_rows(table.read())
    updates_df = City(spark, awkward_dir).building_updates()
    maintenance.upsert_buildings(
        table, updates_df, BatchId("sent again"), quarantine_dir
    )
    assert collect_sorted_rows(table.read()) == before
    quarantined_df = spark.read.parquet(f"{quarantine_dir}/sent again-0")
    assert quarantined_df.drop("problem").subtract(updates_df).isEmpty()
    assert {reason for (reason,) in collect_sorted_rows(quarantined_df, "problem")} >= {
        "empty_geometry",
        "missing_key",
        "unreadable_geometry",
        "unsupported_system",
    }
