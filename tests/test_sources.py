"""Tests for round trips through each file format and read consistency after interrupted or repeated writes."""

import csv
import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cityhum.sources import partitioned
from cityhum.sources.csv import read_csv, write_csv
from cityhum.sources.documents import read_documents
from cityhum.sources.outputs import publish_parquet, publishing
from cityhum.sources.partitioned import BatchId, PartitionedTable
from cityhum.sources.versions import commit, find_latest_version
from tests.support import at, list_published_files, collect_sorted_rows


def test_output_is_replaced_only_by_completed_run(spark, tmp_path):
    path = str(tmp_path / "new folder" / "table")

    def run_interrupted_publish():
        with pytest.raises(InterruptedError), publishing(spark, path) as staging_dir:
            spark.range(99).write.parquet(staging_dir)
            raise InterruptedError

    run_interrupted_publish()
    assert not Path(path).exists()
    publish_parquet(spark.range(3), path)
    run_interrupted_publish()
    assert len(pq.read_table(path)) == 3
    publish_parquet(spark.range(2), path)
    assert spark.read.parquet(path).count() == len(pq.read_table(path)) == 2
    (replaced_dir,) = tmp_path.glob("new folder/_replaced/*")
    assert len(pq.read_table(replaced_dir)) == 3


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish_parquet(spark.range(3), str(path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_finds_latest_version_from_any_earlier_version(spark, tmp_path):
    versions = [find_latest_version(spark, str(tmp_path))]
    for number in range(1, 12):
        commit(spark, str(tmp_path), versions[-1], {"n": number})
        versions.append(find_latest_version(spark, str(tmp_path)))
        assert {
            find_latest_version(spark, str(tmp_path), version).manifest["n"]
            for version in versions
        } == {number}


def test_commit_from_stale_version_fails(spark, tmp_path):
    base_version = find_latest_version(spark, str(tmp_path))
    commit(spark, str(tmp_path), base_version, {"folder": "first"})
    with pytest.raises(FileExistsError):
        commit(spark, str(tmp_path), base_version, {"folder": "second"})


def add_up(rows):
    return rows.groupBy("k").sum("n").toDF("k", "n")


def test_merge_is_idempotent_in_any_order_and_updates_only_affected_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), "k % 2", add_up)
    assert table.merge(
        spark.sql("VALUES (1, 1L), (2, 1L) AS t(k, n)"), BatchId("feed", 0)
    )
    initial_partitions = table.version().manifest["partitions"]

    table = PartitionedTable(spark, str(tmp_path), "k % 3", add_up)
    batch_df = spark.sql("VALUES (1, 5L), (3, 1L) AS t(k, n)")
    with pytest.raises(Exception, match="lost executor"):
        table.merge(
            batch_df.filter("raise_error('lost executor') IS NULL"), BatchId("feed", 1)
        )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 1)]

    applied = [
        table.merge(batch_df, BatchId("feed", batch_number))
        for batch_number in (2, 2, 0, 4, 1, 1, 2)
    ]
    assert applied == [True, False, False, True, True, False, False]
    assert collect_sorted_rows(table.read()) == [(1, 16), (2, 1), (3, 3)]
    assert collect_sorted_rows(
        table.read(["1"], spark.sql("VALUES (2), (3), (3) AS t(k)"))
    ) == [(3, 3)]
    assert table.version().manifest["applied"] == {"feed": [[0, 2], [4, 4]]}
    assert table.version().manifest["partitions"]["0"] == initial_partitions["0"]


def test_small_batches_have_bounded_write_amplification_and_delta_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_DELTAS", 3)
    table = PartitionedTable(spark, str(tmp_path), "k * 0", add_up)
    table.merge(spark.range(50_000).selectExpr("id AS k", "1L AS n"), BatchId("load"))
    for batch_number in range(8):
        table.merge(
            spark.sql(f"SELECT {batch_number % 2}L AS k, 10L AS n"),
            BatchId("feed", batch_number),
        )
        assert len(table.version().manifest["partitions"]["0"]) <= 4
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 50_000 + 16
    )
    assert collect_sorted_rows(table.read().filter("k < 3")) == [
        (0, 41),
        (1, 41),
        (2, 1),
    ]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        "#x",
        "\ufeffz",
        'q"q',
        '""',
        "\\",
        'a\\"b',
        "x,y",
        "風",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None] * 2
    rows = [
        (text, at("08:00:00.000001"), number) for text, number in zip(texts, numbers)
    ]
    df = spark.createDataFrame(
        [*rows, ("", None, math.nan)], "text string, time timestamp_ntz, number double"
    )
    report = write_csv(df.coalesce(1), str(tmp_path), rows_per_file=5)
    assert write_csv(df.coalesce(1), str(tmp_path), rows_per_file=5) == report
    assert (
        json.loads((tmp_path / "_report.json").read_text())
        == report
        == {"folder": str(tmp_path), "row_count": 13}
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), df.schema)) == [
        (None, None, None),
        *sorted(rows),
    ]
    files = list_published_files(tmp_path)
    assert [str(file.parent) for file in files] == [report["folder"]] * 3
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbftext,time,number\n")
        for file in files
    )
    with files[0].open(encoding="utf-8-sig", newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts[:5]


def test_reads_whole_documents_in_path_order(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "z.csv").write_bytes("first\r\né".encode())
    (tmp_path / "b.txt").write_text("second, and the larger one")
    documents_df = read_documents(spark, str(tmp_path))
    assert collect_sorted_rows(documents_df, "file_id", "file_text") == [
        (0, "first\r\né"),
        (1, "second, and the larger one"),
    ]
    assert read_documents(spark, str(tmp_path / "absent")).isEmpty()
