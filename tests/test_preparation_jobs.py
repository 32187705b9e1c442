"""Tests for the output files and input validation of the preparation jobs. All file contents are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cityhum.jobs.profiles import profile_tables
from tests.support import at, collect_sorted_rows

NOISE_CSV = """house,from,to,Lden,note
9,2026-05-12T06:00:00Z,2026-05-12T06:05:00Z,55,"two
lines"
9,2026-05-12T07:00:00+01:00,2026-05-12T07:05:00+01:00,,
10,2026-05-12T06:00:00Z,2026-05-12T06:05:00Z,60,
77,2026-05-12T06:00:00Z,2026-05-12T06:05:00Z,48,
10,bad,2026-05-12T06:10:00Z,70,
"""
COLUMN_MAPPING = {"key": "house", "begin": "from", "end": "to"}


def test_profile_tables_previews_in_stored_order_and_continues_on_error(
    spark, tmp_path
):
    (tmp_path / "table").mkdir()
    for name, values in {"a": [], "b": [0, 1], "c": range(2, 9_000)}.items():
        pq.write_table(
            pa.table(
                {"n": pa.array(values, "int64"), "a.b": pa.nulls(len(values), "string")}
            ),
            tmp_path / "table" / name,
        )
    (tmp_path / "garbage").write_text("not Parquet")
    paths = {
        name: str(tmp_path / name) for name in ("absent", "garbage", "table", "table/a")
    }
    missing, corrupt, valid, empty = collect_sorted_rows(profile_tables(spark, paths))
    assert missing[1:6] == corrupt[1:6] == (False, None, None, None, None)
    assert missing[6] and corrupt[6]
    assert valid[1:] == (
        True,
        9_000,
        "n,a.b",
        5,
        "\n".join(f'{{"n":{n},"a.b":null}}' for n in range(5)),
        None,
    )
    assert empty[1:] == (True, 0, "n,a.b", 0, "", None)
