"""Helpers for building small inputs, reading outputs and comparing results."""

import io
import json
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from cityhum.operators.shapes import building_footprints, road_lines
from cityhum.operators.traffic import clean_traffic
from cityhum.plans.definitions import expand_sql
from cityhum.sources.tables import SCHEMAS, table_path

TOLERANCE = {"rtol": 1e-10, "atol": 1e-8}
# The difference in metres between two reprojected positions is limited by their precision in degrees.
COLUMN_TOLERANCES = {"shift_m": {"rtol": 0, "atol": 1e-3}}


def at(time_of_day: str, day: int = 12) -> datetime:
    """Return the datetime for the given time and day in May 2026."""
    return datetime.fromisoformat(f"2026-05-{day}T{time_of_day}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_traffic_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a cleaned traffic DataFrame from tuples matching the `traffic_counts` schema."""
    return clean_traffic(spark.createDataFrame(rows, SCHEMAS["traffic_counts"]))


def make_lines_df(spark: SparkSession, wkb_by_road_id: dict[str, bytes]) -> DataFrame:
    """Build road lines in EPSG:3003 from a mapping of road ID to WKB geometry."""
    rows = [
        (index, road_id, geom, 3003)
        for index, (road_id, geom) in enumerate(wkb_by_road_id.items())
    ]
    return road_lines(spark.createDataFrame(rows, f"{SCHEMAS['roads']}, epsg int"))


def make_footprints_df(spark: SparkSession, geometries: list[bytes]) -> DataFrame:
    """Build footprints in EPSG:3003, keyed by list index, each 10 m high with 5 residents."""
    rows = [(pk, pk, 10.0, 5.0, geom, 3003) for pk, geom in enumerate(geometries)]
    return building_footprints(spark.createDataFrame(rows, SCHEMAS["building_updates"]))


def make_sample_df(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build a DataFrame that can be published as a table, as features or as a catalogue."""
    timestamp_exprs = (
        f"timestamp_ntz'2026-05-12' AS {name}" for name in ("begin_at", "end_at")
    )
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id AS frame_no", *timestamp_exprs, "'{}' AS feature"
    )


def list_published_files(path: Path | str) -> list[Path]:
    """Recursively list the data files visible to external readers, skipping names that start with `_` or `.`."""
    files = (file for file in Path(path).rglob("*") if file.is_file())
    return sorted(
        file
        for file in files
        if not any(name[0] in "_." for name in file.relative_to(path).parts)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows output by its file scans. The plan must not contain a shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan().plan()
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def corrupt_files(files: list[Path]) -> None:
    """Overwrite files with invalid content so a test can verify that they are never read."""
    assert files
    for file in files:
        file.write_text("deliberately spoiled")


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def parse_strict_json(text: str):
    """Parse JSON, rejecting the non-standard constants NaN and Infinity."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def read_published_features(path: Path | str) -> list[dict]:
    """Read all features of a GeoJSON layer, asserting that each file is a FeatureCollection in strict JSON."""
    collections = [
        parse_strict_json(file.read_text(encoding="utf-8"))
        for file in list_published_files(path)
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    return [feature for collection in collections for feature in collection["features"]]


def connect_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query against the tables in `data_dir`, expanding any shared terms and macros."""
    return connect_tables(data_dir).sql(expand_sql(query)).fetchall()


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Make UTC timestamps timezone-naive and sort by all columns, with floating-point sort keys last."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order and floating-point rounding."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert (
        actual.schema == expected.schema
    ), f"{list(actual.schema)} != {list(expected.schema)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            tolerance = COLUMN_TOLERANCES.get(name, TOLERANCE)
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                equal_nan=True,
                **tolerance,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [True]
                if actual_col.equals(expected_col)
                else [a == b for a, b in zip(actual_col, expected_col)]
            )
        first_mismatch = int(np.argmin(is_equal)) if len(is_equal) else 0
        assert (
            is_equal.all()
        ), f"{name}: {actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"
