"""Tests for traffic totals, vehicle classes and slices against hand-calculated results."""

import pytest
from cityhum.operators.layers import class_columns
from cityhum.operators.traffic import clean_traffic
from cityhum.operators.vehicle_classes import (
    build_totals_by_class,
    aggregate_by_class,
    with_class_columns,
)
from cityhum.session import checkpoint
from tests.support import at, collect_sorted_rows

# Synthetic measurements, all strings, with the column names used by traffic simulators.
RAW_COLUMNS = [
    "id",
    "begin",
    "end",
    "vclass",
    "entered",
    "left",
    "speed",
    "speedRelative",
]
RAW_ROWS = [
    ("r1", "06:00", "06:05", "car", "10", "8", "12", "0.75"),
    ("r1", "06:00", "06:05", "bus", "2", "4", "8", "0.5"),
    ("r1", "06:05", "06:10", "car", "4", "4", "NaN", None),
    ("r1", "06:05", "06:10", "bus", "4", "4", "10", "0.5"),
    ("r2", "06:00", "06:05", "car", "0", "0", "9", "0.5"),
    ("r2", "06:05", "06:10", None, "3", "2", "6", "0.25"),
    ("r2", "06:10", "06:15", "car", "x", "5", "7", "0.5"),
    ("r9", "06:15", "06:20", "car", "1", "2", "4", "0.25"),
    ("r1", "bad", "06:25", "tram", "6", "6", "5", "0.5"),
]


def make_timestamp_string(time_of_day):
    return time_of_day and f"2026-05-12 {time_of_day}"


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [
            (road_id, make_timestamp_string(begin), make_timestamp_string(end), *rest)
            for road_id, begin, end, *rest in RAW_ROWS
        ],
        RAW_COLUMNS,
    )


@pytest.fixture(scope="module")
def layer(raw):
    return checkpoint(
        with_class_columns(
            build_totals_by_class(aggregate_by_class(clean_traffic(raw))),
            ["bus", "car", "tram"],
        )
    )


def test_totals_and_class_columns(layer):
    wide_df = layer.select(
        "road_id",
        "begin_at",
        "vehicles",
        "speed",
        "speed_relative",
        *class_columns(layer, ["bus", "car", "tram"]),
    )
    assert collect_sorted_rows(wide_df) == [
        ("r1", at("06:00"), 12, 11, 0.6875, 3, 8, 9, 12, None, None),
        ("r1", at("06:05"), 8, 5, 0.25, 4, 10, 4, 0, None, None),
        ("r2", at("06:00"), 0, None, None, 0, None, 0, None, None, None),
        ("r2", at("06:05"), 2.5, 6, 0.25, None, None, None, None, None, None),
        ("r2", at("06:10"), 0, None, None, 0, None, 0, None, None, None),
        ("r9", at("06:15"), 1.5, 4, 0.25, 0, None, 1.5, 4, None, None),
    ]


def test_error_lists_missing_traffic_columns(raw):
    with pytest.raises(ValueError, match=r"\['vclass', 'exited'\]"):
        clean_traffic(raw.drop("vclass", "left"))
