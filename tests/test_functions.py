"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import csv
import io
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, struct
from cityhum.functions.numbers import parse_number
from cityhum.functions.styling import building_elevation, min_max_scale, ramp_color
from cityhum.functions.times import iso_seconds, parse_time, time_literal
from cityhum.operators.rows import nullify_non_finite
from tests.support import at

TIME_CASES = {
    "2026-05-12": at("00:00"),
    " 2026-05-12 08:05 ": at("08:05"),
    "2026-05-12T08:05Z": at("08:05"),
    "2026-05-12T08:05:07.25": at("08:05:07.250"),
    "2026-05-12T08:05+02:00": at("06:05"),
    "2026-05-12T23:45:00.000001-00:30": at("00:15:00.000001", day=13),
    "2024-02-29": datetime(2024, 2, 29),
    **dict.fromkeys(
        [
            None,
            "",
            "2026",
            "08:00:00",
            "2026-5-12",
            "2026-02-29",
            "0000-01-01",
            "20260512T080500",
        ]
    ),
    **dict.fromkeys(
        [
            "2026-05-12Z",
            "2026-05-12+02:00",
            "2026-05-12T08",
            "2026-05-12T24:00",
            "2026-05-12T08:05:60",
        ]
    ),
    **dict.fromkeys(
        [
            "2026-05-12  08:05",
            "2026-05-12T08:05:07.1234567",
            "2026-05-12T08:05+0200",
            "2026-05-12\n",
        ]
    ),
}
NUMBER_CASES = {
    **{" +1 ": 1.0, "-3.": -3.0, ".5": 0.5, "7.9E-01": 0.79},
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            "12,5",
            "1d",
            "1e",
            "1e999",
            "NaN",
            "Infinity",
            "0x1p3",
            "\t1",
            "١",
        ]
    ),
}


def evaluate(spark, expression, values, data_type="string"):
    """Load the values into a column named `value` and return the expression's result for each."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parse_time_is_strict(spark):
    assert evaluate(spark, parse_time("value"), TIME_CASES) == list(TIME_CASES.values())
    assert evaluate(
        spark, parse_time("value", padded=False), [" 2026-05-12", "2026-05-12"]
    ) == [None, at("00:00")]


def test_time_literal_follows_same_rules_as_parse_time(spark):
    literals = {text: time_literal(text) for text in TIME_CASES}
    valid_cases = {text: time for text, time in TIME_CASES.items() if time}
    assert {text for text, literal in literals.items() if literal is not None} == set(
        valid_cases
    )
    assert list(
        spark.range(1).select(*(literals[text] for text in valid_cases)).first()
    ) == list(valid_cases.values())


def test_iso_seconds_truncates_fractional_seconds(spark):
    assert evaluate(
        spark, iso_seconds("value"), [at("08:05:07.999")], "timestamp_ntz"
    ) == ["2026-05-12T08:05:07"]


def test_parse_number_is_strict(spark):
    assert evaluate(spark, parse_number("value"), NUMBER_CASES) == list(
        NUMBER_CASES.values()
    )


@pytest.mark.parametrize(
    ("value", "high", "color"),
    [
        (5.0, 11.0, (0, 255, 0, 220)),
        (6.0, 11.0, (85, 255, 0, 220)),
        (8.0, 11.0, (255, 255, 0, 220)),
        (99.0, 11.0, (255, 0, 0, 220)),
        (math.nan, 11.0, (200, 200, 200, 120)),
        (5.0, 5.0, (200, 200, 200, 120)),
        (5.0, None, (200, 200, 200, 120)),
    ],
)
def test_ramp_color(spark, value, high, color):
    channels = struct(*ramp_color(min_max_scale("value", lit(5.0), lit(high))))
    assert evaluate(spark, channels, [value], "double") == [color]


def test_building_elevation(spark):
    assert evaluate(
        spark, building_elevation("value"), [20.0, 5.0, None, math.inf], "double"
    ) == [6, 2, 3, 3]


def test_non_finite_numbers_are_nullified_at_any_depth(spark):
    row = (math.nan, "NaN", [(math.inf, {"a": [-math.inf, 1.0]}), None])
    df = spark.createDataFrame(
        [row],
        "`a.b` double, text string, deep array<struct<x:float, m:map<string,array<double>>>>",
    )
    assert nullify_non_finite(df).collect() == [
        (None, "NaN", [(None, {"a": [None, 1.0]}), None])
    ]
