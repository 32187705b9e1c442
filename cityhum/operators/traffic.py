"""From raw road measurements to totals.

- A row's *flow* is the mean of the vehicles that entered and left, missing if either is.
- A row is *dated* if it has both times. Dated rows with equal road, begin and end add up to a *total*.
- A row or total is *regular* if it has a road and covers exactly one five-minute step of the clock.

Everything here is a sum, so tasks combine their rows before any shuffle, and a road that holds most
of the raw rows still yields at most 288 regular totals a day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cityhum.functions.numbers import finite_or_null, safe_divide, sum_or_zero
from cityhum.functions.times import STEP, to_micros
from cityhum.operators.rows import (
    compute_once,
    is_string_column,
    read_number,
    read_time,
    require_columns,
)

INTERVAL = ["begin_at", "end_at"]
TOTAL_KEY = ["road_id", *INTERVAL]
MEASURES = ["entered", "exited", "speed", "speed_relative"]
# The additive parts of a total. Rows and partial sums use the same names, so either can be summed again.
FLOW_SUMS = ["flow", "speed_flow", "relative_flow"]

IS_DATED = "begin_at IS NOT NULL AND end_at IS NOT NULL"

# Other names under which feeds deliver the same columns.
_ALIASES = {
    "id": "road_id",
    "begin": "begin_at",
    "begin_text": "begin_at",
    "end": "end_at",
    "end_text": "end_at",
    "left": "exited",
    "speedRelative": "speed_relative",
}


def standardize_column_names(raw: DataFrame) -> DataFrame:
    """Rename a feed's columns to the ones used here, unless those are taken."""
    return raw.withColumnsRenamed(
        {old: new for old, new in _ALIASES.items() if new not in raw.columns}
    )


def clean_traffic(
    raw: DataFrame, keep: Sequence[str] = (), time_layouts: Sequence[str] = ()
) -> DataFrame:
    """Type a raw feed and add the `FLOW_SUMS` terms. Times and measures may be typed or text; bad values become null.

    No row is dropped, and of the other columns only those in `keep` stay. `time_layouts` go to `read_time`.
    """
    raw = require_columns(
        standardize_column_names(raw),
        [*TOTAL_KEY, "vclass", *MEASURES],
        "The traffic table",
    )
    typed = {name: col(name).cast("string") for name in ("road_id", "vclass")}
    parsed = {}
    for name in INTERVAL + MEASURES:
        value = (
            read_time(raw, name, time_layouts)
            if name in INTERVAL
            else read_number(raw, name)
        )
        (parsed if is_string_column(raw, name) else typed)[name] = value
    rows = (compute_once(raw, parsed) if parsed else raw).withColumns(typed)
    rows = rows.select(
        *keep,
        *TOTAL_KEY,
        "vclass",
        *MEASURES,
        finite_or_null(expr("(entered + exited) / 2")).alias("flow"),
    )
    return rows.withColumns(
        {
            "speed_flow": finite_or_null(expr("speed * flow")),
            "relative_flow": finite_or_null(expr("speed_relative * flow")),
        }
    )


def clean_traffic_with_diagnostics(
    raw: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """`clean_traffic`, plus whether each row is `dated` and how many of its given values were `bad_values`."""
    filled = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in INTERVAL + MEASURES)
    )
    rows = clean_traffic(
        standardize_column_names(raw).withColumn("given", filled), [*keep, "given"]
    )
    return rows.withColumns(
        {"dated": expr(IS_DATED), "bad_values": col("given") - filled}
    ).drop("given")


def dated(rows: DataFrame) -> DataFrame:
    """The rows that have both times, in either order."""
    return rows.filter(IS_DATED)


def filter_valid_intervals(rows: DataFrame) -> DataFrame:
    """The rows or totals that have a road and end after they begin."""
    return rows.filter("road_id IS NOT NULL AND end_at > begin_at")


def is_regular() -> Column:
    """Whether a row or total has a road and covers exactly one five-minute step."""
    begin = to_micros("begin_at")
    end = to_micros("end_at")
    return col("road_id").isNotNull() & (begin % STEP == 0) & (end - begin == STEP)


def filter_regular(rows: DataFrame) -> DataFrame:
    """The regular rows or totals."""
    return rows.filter(is_regular())


def sum_flows(
    rows: DataFrame, keys: Sequence[Column | str], *more: Column
) -> DataFrame:
    """Add up the `FLOW_SUMS` per key, 0 where all are missing, along with further aggregates."""
    return rows.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in FLOW_SUMS), *more
    )


def finalize_totals(sums: DataFrame) -> DataFrame:
    """Turn `FLOW_SUMS` into `vehicles`, `speed` and `speed_relative`.

    The speeds are weighted by flow and null unless there were vehicles. A row without a speed keeps
    its weight, and so lowers the mean.
    """
    finished = {
        "flow": col("flow").alias("vehicles"),
        "speed_flow": safe_divide("speed_flow", "flow").alias("speed"),
        "relative_flow": safe_divide("relative_flow", "flow").alias("speed_relative"),
    }
    return sums.select(*(finished.get(name, name) for name in sums.columns))


def traffic_totals(rows: DataFrame) -> DataFrame:
    """One total per road and interval of clean rows. Null is a road like any other, and repeats count again."""
    return finalize_totals(sum_flows(dated(rows), TOTAL_KEY))
