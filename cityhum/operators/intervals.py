"""Operators on time intervals (`begin_at`, `end_at`) of any length that avoid all-pairs joins."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, when

from cityhum.functions.times import hour_start, to_micros
from cityhum.operators.ordering import assign_range_blocks, with_running_aggregates
from cityhum.session import checkpoint_all

# Maps a column name to the aggregate function, such as `F.sum` or `F.max`, that merges its partial values.
Aggregators = dict[str, Callable[[str], Column]]

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
# Only build an aggregation tree level if it reduces the node count by at least this factor.
_MIN_FAN_OUT = 12
_MAX_TOP_NODES = 32
_BY_BEGIN = ["begin_at"]


def _aggregate_columns(aggregators: Aggregators) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregators.items()]


def window_bounds(start: Column, stop: Column) -> list[Column]:
    """Build the `start` and `stop` columns for `aggregate_overlapping`. A null timestamp leaves that side unbounded."""
    return [
        coalesce(to_micros(start), lit(_EARLIEST)).alias("start"),
        coalesce(to_micros(stop), lit(_LATEST)).alias("stop"),
    ]


def _tree_levels(leaves: DataFrame) -> list[int]:
    """Return the number of low-order timestamp bits dropped at each tree level, from the top level down to 0."""
    per_level = leaves.selectExpr("*", "explode(sequence(0, 60, 2)) AS bits").groupBy(
        "bits"
    )
    node_count = expr(
        "approx_count_distinct(xxhash64(shiftright(begin, bits), shiftright(end, bits)), 0.2)"
    )
    level_sizes = sorted(per_level.agg(node_count).collect()) or [(0, 0)]
    levels, child_level_size = [0], level_sizes[0][1]
    for bits, size in level_sizes:
        if (
            child_level_size > _MAX_TOP_NODES
            and size * _MIN_FAN_OUT <= child_level_size
        ):
            levels, child_level_size = [bits, *levels], size
    return levels


def aggregate_overlapping(
    windows: DataFrame, intervals: DataFrame, aggregators: Aggregators
) -> DataFrame:
    """Aggregate the intervals that overlap each window in the same `series`, returning nulls if there are none.

    `windows` must have distinct rows with `series` and the `window_bounds` columns. `intervals` must have
    `series`, `begin_at`, `end_at` and the columns in `aggregators`. An interval overlaps a window if it ends
    at or after the window's start and begins at or before its stop; either may have reversed bounds.

    A range join would match a wide window to nearly every interval. Instead, intervals are pre-aggregated
    into a tree of progressively finer cells over (begin, end). A window uses a node's aggregate if all its
    intervals overlap, prunes the node if none can, and otherwise descends to its children.
    """
    time_cols = to_micros("begin_at").alias("begin"), to_micros("end_at").alias("end")
    leaves, windows = checkpoint_all(
        intervals.groupBy("series", *time_cols).agg(*_aggregate_columns(aggregators)),
        windows,
    )
    extent = [
        expr(f"{bound}({time}) AS {bound}_{time}")
        for bound in ("min", "max")
        for time in ("begin", "end")
    ]
    all_overlap = expr("min_end >= start AND max_begin <= stop")

    def cell_key(bits: int) -> Column:
        return expr(
            f"array(shiftright(min_begin, {bits}), shiftright(min_end, {bits}))"
        )

    partial_results, pending = windows, windows
    for parent_bits, bits in pairwise([None, *_tree_levels(leaves)]):
        nodes = leaves.groupBy(
            "series", shiftright("begin", bits), shiftright("end", bits)
        )
        nodes = nodes.agg(*extent, *_aggregate_columns(aggregators))
        if parent_bits is None:
            candidates = pending.join(nodes, "series")
        else:
            candidates = pending.join(
                nodes.withColumn("cell", cell_key(parent_bits)), ["series", "cell"]
            )
        full_matches = candidates.filter(all_overlap).select(
            *windows.columns, *aggregators
        )
        partial_results = partial_results.unionByName(
            full_matches, allowMissingColumns=True
        )
        partial_matches = candidates.filter(
            ~all_overlap & expr("max_end >= start AND min_begin <= stop")
        )
        pending = partial_matches.select(*windows.columns, cell_key(bits).alias("cell"))
    return partial_results.groupBy(*windows.columns).agg(
        *_aggregate_columns(aggregators)
    )


def _span_aggregates(aggregators: Aggregators) -> list[Column]:
    return _aggregate_columns({"begin_at": F.min, "end_at": F.max, **aggregators})


def _island_start(prev_max_end: Column) -> Column:
    """Return `begin_at` if the interval starts a new island (all earlier intervals end before it), otherwise null."""
    return when(
        prev_max_end.isNull() | (prev_max_end < col("begin_at")), col("begin_at")
    )


def _premerge_intervals(
    intervals: DataFrame, key: str, aggregators: Aggregators
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key and start hour, and add the key's maximum prior end as `reach`."""
    hour_window = Window.partitionBy(key, "hour").orderBy("begin_at")
    prev_max_end = F.max("end_at").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = (
        intervals.groupBy(key, "begin_at")
        .agg(*_aggregate_columns({"end_at": F.max, **aggregators}))
        .withColumn("hour", hour_start("begin_at"))
        .withColumn("opening", _island_start(prev_max_end))
        .withColumn("run", F.max("opening").over(hour_window))
        .groupBy(key, "hour", "run")
        .agg(*_span_aggregates(aggregators))
        .drop("hour", "run")
    )
    return with_running_aggregates(
        assign_range_blocks(islands, key, _BY_BEGIN),
        key,
        _BY_BEGIN,
        maxima={"reach": col("end_at")},
    )


def merge_intervals(
    intervals: DataFrame, key: str, aggregators: Aggregators
) -> DataFrame:
    """Transitively merge overlapping or adjacent intervals for each key. Intervals must not be reversed."""
    islands = _premerge_intervals(intervals, key, aggregators).withColumn(
        "opening", _island_start(col("reach"))
    )
    islands = with_running_aggregates(
        islands, key, _BY_BEGIN, maxima={"opened": col("opening")}
    )
    merged = islands.groupBy(key, coalesce("opening", "opened")).agg(
        *_span_aggregates(aggregators)
    )
    return merged.select(key, "begin_at", "end_at", *aggregators)


def find_interval_gaps(intervals: DataFrame, key: str) -> DataFrame:
    """Return the gaps between each key's non-reversed intervals as `gap_start`, `gap_end` and a one-based `gap_no`."""
    gaps = _premerge_intervals(intervals, key, {}).filter("reach < begin_at")
    numbered = with_running_aggregates(gaps, key, _BY_BEGIN, sums={"earlier": lit(1)})
    return numbered.selectExpr(
        key, "reach AS gap_start", "begin_at AS gap_end", "int(earlier + 1) AS gap_no"
    )
