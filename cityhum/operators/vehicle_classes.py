"""Traffic by vehicle class. Classes are arbitrary strings kept verbatim, so `Bus` and `bus` are distinct."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    try_divide,
    when,
)

from cityhum.functions.numbers import finite_or_null, safe_divide, sum_or_zero
from cityhum.functions.times import day_start, hour_start
from cityhum.operators.ordering import with_row_number
from cityhum.operators.rows import partial_sum_batches
from cityhum.operators.traffic import (
    FLOW_SUMS,
    INTERVAL,
    IS_DATED,
    TOTAL_KEY,
    dated,
    finalize_totals,
    sum_flows,
)

_CLASS_KEY = [*TOTAL_KEY, "vclass"]


class TotalsByClass(NamedTuple):
    """Totals with a `classes` map column, and the list of all classes returned by `discover_classes`.

    The map holds the `flow` and `speed` of each class present in the total, so it supports any number of
    classes. A missing class has flow 0, unless the total has no classes or the class never occurs on a
    dated row, in which case its flow is null. A class's speed is null when its flow is null or 0.
    """

    totals: DataFrame
    classes: DataFrame


def class_column_name(measure: str, vclass: str) -> str:
    """Return the column name for a class's `flow` or `speed`, such as `flow_of_bus`.

    Spark column names are case-insensitive, so uppercase letters and special characters are percent-encoded.
    """
    escaped = re.sub(
        "[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), vclass
    )
    return f"{measure}_of_{escaped}"


def get_layer_classes(layer: DataFrame) -> list[str]:
    """Return the vehicle classes that have columns in the layer."""
    prefix = class_column_name("flow", "")
    return [
        unquote(name.removeprefix(prefix))
        for name in layer.columns
        if name.startswith(prefix)
    ]


def discover_classes(df: DataFrame) -> DataFrame:
    """Return each distinct non-null `vclass` and whether it occurs on any `dated` row."""
    return (
        df.filter("vclass IS NOT NULL")
        .groupBy("vclass")
        .agg(expr(f"bool_or({IS_DATED}) AS dated"))
    )


def summarize_classes(traffic_df: DataFrame) -> DataFrame:
    """Compute row counts, road count and total flow per class, numbering classes in code point order."""
    is_dated = expr(IS_DATED)
    class_stats = (
        traffic_df.filter("vclass IS NOT NULL")
        .groupBy("vclass")
        .agg(
            count("*").alias("row_count"),
            count_if(is_dated).alias("dated_rows"),
            count_distinct(when(is_dated, col("road_id"))).alias("n_roads"),
            sum_or_zero(when(is_dated, col("flow"))).alias("flow"),
        )
    )
    numbered = with_row_number(class_stats, ["vclass"], "class_no")
    return numbered.select(
        "vclass", col("class_no").cast("int"), *class_stats.columns[1:]
    )


def compute_class_flows(traffic_df: DataFrame) -> DataFrame:
    """Compute flow, flow-weighted speed and flow share for each class present in each total."""
    sums = sum_flows(repartition_by_total_key(dated(traffic_df)), _CLASS_KEY)
    return sums.select(
        *TOTAL_KEY,
        "vclass",
        col("flow").alias("class_flow"),
        try_divide("speed_flow", "flow").alias("class_speed"),
        safe_divide("flow", F.sum("flow").over(Window.partitionBy(TOTAL_KEY))).alias(
            "flow_share"
        ),
    ).filter("vclass IS NOT NULL")


def repartition_by_total_key(traffic_df: DataFrame) -> DataFrame:
    """Repartition cleaned rows by `TOTAL_KEY` so that per-class and per-total aggregations share one shuffle.

    Each batch is pre-aggregated by class, with a `row_count`, so a skewed key does not overload a single task.
    """
    return partial_sum_batches(traffic_df, _CLASS_KEY, FLOW_SUMS).repartition(
        *TOTAL_KEY
    )


def aggregate_by_class(traffic_df: DataFrame) -> DataFrame:
    """Aggregate cleaned rows, including those with invalid timestamps, into totals with `classes` and `row_count`.

    The result holds everything a job needs from the raw rows, so they only have to be scanned once. The input
    may also be the partial sums from `repartition_by_total_key`.
    """
    row_count = F.sum("row_count") if "row_count" in traffic_df.columns else count("*")
    per_class = sum_flows(traffic_df, _CLASS_KEY, row_count.alias("row_count"))
    measures = struct(
        finite_or_null("flow").alias("flow"),
        finite_or_null(try_divide("speed_flow", "flow")).alias("speed"),
    )
    class_map = map_from_entries(
        collect_list(when(isnotnull("vclass"), struct("vclass", measures)))
    )
    extra_aggs = class_map.alias("classes"), F.sum("row_count").alias("row_count")
    return finalize_totals(sum_flows(per_class, TOTAL_KEY, *extra_aggs))


def build_totals_by_class(sums: DataFrame) -> TotalsByClass:
    """Return the dated totals from `aggregate_by_class`, along with the classes found in any row, dated or not."""
    classes = discover_classes(
        sums.select(*INTERVAL, explode(map_keys("classes")).alias("vclass"))
    )
    return TotalsByClass(dated(sums).drop("row_count"), classes)


def get_class_measure(measure: str, vclass: Column, is_dated: Column) -> Column:
    """Look up a class's `flow` or `speed` in a total, handling missing classes as described in `TotalsByClass`."""
    entry = col("classes")[vclass]
    is_zero = entry.isNull() & is_dated & (size("classes") > 0)
    return (
        when(is_zero, 0.0).otherwise(entry[measure])
        if measure == "flow"
        else entry[measure]
    )


def with_class_columns(
    totals_by_class: TotalsByClass, requested_classes: Sequence[str]
) -> DataFrame:
    """Add flow and speed columns, named by `class_column_name`, to the totals for each requested class that exists."""
    matched_classes = sorted(
        totals_by_class.classes.filter(col("vclass").isin(*requested_classes)).collect()
    )
    columns = (
        get_class_measure(measure, lit(vclass), lit(is_dated)).alias(
            class_column_name(measure, vclass)
        )
        for vclass, is_dated in matched_classes
        for measure in ("flow", "speed")
    )
    return totals_by_class.totals.select("*", *columns)


def expand_time_grains(hourly: DataFrame) -> DataFrame:
    """Explode each row into one row per `grain` (hour, day and all), deriving `period_start` from `hour_start`."""
    starts = {
        "hour": col("hour_start"),
        "day": day_start("hour_start"),
        "all": lit(None),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return hourly.select("*", inline(array(*periods)))


def compute_modal_split(traffic_df: DataFrame) -> DataFrame:
    """Compute flow, speed and flow share of each class, including the null class, per hour, per day and overall."""
    hourly = sum_flows(
        dated(traffic_df), [hour_start("begin_at").alias("hour_start"), "vclass"]
    )
    period_key = ["grain", "period_start"]
    return sum_flows(expand_time_grains(hourly), [*period_key, "vclass"]).select(
        *period_key,
        "vclass",
        "flow",
        safe_divide("speed_flow", "flow").alias("speed"),
        safe_divide("flow", F.sum("flow").over(Window.partitionBy(period_key))).alias(
            "flow_share"
        ),
    )
