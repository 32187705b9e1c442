"""Map variables of the traffic layer and their value ranges for the legend.

The variables are `vehicles`, `speed` and `speedRelative`, then each class's flow `c`, then each class's speed
`c_s`. On a name collision, the earlier definition takes precedence. Values are summarised in long format, one
`series` per definition, so the cost scales with rows rather than with rows times classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cityhum.functions.numbers import finite_or_null
from cityhum.functions.times import parse_time, time_bounds
from cityhum.operators.intervals import aggregate_overlapping, window_bounds
from cityhum.operators.joins import join_dimension
from cityhum.operators.ordering import with_row_number
from cityhum.operators.traffic import (
    INTERVAL,
    IS_DATED,
    TOTAL_KEY,
    dated,
    finalize_totals,
    sum_flows,
)
from cityhum.operators.vehicle_classes import (
    class_column_name,
    discover_classes,
    repartition_by_total_key,
    get_layer_classes,
)
from cityhum.session import checkpoint

DEFAULT_VARIABLE = "vehicles"
# Maps each total-level variable to its column name.
TOTAL_VARIABLES = {
    "vehicles": "vehicles",
    "speed": "speed",
    "speedRelative": "speed_relative",
}

# Series with one value per total that has at least one class. A class missing from such a total has flow 0.
_CLASSIFIED_SERIES = "classed"
_SUMMARY_AGGREGATORS = {"n_values": F.sum, "min_value": F.min, "max_value": F.max}


def variable_columns(layer: DataFrame) -> dict[str, str]:
    """Map each variable of a traffic layer to its column name."""
    columns = {
        variable: name
        for variable, name in TOTAL_VARIABLES.items()
        if name in layer.columns
    }
    for measure, suffix in (("flow", ""), ("speed", "_s")):
        for vclass in get_layer_classes(layer):
            columns.setdefault(vclass + suffix, class_column_name(measure, vclass))
    return columns


def _variable_catalog(classes: DataFrame) -> DataFrame:
    """List each `var_name` with its `series` and whether it is `zero_filled` when missing from a total."""
    total_values_sql = ", ".join(
        f"('{name}', 0, '{name}', false)" for name in TOTAL_VARIABLES
    )
    class_variables = classes.selectExpr("""
        stack(2, vclass, 1, 'flow of ' || vclass, dated, vclass || '_s', 2, 'speed of ' || vclass, false)
        AS (var_name, precedence, series, zero_filled)
    """)
    resolved_cols = (
        min_by(name, "precedence").alias(name) for name in ("series", "zero_filled")
    )
    return (
        class_variables.union(classes.sparkSession.sql(f"VALUES {total_values_sql}"))
        .groupBy("var_name")
        .agg(*resolved_cols)
    )


def _summary_struct(series: Column, value: Column) -> Column:
    stats = zip((count(value), F.min(value), F.max(value)), _SUMMARY_AGGREGATORS)
    return struct(series.alias("series"), *(stat.alias(name) for stat, name in stats))


def _class_summaries(flow: Column, speed: Column) -> Column:
    measures = {"flow of ": flow, "speed of ": speed}
    return array(
        *(
            _summary_struct(concat(lit(prefix), "vclass"), value)
            for prefix, value in measures.items()
        )
    )


def summarize_class_sums(sums: DataFrame) -> DataFrame:
    """Compute the layer-wide count and range of each `series` from the output of `aggregate_by_class`.

    Total-level series also include the layer's time span; class-level series include `vclass` and `dated`.
    """
    values = {
        variable: finite_or_null(name) for variable, name in TOTAL_VARIABLES.items()
    }
    values[_CLASSIFIED_SERIES] = when(size("classes") > 0, 0.0)
    total_stats = array(
        *(_summary_struct(lit(name), value) for name, value in values.items())
    )
    is_dated = expr(IS_DATED)
    class_stats = _class_summaries(
        when(is_dated, col("own.flow")), when(is_dated, col("own.speed"))
    )
    per_class = (
        sums.select(*INTERVAL, explode("classes").alias("vclass", "own"))
        .groupBy("vclass")
        .agg(class_stats.alias("summaries"), bool_or(is_dated).alias("dated"))
    )
    overall = dated(sums).agg(total_stats.alias("summaries"), *time_bounds())
    return (
        overall.unionByName(per_class, allowMissingColumns=True)
        .select(inline("summaries"), "*")
        .drop("summaries")
    )


def _summarize_series(traffic_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the count and range of each series before zero filling.

    After a single shuffle, each row is aggregated twice: under its class, and under a null `vclass` for its total.
    """
    partitioned = repartition_by_total_key(dated(traffic_df)).withColumnRenamed(
        "vclass", "own_class"
    )
    exploded = partitioned.withColumn(
        "vclass",
        expr("explode(if(own_class IS NULL, array(NULL), array(NULL, own_class)))"),
    )
    sums = sum_flows(
        exploded,
        [*TOTAL_KEY, "vclass"],
        expr(f"if(count(own_class) > 0, 0D, NULL) AS {_CLASSIFIED_SERIES}"),
    )
    values = finalize_totals(
        sums.withColumn("class_speed", try_divide("speed_flow", "flow"))
    )
    columns = {**TOTAL_VARIABLES, _CLASSIFIED_SERIES: _CLASSIFIED_SERIES}
    total_stats = array(
        *(_summary_struct(lit(series), col(name)) for series, name in columns.items())
    )
    class_stats = _class_summaries(col("vehicles"), col("class_speed"))
    summaries = (
        when(isnull("vclass"), total_stats).otherwise(class_stats).alias("summaries")
    )
    return (
        values.groupBy(*keys, "vclass")
        .agg(summaries)
        .select(*keys, inline("summaries"))
    )


def _zero_filled_range(n_classified: Column) -> list[Column]:
    fill_value = when(col("zero_filled") & (zeroifnull("n_values") < n_classified), 0.0)
    return [
        least("min_value", fill_value).alias("min_value"),
        greatest("max_value", fill_value).alias("max_value"),
    ]


def variable_ranges(summaries: DataFrame, classes: DataFrame) -> DataFrame:
    """Derive `n_values`, `min_value` and `max_value` for each `var_name` from the summaries of all series."""
    n_classified = (
        summaries.filter(col("series") == _CLASSIFIED_SERIES)
        .select("n_values")
        .scalar()
    )
    return (
        _variable_catalog(classes)
        .join(summaries, "series", "left")
        .select(
            "var_name",
            zeroifnull(
                when(col("zero_filled"), n_classified).otherwise(col("n_values"))
            ).alias("n_values"),
            *_zero_filled_range(n_classified),
        )
    )


def global_ranges(traffic_df: DataFrame) -> DataFrame:
    """Return each variable, numbered in name order, with its non-null count and value range across all totals."""
    ranges = variable_ranges(
        checkpoint(_summarize_series(traffic_df, [])), discover_classes(traffic_df)
    )
    return with_row_number(ranges, ["var_name"], "var_no").select(
        "var_name", col("var_no").cast("int"), *_SUMMARY_AGGREGATORS
    )


def _build_request_lookups(requests: DataFrame) -> DataFrame:
    """Expand each request into one series and window per `need`: feature count, value range and zero filling."""
    null_timestamp = lit(None).cast("timestamp")
    request_window = struct("start", "stop")
    scope_window = when(
        col("is_global"), struct(*window_bounds(null_timestamp, null_timestamp))
    ).otherwise(request_window)

    def build_lookup(purpose: str, series: Column, window: Column) -> Column:
        return struct(
            lit(purpose).alias("need"), series.alias("series"), window.alias("window")
        )

    lookup_structs = array(
        build_lookup("size", lit(DEFAULT_VARIABLE), request_window),
        build_lookup("own", col("series"), scope_window),
        build_lookup(
            "filling", when(col("zero_filled"), _CLASSIFIED_SERIES), scope_window
        ),
    )
    lookups = requests.select("question", "zero_filled", inline(lookup_structs)).filter(
        "series IS NOT NULL"
    )
    return lookups.select("*", "window.*").drop("window")


def evaluate_map_requests(requests: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """For each map request, count the totals overlapping its window and compute the range of its variable.

    A missing or invalid bound is treated as unbounded. The `global` scope computes the range over all time.
    Requests are deduplicated and evaluated against per-interval summaries, so they are never joined to the totals.
    """
    request_key = struct(
        *window_bounds(parse_time("start_text"), parse_time("end_text")),
        coalesce("var_name", lit(DEFAULT_VARIABLE)).alias("var_name"),
        col("scope_name").eqNullSafe("global").alias("is_global"),
    )
    keyed_requests = checkpoint(
        requests.select("request_id", request_key.alias("question"))
    )
    distinct_requests = (
        keyed_requests.select("question").distinct().select("question", "question.*")
    )
    lookups = _build_request_lookups(
        join_dimension(
            distinct_requests,
            _variable_catalog(discover_classes(traffic_df)),
            "var_name",
        )
    )
    lookup_stats = aggregate_overlapping(
        lookups, _summarize_series(traffic_df, INTERVAL), _SUMMARY_AGGREGATORS
    )

    def get_stat(purpose: str, stat: str) -> Column:
        return F.max(when(col("need") == purpose, col(stat)))

    results = lookup_stats.groupBy("question", "zero_filled").agg(
        zeroifnull(get_stat("size", "n_values")).alias("feature_count"),
        get_stat("filling", "n_values").alias("n_classed"),
        *(get_stat("own", stat).alias(stat) for stat in _SUMMARY_AGGREGATORS),
    )
    return join_dimension(keyed_requests, results, "question").select(
        "request_id", "feature_count", *_zero_filled_range(col("n_classed"))
    )
