"""Clean and deduplicate raw per-building sound levels.

- The *current* reading for a building and interval is the last one delivered with valid timestamps. It replaces
  earlier versions entirely, even if its levels are null or its timestamps are formatted differently.
- A current reading is *usable* if it has a building key and a level, and ends after it begins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    first,
    lag,
    max_by,
    min_by,
    struct,
)

from cityhum.functions.numbers import sum_or_zero
from cityhum.functions.times import SECOND, to_micros
from cityhum.operators.joins import join_dimension
from cityhum.operators.ordering import assign_range_blocks
from cityhum.operators.rows import (
    column,
    compute_once,
    keep_last,
    read_number,
    read_time,
    require_columns,
)
from cityhum.operators.traffic import INTERVAL, IS_DATED, dated

READING_KEY = ["pk", *INTERVAL]
LEVELS = ("lden", "laeq")

# Revisions of a reading are compared in chunks of this many row numbers.
_REVISION_CHUNK_ROWS = 2**18


def clean_noise(
    raw: DataFrame,
    measures: Sequence[str] = LEVELS,
    key_col: str = "pk",
    begin_col: str = "begin_text",
    end_col: str = "end_text",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse raw rows into `row_no`, `pk`, UTC `begin_at` and `end_at`, and `measures`. Invalid values become null.

    `time_formats` is passed to `read_time`. Raises a ValueError listing any missing columns.
    """
    require_columns(
        raw, ["row_no", key_col, begin_col, end_col, *measures], "The noise table"
    )
    timestamps = {
        target: read_time(raw, source, time_formats).cast("timestamp")
        for target, source in zip(INTERVAL, (begin_col, end_col))
    }
    levels = (read_number(raw, name).alias(name) for name in measures)
    return compute_once(raw, timestamps).select(
        "row_no", column(key_col).alias("pk"), *INTERVAL, *levels
    )


def current_readings(rows: DataFrame) -> DataFrame:
    """Keep the latest cleaned row with valid timestamps per building and interval. A null `pk` is a regular key."""
    return keep_last(dated(rows), READING_KEY)


def usable_readings(readings: DataFrame, level_col: str = "laeq") -> DataFrame:
    """Filter current readings to those that can be averaged, and add their duration in `seconds`."""
    usable = readings.filter(
        expr("pk IS NOT NULL AND end_at > begin_at") & col(level_col).isNotNull()
    )
    return usable.withColumn(
        "seconds", (to_micros("end_at") - to_micros("begin_at")) / SECOND
    )


def with_string_key(rows: DataFrame) -> DataFrame:
    """Cast `pk` to string, the join key type used by layers: the number 12 matches `12`, but `12.0` does not."""
    return rows.withColumn("pk", col("pk").cast("string"))


def join_buildings(readings: DataFrame, current_buildings: DataFrame) -> DataFrame:
    """Left join building attributes to readings on `pk`."""
    return join_dimension(
        with_string_key(readings),
        with_string_key(current_buildings.drop("row_no")),
        "pk",
    )


def join_buildings_sorted(
    readings: DataFrame, current_buildings: DataFrame
) -> DataFrame:
    """Like `join_buildings`, but sorted by string key, begin and end, without shuffling a footprint per reading.

    Readings are range-partitioned first. Each building is then sent once to every range containing its readings,
    where it sorts ahead of them and its attributes are forward-filled.
    """
    blocks = assign_range_blocks(with_string_key(readings), "pk", INTERVAL)
    attributes = struct(*current_buildings.drop("row_no", "pk").columns).alias(
        "building"
    )
    buildings = with_string_key(current_buildings).select("pk", attributes)
    block_buildings = join_dimension(
        blocks.select("block", "pk").distinct(), buildings, "pk", "inner"
    )
    fill_window = (
        Window.partitionBy("block", "pk")
        .orderBy(*INTERVAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.unionByName(block_buildings, allowMissingColumns=True)
        .repartitionById(
            int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
        )
        .withColumn("building", first("building").over(fill_window))
        .filter(IS_DATED)
        .select(*map(column, readings.columns), "building.*")
    )


def reconcile_row_counts(rows: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return one row counting cleaned rows as invalid, replaced or retained, with building counts and the time range."""
    per_reading = rows.groupBy(READING_KEY).count().withColumn("valid", expr(IS_DATED))
    per_building = per_reading.groupBy("pk").agg(
        F.sum("count").alias("raw_rows"),
        expr("sum(count) FILTER (WHERE NOT valid) AS invalid_rows"),
        expr("sum(count - 1) FILTER (WHERE valid) AS replaced_rows"),
        count_if("valid").alias("layer_rows"),
        expr("min(begin_at) FILTER (WHERE valid) AS begin_at"),
        expr("max(end_at) FILTER (WHERE valid) AS end_at"),
    )
    known_buildings = buildings.groupBy("pk").agg(count("*").alias("building_rows"))
    return per_building.join(known_buildings, "pk", "left").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("raw_rows", "invalid_rows", "replaced_rows", "layer_rows")
        ),
        expr("count(pk) FILTER (WHERE layer_rows > 0) AS n_buildings"),
        expr(
            "count(pk) FILTER (WHERE layer_rows > 0 AND building_rows IS NULL) AS unknown_buildings"
        ),
        F.min("begin_at").alias("min_begin"),
        F.max("end_at").alias("max_end"),
    )


def _merge_histories(histories: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge a reading's consecutive revision histories, counting a change where `first` differs from the prior `last`."""
    previous_last = lag("last").over(Window.partitionBy(keys).orderBy(order))
    return (
        histories.withColumn("differs", previous_last != col("first"))
        .groupBy(keys)
        .agg(
            F.sum("n_versions").alias("n_versions"),
            (F.sum("n_changes") + count_if("differs")).alias("n_changes"),
            min_by("first", order).alias("first"),
            max_by("last", order).alias("last"),
            bool_or("had_level").alias("had_level"),
        )
    )


def summarize_revisions(
    rows: DataFrame, chunk_size: int = _REVISION_CHUNK_ROWS
) -> DataFrame:
    """For readings delivered more than once, count the changes and flag levels that were overwritten with null.

    Versions are first compared within chunks of row numbers, so a reading with very many versions
    is not sorted in a single task.
    """
    versions = dated(rows).selectExpr(
        *READING_KEY,
        "row_no",
        f"row_no DIV {chunk_size} AS stretch",
        "1 AS n_versions",
        "0 AS n_changes",
        "struct(lden, laeq) AS first",
        "struct(lden, laeq) AS last",
        "laeq IS NOT NULL AS had_level",
    )
    chunk_histories = _merge_histories(versions, [*READING_KEY, "stretch"], "row_no")
    histories = _merge_histories(chunk_histories, READING_KEY, "stretch")
    return histories.filter("n_versions > 1").selectExpr(
        *READING_KEY,
        "n_versions",
        "first.laeq AS first_laeq",
        "last.laeq AS last_laeq",
        "n_changes",
        "had_level AND last.laeq IS NULL AS lost_value",
    )
