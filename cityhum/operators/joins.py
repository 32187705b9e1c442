"""Joins that handle data skew from hot keys or dense locations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from cityhum.session import checkpoint_with_count

# A many-to-many join key is salted when its output row count would exceed this number squared.
TILE_ROWS = 2_000
# Ratio of cell widths between consecutive grid levels in `overlap_join`.
_GRID_GROWTH = 4.0


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with few rows per key.

    Spark broadcasts the dimension if it is under the size threshold, and otherwise splits the skewed
    partitions of the shuffle join. Splitting requires both sides to come directly from a shuffle,
    which is not true of a dimension just grouped by the join key. The rebalance hint adds that shuffle.
    """
    return facts.join(dimension.hint("rebalance"), keys, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for this DataFrame's next join. Use when both sides grow with the size of the city.

    Spark estimates size from compressed files, but the broadcast hash table can be dozens of times larger.
    """
    return df.hint("merge")


def balanced_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting skewed keys to balance the output across tasks.

    Spark detects skew by input bytes, so it misses keys whose modest inputs produce billions of pairs.
    These keys are found by counting rows and salted into tiles of about `tile_rows` rows per
    side. Each pair belongs to exactly one tile. Both inputs are read twice.

    Neither side is ever broadcast. Spark's size estimate does not grow when rows are exploded, and a checkpoint
    inherits it, so a multi-gigabyte input can appear small enough to broadcast.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    salt_counts = [
        ceil(col(side) / tile_rows).alias(f"{side}_strips")
        for side in ("left", "right")
    ]
    skewed_keys, n_skewed_keys = checkpoint_with_count(
        key_counts.filter(
            col("left").cast("double") * col("right") > tile_rows**2
        ).select(*keys, *salt_counts)
    )
    if not n_skewed_keys:
        return left.join(disable_broadcast(right), keys)

    salted_keys = [*keys, "left_strip", "right_strip"]
    # An explicit partition count stops Spark from coalescing tiles that are small in bytes.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_other_salts = (
            coalesce(f"{side}_strips", lit(1)) for side in (this_side, other_side)
        )
        salted = df.join(skewed_keys, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts).alias(f"{this_side}_strip"),
            explode(sequence(lit(0), n_other_salts - 1)).alias(f"{other_side}_strip"),
        )
        return salted.repartition(n_partitions, *salted_keys)

    pairs = add_salt(left, "left", "right").join(
        disable_broadcast(add_salt(right, "right", "left")), salted_keys
    )
    return pairs.drop("left_strip", "right_strip")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_ranges: Sequence[tuple[Column, Column]],
    right_ranges: Sequence[tuple[Column, Column]],
    min_cell_size: float,
) -> DataFrame:
    """Join rows whose closed (low, high) ranges overlap on every axis, returning each pair once.

    Time intervals (one axis) or bounding boxes (two axes) of any size are equi-joined on a hierarchical grid.
    A row's base level (`home`) is the finest grid whose cells are at least as wide as its ranges. Each pair
    is matched at the base level of the larger row, in the cell where the overlap starts. As a result, a row
    covers at most two cells per axis and level, and small rows are never paired in large cells.
    The inputs must not share column names, and are read several times.
    """
    cell_cols = [f"cell_{axis}" for axis in range(len(left_ranges))]
    cell_size = min_cell_size * F.pow(_GRID_GROWTH, "grid")

    def with_base_level(
        df: DataFrame, ranges: Sequence[tuple[Column, Column]]
    ) -> DataFrame:
        width = greatest(lit(min_cell_size), *(high - low for low, high in ranges))
        return df.withColumn("home", ceil(log(_GRID_GROWTH, width / min_cell_size)))

    def assign_cells(
        df: DataFrame,
        ranges: Sequence[tuple[Column, Column]],
        is_left: bool,
        other_levels: list[int],
    ) -> DataFrame:
        # When two rows have the same base level, only the right one probes it, to avoid duplicate pairs.
        min_probe_level = col("home") + int(is_left)
        probe_levels = F.filter(
            lit(other_levels).cast("array<bigint>"),
            lambda level: level >= min_probe_level,
        )
        df = df.select(
            "*",
            posexplode(array_prepend(probe_levels, col("home"))).alias("visit", "grid"),
        )
        df = df.withColumn("left_hosts", (col("visit") == 0) == is_left).drop(
            "home", "visit"
        )
        for cell_col, (low, high) in zip(cell_cols, ranges):
            df = df.withColumn(
                cell_col,
                explode(sequence(floor(low / cell_size), floor(high / cell_size))),
            )
        return df

    left = with_base_level(left, left_ranges)
    right = with_base_level(right, right_ranges)
    base_levels = left.selectExpr("home AS left", "NULL AS right").union(
        right.selectExpr("NULL", "home")
    )
    left_levels, right_levels = base_levels.agg(
        collect_set("left"), collect_set("right")
    ).first()
    keys = ["grid", "left_hosts", *cell_cols]
    pairs = balanced_join(
        assign_cells(left, left_ranges, True, right_levels),
        assign_cells(right, right_ranges, False, left_levels),
        keys,
    )
    conditions = []
    for cell_col, (left_low, left_high), (right_low, right_high) in zip(
        cell_cols, left_ranges, right_ranges
    ):
        start = greatest(left_low, right_low)
        conditions.append(
            (start <= least(left_high, right_high))
            & (floor(start / cell_size) == col(cell_col))
        )
    return pairs.filter(
        reduce(lambda acc, condition: acc & condition, conditions)
    ).drop(*keys)
