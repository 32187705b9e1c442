"""Split pairwise comparisons within groups of any size into bounded tiles, and label connected components."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cityhum.operators.components import with_components
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize


def deal_into_tiles(
    members: DataFrame,
    group: list[str],
    weight: Column,
    strip_weight: int,
    is_open: Column | None = None,
) -> DataFrame:
    """Replicate each member, keyed by `node`, to the tiles where it is compared with the rest of its group.

    Each group is hash-partitioned into strips weighing about `strip_weight`. A tile is a pair of strips with
    `left` <= `right`, and each replica records its own `strip`. Two members appear as the two sides of exactly
    one tile, unless `is_open` is false for both: those pairs need no comparison and are skipped.
    """
    is_open = lit(True) if is_open is None else is_open
    group_sizes = members.groupBy(*group).agg(
        count("*").alias("n_members"),
        count_if(is_open).alias("n_open"),
        ceil(F.sum(when(is_open, weight).otherwise(0)) / strip_weight).alias(
            "open_strips"
        ),
        ceil(F.sum(when(~is_open, weight).otherwise(0)) / strip_weight).alias(
            "closed_strips"
        ),
    )
    node_hash = xxhash64("node")
    open_strips = col("open_strips")
    closed_strips = col("closed_strips")
    strip = when(is_open, pmod(node_hash, open_strips)).otherwise(
        open_strips + pmod(node_hash, closed_strips)
    )
    partner_strips = sequence(
        lit(0), open_strips + when(is_open, closed_strips).otherwise(0) - 1
    )
    return (
        join_dimension(
            members, group_sizes.filter("n_members > 1 AND n_open > 0"), group, "inner"
        )
        .select(
            *members.columns,
            "n_open",
            strip.alias("strip"),
            explode(partner_strips).alias("partner")
        )
        .filter("strip != partner OR n_open > 1")
        .withColumns(
            {"left": least("strip", "partner"), "right": greatest("strip", "partner")}
        )
        .drop("n_open", "partner")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply an expensive function to bounded groups, repartitioning so Spark does not coalesce small partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each `node`'s connected `component` from edges (`a`, `b`), and its minimum `first_id` as `component_id`."""
    labelled = materialize(with_components(nodes, edges))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(labelled, component_ids, "component")
