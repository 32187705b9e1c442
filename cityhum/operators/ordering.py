"""Order-dependent operators that avoid sorting an entire table, or all rows of a key, in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cityhum.session import checkpoint

# `monotonically_increasing_id` stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row number in the given order as `output_col`.

    Rows are range-partitioned, sorted in parallel and numbered within each partition. Only one count per
    partition is collected to the driver, to compute the global offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % (1 << _POSITION_BITS)
    )


def assign_range_blocks(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by key and order, and add the partition ID as `block` for `with_running_aggregates`.

    Range boundaries are sampled from the data, so blocks are similar in size even when it is skewed towards
    one key or one hour. There are no more blocks than shuffle partitions.
    """
    return checkpoint(
        df.repartitionByRange(key, *order).withColumn("block", spark_partition_id())
    )


def with_running_aggregates(
    blocks: DataFrame,
    key: str,
    order: Sequence[Column | str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over the preceding rows of each non-null key.

    The input must come from `assign_range_blocks` with the same key and order. Each block is scanned
    independently, then combined with the aggregates carried over from preceding blocks. At most one key per
    block continues from a preceding block, so the carry-over table is small enough to broadcast.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    carry = struct(
        *(
            agg_fn(name).over(preceding_blocks).alias(name)
            for name, agg_fn, _ in agg_specs
        )
    )
    carry_df = (
        blocks.groupBy(key, "block")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs))
        .select(
            key,
            "block",
            when(count("*").over(preceding_blocks) > 0, carry).alias("carry"),
        )
        .filter("carry IS NOT NULL")
    )

    def merge_carry(name: str, local_agg: Column) -> Column:
        prior_agg = col("carry")[name]
        return (
            zeroifnull(prior_agg) + zeroifnull(local_agg)
            if name in sums
            else greatest(prior_agg, local_agg)
        )

    running_cols = {
        name: merge_carry(name, agg_fn(value).over(preceding_rows))
        for name, agg_fn, value in agg_specs
    }
    return (
        blocks.join(broadcast(carry_df), [key, "block"], "left")
        .withColumns(running_cols)
        .drop("carry")
    )
