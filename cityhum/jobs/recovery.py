"""Recover incoming rows with non-ISO timestamps using caller-supplied fallback formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from cityhum.functions.times import parse_time, parse_with_layouts
from cityhum.operators.rows import column, compute_once, require_columns
from cityhum.session import checkpoint, run_in_parallel
from cityhum.sources.outputs import publish_parquet


def recover_times(
    raw_df: DataFrame,
    formats: Sequence[str],
    output_dir: str,
    name: str,
    begin_col: str = "begin_text",
    end_col: str = "end_text",
) -> DataFrame:
    """Reparse rows with a missing or invalid timestamp, trying ISO and then `formats` in order for each value.

    If both timestamps parse, the full row is written with ISO timestamps to `recovered/<name>.parquet`, which the
    preparation jobs accept as input. Otherwise it is written unchanged to `quarantine/<name>.parquet`. Return each
    reparsed row's `row_no`, timestamps, matched format indices (0 for ISO, `formats` from 1) and `recovered` flag.
    """
    require_columns(raw_df, ["row_no", begin_col, end_col], f"The table {name}")
    invalid_df = raw_df.filter(
        parse_time(column(begin_col)).isNull() | parse_time(column(end_col)).isNull()
    )
    nested_df = invalid_df.select(
        struct("*").alias("row"),
        column(begin_col).alias("begin"),
        column(end_col).alias("end"),
    )
    parse_exprs = {
        field: parse_with_layouts(col(field), formats) for field in ("begin", "end")
    }
    parsed_df = checkpoint(
        compute_once(nested_df, parse_exprs).withColumn(
            "recovered", isnotnull("begin") & isnotnull("end")
        )
    )

    iso_columns = {
        begin_col: col("begin.time").cast("string"),
        end_col: col("end.time").cast("string"),
    }
    recovered_df = parsed_df.filter("recovered").select(
        *(iso_columns.get(c, col("row")[c]).alias(c) for c in raw_df.columns)
    )
    run_in_parallel(
        raw_df.sparkSession,
        lambda: publish_parquet(recovered_df, f"{output_dir}/recovered/{name}.parquet"),
        lambda: publish_parquet(
            parsed_df.filter("NOT recovered").select("row.*"),
            f"{output_dir}/quarantine/{name}.parquet",
        ),
    )
    return parsed_df.selectExpr(
        "row.row_no",
        *(f"`{field}`.time AS {field}_at" for field in parse_exprs),
        *(f"`{field}`.layout AS {field}_layout" for field in parse_exprs),
        "recovered",
    )
