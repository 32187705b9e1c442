"""Spreadsheet-compatible CSV exports that round-trip without loss."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnan, lit, nullif, struct, to_csv, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from cityhum.functions.csv_text import BYTE_ORDER_MARK
from cityhum.operators.rows import column
from cityhum.sources import filesystem
from cityhum.sources.joined_files import Envelope, publish_joined
from cityhum.sources.outputs import publishing, require_output_path

# Well under a worksheet's row limit. Also bounds the size of a read task, since multiline CSV is not splittable.
ROWS_PER_FILE = 100_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def _empty_string_to_null(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return when(~isnan(value), value)
    return nullif(value, lit("")) if isinstance(field.dataType, StringType) else value


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> dict:
    """Replace the export at `path`, and return its `folder` and `row_count`, which `_report.json` there keeps.

    Every file starts with a UTF-8 byte order mark and a header. Null, NaN and empty text become empty fields.
    """
    observation = Observation()
    # Spark has no encoding that writes a UTF-8 BOM, so prepend it to the first column name.
    column_names = [BYTE_ORDER_MARK + df.columns[0], *df.columns[1:]]
    cleaned_df = df.select(*map(_empty_string_to_null, df.schema)).toDF(*column_names)
    writer = cleaned_df.observe(observation, count("*").alias("row_count")).write
    with publishing(df.sparkSession, path) as staging_dir:
        writer.options(
            maxRecordsPerFile=rows_per_file, **_DIALECT, **_TIME_FORMATS
        ).csv(staging_dir)
        report = {"folder": path, **observation.get}
        filesystem.create_text(
            df.sparkSession, staging_dir, "_report.json", json.dumps(report)
        )
    return report


def write_csv_file(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Like `write_csv`, but write a single file of any size. Sorts by the `order` columns, then drops them."""
    df = df.orderBy(*order).drop(*order) if order else df
    record = to_csv(
        struct(*map(_empty_string_to_null, df.schema)), _DIALECT | _TIME_FORMATS
    )
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    publish_joined(
        df.select(record),
        path,
        Envelope(f"{BYTE_ORDER_MARK}{header}\n".encode(), b"\n", b"\n"),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a `write_csv` export using its original schema."""
    return spark.read.options(multiLine=True, mode="FAILFAST", **_DIALECT).csv(
        require_output_path(spark, path), schema
    )
