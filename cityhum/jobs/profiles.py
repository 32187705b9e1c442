"""Profile Parquet tables: row count, column names and a preview of the first rows."""

from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cityhum.functions.geojson import object_json
from cityhum.operators.rows import column
from cityhum.session import checkpoint_with_metric, run_in_parallel

_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "readable": pa.bool_(),
        "row_count": pa.int64(),
        "column_names": pa.string(),
        "preview_rows": pa.int32(),
        "preview": pa.string(),
        "error_text": pa.string(),
    }
)


def _profile_table(spark: SparkSession, path: str, n_preview: int) -> dict:
    """Count rows per file without reading any columns, then scan only the first non-empty files for the preview."""
    df = spark.read.parquet(path)
    file_counts_df, row_count = checkpoint_with_metric(
        df.groupBy("_metadata.file_path").count(), F.sum("count")
    )
    preview_files = [
        row.file_path for row in file_counts_df.orderBy("file_path").take(n_preview)
    ]
    preview_rows = (
        df.filter(
            col("_metadata.file_path").isin(preview_files)
            & (col("_metadata.row_index") < n_preview)
        )
        .orderBy("_metadata.file_path", "_metadata.row_index")
        .select(object_json({name: column(name) for name in df.columns}))
        .take(n_preview)
    )
    return {
        "row_count": row_count or 0,
        "column_names": ",".join(df.columns),
        "preview_rows": len(preview_rows),
        "preview": "\n".join(row_json for (row_json,) in preview_rows),
    }


def _try_profile_table(
    spark: SparkSession, name: str, path: str, n_preview: int
) -> dict:
    try:
        return {
            "table_name": name,
            "readable": True,
            **_profile_table(spark, path, n_preview),
        }
    except PySparkException as error:
        reason = str(error)
    except Py4JJavaError as error:
        reason = error.java_exception.toString()
    return {"table_name": name, "readable": False, "error_text": reason.splitlines()[0]}


def profile_tables(
    spark: SparkSession, paths: dict[str, str], n_preview: int = 5
) -> DataFrame:
    """Return one profile row per table, with a JSON Lines preview, or an `error_text` if the table is unreadable."""
    profiles = run_in_parallel(
        spark,
        *(
            partial(_try_profile_table, spark, name, path, n_preview)
            for name, path in paths.items()
        )
    )
    return spark.createDataFrame(pa.Table.from_pylist(profiles, _REPORT_SCHEMA))
