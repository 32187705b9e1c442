"""Read corpus tables and identify the documents held out from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit

from cityhum.session import configure
from cityhum.sources.tables import table_path

_FOLDS, _HELD_OUT_FOLD = 4, 2
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply `configure` and cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "9m"))
    return configure(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return configure_for_texts(spark).read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 25% evaluation holdout. Null IDs are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % _FOLDS, lit(_HELD_OUT_FOLD))
