"""Whole-file reader for directories of small text files, such as incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.sources.splits import read_pieces, whole_files


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_id`, `file_path` and `file_text` for each file at or under `path`, or no rows if it never existed.

    File IDs follow path order, so a file whose path sorts later is treated as newer. Only the file listing is
    shuffled; each task then opens its own files. For large files, use `read_collections` or `read_csv_table`.
    """
    return read_pieces(whole_files(spark, path)).select(
        "file_id", "file_path", "file_text"
    )
