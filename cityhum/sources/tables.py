"""Input tables and their schemas. Each is stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cityhum.session import tune_partition_sizes
from cityhum.sources import filesystem

SCHEMAS = {
    "traffic_counts": (
        "road_id string, begin_at timestamp_ntz, end_at timestamp_ntz, vclass string, "
        "entered double, exited double, speed double, speed_relative double"
    ),
    "traffic_uploads": (
        "row_no bigint, road_id string, begin_text string, end_text string, vclass string, "
        "entered string, exited string, speed string, speed_relative string"
    ),
    "roads": "row_no bigint, road_id string, geom binary",
    "buildings": "row_no bigint, pk bigint, height double, pop double, geom binary",
    "building_updates": "row_no bigint, pk bigint, height double, pop double, geom binary, epsg int",
    "noise_readings": (
        "row_no bigint, pk bigint, begin_text string, end_text string, "
        "lden double, laeq double, lamax double, remark string"
    ),
    "noise_files": "file_id bigint, file_path string, file_text string",
    "layer_files": "file_id bigint, file_path string, file_text string",
    "map_requests": "request_id bigint, start_text string, end_text string, var_name string, scope_name string",
}

# Tables in this size range benefit from parallelism, but are too small to get one input split per core.
_SPREAD_BYTES = (128 * 2**10, 256 * 2**20)
# Tables up to this size are too small to justify a row count job.
_UNCOUNTED_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tune_partitions_for_scan(df: DataFrame, path: str) -> DataFrame:
    """Tune the session's partition sizes for `df`, a scan of the Parquet table at `path`, and return it unchanged.

    Counting the rows reads only the Parquet footers.
    """
    n_bytes = filesystem.total_size(df.sparkSession, path)
    if n_bytes > _UNCOUNTED_BYTES:
        tune_partition_sizes(df.sparkSession, df.count(), n_bytes)
    return df


def repartition_if_small(df: DataFrame, path: str, unique_key: str) -> DataFrame:
    """Repartition a small input so that expensive parsing uses all cores.

    A larger input is returned unchanged, since its splits already provide enough parallelism without a shuffle.
    """
    spark = df.sparkSession
    min_bytes, max_bytes = _SPREAD_BYTES
    if min_bytes < filesystem.total_size(spark, path) < max_bytes:
        return df.repartition(spark.sparkContext.defaultParallelism, unique_key)
    return df
