"""Shared streaming job infrastructure: input streams, checkpointing and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, arrow_udf, explode, lit
from pyspark.sql.streaming import StreamingQuery

from cityhum.session import configure
from cityhum.sources.partitioned import BatchId, PartitionedTable
from cityhum.sources.tables import SCHEMAS
from cityhum.sources.task_files import open_file


def _read_column_names(path: str) -> list[str]:
    with open_file(path) as file:
        return [name.lower() for name in pq.read_schema(file).names]


def _read_footers(paths: pa.Array) -> pa.Array:
    return pa.array(map(_read_column_names, paths.to_pylist()), pa.list_(pa.string()))


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema.

    Columns missing from any existing file are dropped rather than read as null, so that a job can reject the stream.
    """
    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(input_dir)
    )
    missing_columns = array_except(
        lit(stream.columns), arrow_udf(_read_footers, "array<string>")("path")
    )
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return stream.drop(
        *(
            name
            for (name,) in files.select(explode(missing_columns)).distinct().collect()
        )
    )


class LiveJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    On restart, Spark reruns the unfinished micro-batch with the same batch ID. Each table records the
    batch IDs it has applied, so tables that were already updated skip the batch.
    """

    # Input tables that define the schemas of the job's streams, in the order passed to `start`.
    feeds: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(
        self, name: str, partitioning: str, combine: Callable[[DataFrame], DataFrame]
    ) -> PartitionedTable:
        """Return a partitioned table stored under the job's directory."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", partitioning, combine
        )

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`. By default, process available files and stop.

        Raises ValueError before starting if a stream is missing a required column.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_no: self.apply(
                    batch_df, BatchId("stream", batch_no)
                )
            )
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Validate and clean the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
