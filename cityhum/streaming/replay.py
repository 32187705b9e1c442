"""Replay archived tables through a streaming job to bootstrap its state or validate it against the batch result."""

from functools import partial

from pyspark.sql import DataFrame

from cityhum.session import run_in_parallel, new_scratch_path
from cityhum.sources.tables import tune_partitions_for_scan, table_path
from cityhum.streaming.job import LiveJob, read_parquet_stream

# Chunks of this many consecutive rows are assigned to batches round-robin, so that most rows arrive late.
_RUN_ROWS = 128


def replay(job: LiveJob, data_dir: str, n_batches: int = 3) -> LiveJob:
    """Replay a complete, unmodified copy of the job's input tables, split into `n_batches` batches.

    The job starts and stops once per batch, as it would under a scheduler, so every
    batch after the first resumes from the checkpoint.
    """
    spark = job.spark
    input_dir = new_scratch_path(spark, "replay")
    paths = {table: table_path(data_dir, table) for table in job.feeds}
    source_dfs = {
        table: tune_partitions_for_scan(spark.read.parquet(path), path)
        for table, path in paths.items()
    }

    def stage_batch(table: str, batch_no: int) -> DataFrame:
        batch_df = source_dfs[table].filter(
            f"monotonically_increasing_id() DIV {_RUN_ROWS} % {n_batches} = {batch_no}"
        )
        batch_df.write.parquet(f"{input_dir}/{table}", mode="append")
        return read_parquet_stream(spark, f"{input_dir}/{table}", table)

    for batch_no in range(n_batches):
        streams = run_in_parallel(
            spark, *(partial(stage_batch, table, batch_no) for table in job.feeds)
        )
        job.start(*streams).awaitTermination()
    return job
