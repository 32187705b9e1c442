"""Small test corpora and helpers. All texts are synthetic."""

import random
import uuid
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cityhum.sources.tables import table_path

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "st", "ly", "wh", "ou"],
    "de": ["sch", "ein", "ung", "ch", "ü", "keit", "ge", "ver", "tz", "ä"],
    "es": ["ción", "ñ", "ue", "os", "ll", "ado", "í", "rr", "ez", "ja"],
}
# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34 !!",
    "İstanbul ẞ ǅ 😀 é \x00\x1f",
    "<|endoftext|>",
    "a" * 30_000,
]


def generate_text(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("    \n") for sentence in sentences).strip()


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and types, spread over a few partitions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. IDs default to each text's index."""
    return table(
        spark,
        list(zip(ids or range(len(texts)), texts)),
        doc_id=pa.int64(),
        text=pa.string(),
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `(vec_id, embedding, label)` tuples."""
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def run_sql(sql: str, **tables: DataFrame | str) -> pa.Table:
    """Run SQL in DuckDB. Pass each table as a DataFrame or as the data directory that contains it."""
    connection = duckdb.connect()
    for name, source in tables.items():
        if isinstance(source, str):
            connection.read_parquet(table_path(source, name)).create_view(name)
        else:
            connection.register(name, source.toArrow())
    return connection.sql(sql).to_arrow_table()


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> np.ndarray:
    """Run `action` and return the total shuffle records and bytes written by its jobs."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    action()
    context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # In a long session, the status store evicts skipped stages first. They ran no tasks, so they wrote nothing.
    stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    stages = map(context.statusStore().lastStageAttempt, stage_ids)
    return np.sum(
        [(stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages],
        axis=0,
    )
