"""Build packed training sequences from raw documents: filter by quality and language, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages process texts
of any length without truncation, accept nulls in any column, and return an empty result for empty input. All
but the last return full rows, passing extra columns through unchanged regardless of their names.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32, expr

from cityhum.llm.corpus import configure_for_texts, is_held_out, read_corpus_table
from cityhum.llm.jaccard_join import JaccardJoin
from cityhum.llm.language_id import identify_languages, train_identifier
from cityhum.llm.mixing import mix_sources
from cityhum.llm.packing import split_into_pieces, pack_pieces, reading_order
from cityhum.llm.quality import keep_good_documents, train_on_texts
from cityhum.llm.queries import MIX, SEQUENCE_END_ID, TOKENIZER
from cityhum.llm.texts import wrap
from cityhum.llm.tokenization import tokenize, tokenizer_path
from cityhum.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labelled corpus, including those with no letters."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return keep_good_documents(
        docs, train_on_texts(corpus, labels.filter(~is_held_out()))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages. A null `lang` is allowed."""
    configure_for_texts(spark)
    predictions = identify_languages(
        wrap(docs, text=col("text")), train_identifier(docs.filter(~is_held_out()))
    )
    return predictions.filter("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID per cluster and one copy of any repeated row."""
    configure_for_texts(spark)
    return JaccardJoin(docs).deduplicated()


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row each time a document is sampled.

    Ties are broken by a hash of ID and text. Duplicate rows are kept or dropped together.
    """
    configure_for_texts(spark)
    input_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    return mix_sources(wrap(docs, **input_columns), MIX).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token `ids`, its position in a sequence and that sequence's `reading_order`.

    A repeated document is tokenised once and packed once per `epoch`, separately from its other copies.
    Pieces of equal length are ordered by a hash.
    """
    configure_for_texts(spark)
    unique_docs = docs.groupBy("doc_id", "text").agg(count("*").alias("n_reads"))
    pieces = split_into_pieces(
        tokenize(unique_docs, tokenizer_path(TOKENIZER), SEQUENCE_END_ID, ["n_reads"]),
        keep=["n_reads"],
    )
    epoch_pieces = pieces.withColumn(
        "epoch", expr("explode(sequence(0, int(n_reads) - 1))")
    ).drop("n_reads")
    position_columns = "sequence_id", "offset", "epoch", reading_order()
    return pack_pieces(epoch_pieces, epochs=math.ceil(MIX.max_epochs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *position_columns,
        "ids"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_target),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
