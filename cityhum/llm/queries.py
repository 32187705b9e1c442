"""Queries that run the operators over the full tables in a corpus directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from cityhum.llm import quality
from cityhum.llm.corpus import is_held_out, read_corpus_table
from cityhum.llm.embedding_dedup import find_near_duplicate_vectors
from cityhum.llm.html_extraction import extract_main_text
from cityhum.llm.jaccard_join import JaccardJoin
from cityhum.llm.language_id import identify_languages, train_identifier
from cityhum.llm.mixing import MixTarget, count_words, mix_sources
from cityhum.llm.nearest_neighbours import build_index, search_index
from cityhum.llm.packing import split_into_pieces, pack_pieces
from cityhum.llm.secret_scan import DETECTORS, OWNED, SecretScan
from cityhum.llm.source_divergence import SourceDivergence
from cityhum.llm.token_files import read_token_files, write_token_files
from cityhum.llm.tokenization import tokenize, tokenizer_path
from cityhum.session import materialize, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 2, 0
# Near-uniform source weights, at most two epochs per source, and a budget of 90% of the corpus tokens.
MIX = MixTarget(entropy=0.98, max_epochs=2.0, budget=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, excluding held-out documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_identifier(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours among all embeddings for each one whose id is a multiple of `query_stride`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a near-uniform source mix, with one row per document and epoch giving its position in the read order."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), MIX)
    n_tokens = count_words(col("text")).cast("bigint")
    return mixed.select(
        "doc_id", "source", "epoch", "block_order", n_tokens.alias("n_tokens")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and pack documents into training sequences, returning each piece's checksum and position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        tokenize(docs, tokenizer_path(TOKENIZER), SEQUENCE_END_ID)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to its cluster of near duplicates with the same label, by cosine similarity."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    features = materialize(
        docs.select("doc_id", quality.extract_text_features().alias("statistics"))
    )
    model = quality.train_quality_model(features, labels.filter(~is_held_out()))
    score = quality.quality_score(model, col("statistics"))
    scored = features.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials with counts by kind and verdict, using its source as the owner."""
    scan = SecretScan(
        read_corpus_table(spark, data_dir, "documents"),
        repository="doc_id",
        owner="source",
    )

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan.findings().select(
        "doc_id",
        *(count_secrets("kind", detector.kind) for detector in DETECTORS),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret.kind != OWNED)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's vocabulary divergence from the others in its language, and its overrepresented terms."""
    return SourceDivergence(read_corpus_table(spark, data_dir, "documents")).report()
