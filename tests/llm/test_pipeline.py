"""Stage-by-stage tests of the corpus pipeline on the sample corpus plus injected test documents."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from cityhum.session import materialize
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    texts = dict(collect_sorted_rows(sample_df, "doc_id", "text"))
    original_id = min(
        doc_id
        for doc_id, quality in labels.items()
        if quality and len(texts[doc_id]) > 2_000
    )
    text = texts[original_id]
    # Inject corrupted and duplicate versions of one high-quality document.
    cyrillic_text = text.translate(
        {codepoint: codepoint + 975 for codepoint in [*range(65, 91), *range(97, 123)]}
    )
    injected_texts = {
        10_001: text.upper().replace(" ", "!! "),
        10_002: cyrillic_text,
        10_003: text,
        10_004: f"{text} Fin.",
    }
    rows = [*injected_texts.items(), (original_id, text), (10_005, None), (None, "")]
    docs = sample_df.union(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows], sample_df.schema
        )
    )
    docs = docs.withColumns(
        {
            name: lit("mine")
            for name in ("score", "rejected", "epoch", "row", "key", "length")
        }
    )

    ids_by_stage, input_columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, sample_dir))
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.filter("piece = 0") if name == "packing" else docs, "doc_id"
            )
        ]

    high_quality_ids = {doc_id for doc_id, quality in labels.items() if quality}
    assert injected_texts.keys() & ids_by_stage["quality"] == {10_002, 10_003, 10_004}
    assert not (labels.keys() - high_quality_ids) & set(ids_by_stage["quality"])
    assert {*injected_texts, 10_005, None} & set(ids_by_stage["language"]) == {
        10_003,
        10_004,
    }
    assert len(high_quality_ids - set(ids_by_stage["language"])) <= 0.01 * len(
        high_quality_ids
    )
    assert not injected_texts.keys() & ids_by_stage["near_duplicates"]
    assert len({texts[doc_id] for doc_id in ids_by_stage["near_duplicates"]}) == len(
        ids_by_stage["near_duplicates"]
    )
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_all_stages_handle_very_long_texts_and_ties(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    high_quality_df = sample_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    long_text = "\n".join(
        text
        for (text,) in collect_sorted_rows(
            high_quality_df.filter("lang = 'en'").select("text").distinct()
        )[::2]
    )
    assert len(long_text) > 300_000
    # Add two identical texts, which tie in every stage, to a source small enough to avoid downsampling.
    rows = [
        (doc_id, long_text, "en", "rare", len(long_text)) for doc_id in (10_002, 10_001)
    ]
    docs = sample_df.withColumn("source", lit("common")).union(
        spark.createDataFrame(rows, sample_df.schema)
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in docs.filter("doc_id > 10000").collect()
            if row.text == long_text
        )
    injected_ids = [10_001, 10_002]
    assert ids_by_stage == {
        "quality": injected_ids,
        "language": injected_ids,
        "near_duplicates": [10_001],
        "mixing": [10_001] * 2,
    }

    pieces = corpus_pipeline.pack_sequences(
        spark, docs.union(docs.filter("doc_id < 300")), sample_dir
    ).collect()
    assert len({(row.doc_id, row.epoch, row.piece) for row in pieces}) == len(pieces)
    assert len({(row.doc_id, row.sequence_id) for row in pieces}) == len(pieces)
    assert {row.epoch for row in pieces if row.doc_id == 10_001} == {0, 1}
    sequence_ids = dict.fromkeys(
        row.sequence_id for row in sorted(pieces, key=lambda row: row.reading_order)
    )
    assert list(sequence_ids) != sorted(sequence_ids) == list(range(len(sequence_ids)))
    next_offsets = dict.fromkeys(sequence_ids, 0)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == next_offsets[row.sequence_id] <= 2048 - row.length
        next_offsets[row.sequence_id] += row.length


def test_empty_corpus_produces_no_pieces(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.schema(pq.read_schema(f"{sample_dir}/{name}")).empty_table(),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
