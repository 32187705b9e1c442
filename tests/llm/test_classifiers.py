"""Tests for language identification and the quality classifier, using reference formulas and held-out texts."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cityhum.llm import queries
from cityhum.llm.kneser_ney import (
    CharacterModels,
    estimate_models,
    extract_ngrams,
    iter_ngram_chunks,
)
from cityhum.llm.language_id import identify_languages, train_identifier
from cityhum.llm.quality import (
    fit_from_moments,
    keep_good_documents,
    extract_text_features,
    quality_score,
    train_quality_model,
)
from cityhum.llm.text_statistics import PROSE_RATIOS, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Text corruptions, keyed by the statistic each one should increase.
TEXT_CORRUPTIONS = {
    "symbols": lambda text: text.replace(" ", "#$% "),
    "capital_letters": str.upper,
    "doubled_words": lambda text: " ".join(
        word for word in text.split()[:4] for _ in range(30)
    ),
    "repeated_lines": lambda text: "\n".join([text[:40]] * 25),
    "digits": lambda text: " ".join(
        str(zlib.crc32(word.encode())) for word in text.split()
    ),
}


def encode_ngrams(*ngrams: str) -> np.ndarray:
    return np.array([[*map(ord, ngram)] for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 20 + seed, lang))
        for lang in SYLLABLES
        for seed in range(120)
    ]
    edge_case_rows = [
        (None, generate_text(0)),
        ("digits", "123"),
        *(("en", text) for text in EDGE_CASE_TEXTS[:5]),
    ]
    return table(spark, rows + edge_case_rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled)


def plain_grams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_probabilities(counts: Counter, ngrams: list[str]) -> list[float]:
    """Compute n-gram probabilities with textbook interpolated Kneser-Ney smoothing."""
    if not ngrams[0]:
        return [2**-16] * len(ngrams)
    lower_order_probs = reference_probabilities(
        Counter(ngram[1:] for ngram in counts), [ngram[1:] for ngram in ngrams]
    )
    count_of_counts = Counter(counts.values())
    context_totals = Counter()
    n_successors = Counter(ngram[:-1] for ngram in counts)
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
    )
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
    return [
        (
            (max(counts[ngram] - discount, 0) + discount * n_successors[ngram[:-1]] * p)
            / context_totals[ngram[:-1]]
            if context_totals[ngram[:-1]]
            else p
        )
        for ngram, p in zip(ngrams, lower_order_probs)
    ]


def test_ngram_extraction_lowercases_and_collapses_non_letters():
    ngrams = extract_ngrams(["Ab,  É1", "", "7", "b"], 3)
    decoded = ["".join(map(chr, ngrams.distinct[index])) for index in ngrams.indices]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  b", " b "]
    assert ngrams.offsets.tolist() == [0, 5, 5, 5, 7]


@pytest.mark.parametrize("size", [1, 2, 7])
def test_chunked_ngrams_match_reference(size):
    texts = [generate_text(0, 30), "", "Ab,   12 É"]
    decoded = [[], [], []]
    for chunk in iter_ngram_chunks(texts, 4, size):
        for text_ngrams, indices in zip(
            decoded, np.split(chunk.indices, chunk.offsets[1:-1])
        ):
            text_ngrams += [
                "".join(map(chr, chunk.distinct[index])) for index in indices
            ]
    assert decoded == list(map(plain_grams, texts))


def test_smoothing_matches_hand_computed_probabilities(spark, tmp_path):
    rows = [
        (0, ngram.encode("utf-32-le"), count)
        for ngram, count in {"ab": 3, "cb": 1, "ac": 1}.items()
    ]
    counts_df = table(spark, rows, model=pa.int32(), gram=pa.binary(), count=pa.int64())
    models = CharacterModels(
        estimate_models(counts_df, 1, str(tmp_path), shard_entries=1)
    )
    # The discounts are 3/5 for bigrams and 1/3 for unigrams. The continuation counts are 2 for b and 1 for c.
    unigram_prob = (2 - 1 / 3) / 3 + (2 / 9) / 2**16
    expected = [(3 - 0.6) / 4 + 0.3 * unigram_prob, unigram_prob, 0.3 * (2 / 9) / 2**16]
    assert models.probabilities(encode_ngrams("ab", "zb", "az"))[0] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("context", [" th", "ing", "qqq"])
def test_conditional_probabilities_sum_to_one(identifier, context):
    continuations = encode_ngrams(
        *(context + chr(code_point) for code_point in range(1, 2**16 + 1))
    )
    assert CharacterModels(identifier.stored).probabilities(continuations).sum(
        axis=1
    ) == pytest.approx([1, 1, 1])


def test_cross_entropies_and_statistics_are_independent_of_batching(identifier):
    texts = [
        generate_text(1),
        *(text or "" for text in EDGE_CASE_TEXTS),
        "b b",
        "b b",
        generate_text(2),
    ]
    models = CharacterModels(identifier.stored)
    unbatched_entropies = np.vstack(
        [models.cross_entropies([text], 4)[0] for text in texts]
    )
    assert np.allclose(unbatched_entropies, models.cross_entropies(texts, 4)[0])
    unbatched_statistics = [compute_text_statistics(pa.array([text])) for text in texts]
    assert np.allclose(
        np.vstack(unbatched_statistics), compute_text_statistics(pa.array(texts))
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    known_rows = [
        (lang, generate_text(seed, seed % 40 + 3, lang))
        for lang in SYLLABLES
        for seed in range(500, 560)
    ]
    known_rows += [
        known_rows[0],
        ("de", generate_text(1, 50, "en") + generate_text(1, 40_000, "de")),
    ]
    # Synthetic texts that match none of the training languages.
    unknown_texts = [
        "Съешь же ещё этих мягких булок.",
        "".join(random.Random(0).choices("abcdefghiklmnopqrstuvw ", k=400)),
    ]
    rows = [
        *known_rows,
        *(("other", text) for text in unknown_texts),
        *(("und", text) for text in (None, "", " 12 !", "\u0301")),
    ]
    assert identifier.languages == ["de", "en", "es"]
    docs_df = table(spark, rows, row=pa.string(), text=pa.string()).withColumn(
        "Score", lit("old")
    )
    identified_df = identify_languages(docs_df, identifier)
    assert identified_df.columns == ["row", "text", "lang_pred", "score", "rejected"]
    for expected_lang, _, lang_pred, score, rejected in identified_df.collect():
        if expected_lang == "other":
            assert rejected and lang_pred in SYLLABLES and score < 0.5
        else:
            assert (lang_pred, rejected) == (expected_lang, expected_lang == "und")
            assert score == 0 if expected_lang == "und" else 0.5 < score <= 1


def test_predictions_match_reference_when_shards_exceed_memory_limit(spark):
    # A synthetic alphabet of 3,000 mostly rare characters, plus two languages with identical training text.
    alphabet = [chr(0x4E00 + offset) for offset in range(3_000)]
    large_alphabet_text = "".join(
        alphabet
        + random.Random(0).choices(
            alphabet, [1 / rank for rank in range(1, 3_001)], k=9_000
        )
    )
    training_texts = {
        "de": generate_text(0, 900, "de"),
        "en": generate_text(0, 900),
        "twin": generate_text(0, 900),
        "wide": large_alphabet_text,
    }
    training_df = table(
        spark, list(training_texts.items()), lang=pa.string(), text=pa.string()
    )
    identifier = train_identifier(training_df, shard_entries=5_000)
    assert len(identifier.stored.shard_sizes) > 3

    texts = [
        generate_text(5, 40, "de"),
        generate_text(5, 40),
        "".join(reversed(alphabet)),
    ]
    counts_per_lang = [Counter(plain_grams(text)) for text in training_texts.values()]
    expected = [
        [
            -np.log(reference_probabilities(counts, plain_grams(text))).mean()
            for counts in counts_per_lang
        ]
        for text in texts
    ]
    entropies, _ = CharacterModels(
        identifier.stored, memory_bytes=200_000
    ).cross_entropies(texts, 4)
    assert entropies == pytest.approx(np.array(expected), rel=1e-6)
    predicted = collect_sorted_rows(
        identify_languages(documents(spark, texts), identifier), "doc_id", "lang_pred"
    )
    assert predicted == [(0, "de"), (1, "en"), (2, "wide")]


def test_language_is_undetermined_without_training_data(spark, labelled):
    identified_df = identify_languages(
        documents(spark, ["word", None]), train_identifier(labelled.limit(0))
    )
    assert collect_sorted_rows(identified_df.drop("text")) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]


def test_language_accuracy_on_held_out_sample_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    rows = result_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.99
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", TEXT_CORRUPTIONS)
def test_each_corruption_increases_its_statistic(name):
    clean, corrupted = compute_text_statistics(
        pa.array([generate_text(0), TEXT_CORRUPTIONS[name](generate_text(0))])
    )[:, list(PROSE_RATIOS).index(name)]
    assert corrupted > clean + 0.4


def plain_statistics(text: str) -> list[float]:
    words = text.split()
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    char_counts = Counter(text)

    def count_chars(predicate) -> int:
        return sum(count for char, count in char_counts.items() if predicate(char))

    n_punctuation, n_exclamations, n_newlines = (
        count_chars(chars.__contains__) for chars in (".,;:", "!?", "\n")
    )
    n_symbols = (
        len(text)
        - count_chars(str.isalnum)
        - count_chars(str.isspace)
        - n_punctuation
        - n_exclamations
    )
    char_stats = (
        count_chars(str.isdigit),
        n_punctuation,
        n_exclamations,
        n_symbols,
        count_chars(str.isspace) - n_newlines,
        n_newlines,
    )
    word_stats = [
        sum(len(word) in lengths for word in words)
        for lengths in (range(4), range(9, 10**9), range(31, 10**9))
    ]
    word_stats += [
        max(Counter(words).values()) - 1,
        sum(a == b for a, b in pairwise(words)),
    ]
    word_stats += [len(items) - len(set(items)) for items in (words, trigrams)]
    line_stats = len(lines) - len(set(lines)), sum(
        line[-1] not in ".!?\"')”»。" for line in lines
    )
    ratio_terms = [
        (count_chars(str.isupper), count_chars(str.isalpha), 180),
        *((n, len(text), 180) for n in char_stats),
    ]
    ratio_terms += [
        *((n, len(words), 30) for n in word_stats),
        *((n, len(lines), 6) for n in line_stats),
    ]
    smoothed_ratios = (
        (n + prior_weight * prior_ratio) / (total + prior_weight)
        for (n, total, prior_weight), prior_ratio in zip(
            ratio_terms, PROSE_RATIOS.values()
        )
    )
    return [
        *(math.asin(ratio**0.5) for ratio in smoothed_ratios),
        math.log(len(text) + 180),
    ]


def test_statistics_and_quality_scores_match_python_reference(spark):
    corruptions = [*TEXT_CORRUPTIONS.values(), *[str] * 5]
    texts = [
        *(
            corruptions[seed % 10](generate_text(seed, 3 + seed)) + " É"
            for seed in range(79)
        ),
        generate_text(0, 200_000),
    ]
    label_rows = [(doc_id, int(doc_id % 7 > 2)) for doc_id in range(80)]
    expected_statistics = np.array(list(map(plain_statistics, texts)))
    design_matrices = [
        np.insert(
            expected_statistics[
                [doc_id for doc_id, quality in label_rows if quality == label]
            ],
            0,
            1,
            axis=1,
        )
        for label in (0, 1)
    ]
    expected_scores = fit_from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]), shrinkage=0.1
    ).score(expected_statistics)

    features_df = documents(spark, texts).select(
        "doc_id", extract_text_features().alias("statistics")
    )
    model = train_quality_model(
        features_df, table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())
    )
    _, statistics, scores = zip(
        *collect_sorted_rows(
            features_df.withColumn("score", quality_score(model, col("statistics")))
        )
    )
    assert np.array(statistics) == pytest.approx(
        expected_statistics
    ) and scores == pytest.approx(expected_scores, abs=1e-8)


def test_scores_match_reference_gaussian_posterior():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(1, 2, (40, 3)),
        rng.normal(0, 1, (159, 3)) @ rng.normal(size=(3, 3)),
    ]
    points, densities = np.vstack(class_samples), []
    for samples, prior in zip(class_samples, (40.25, 159.75)):
        covariance = 0.8 * np.cov(samples.T, bias=True) + np.diag(
            0.2 * points.var(axis=0) + 1e-4
        )
        distances = [
            offset @ np.linalg.inv(covariance) @ offset
            for offset in points - samples.mean(axis=0)
        ]
        densities.append(
            prior
            * np.exp(-np.array(distances) / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    design_matrices = [np.insert(samples, 0, 1, axis=1) for samples in class_samples]
    model = fit_from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]), shrinkage=0.2
    )
    assert model.score(points) == pytest.approx(densities[1] / sum(densities))


def test_quality_filter_keeps_only_prose_despite_duplicate_and_invalid_labels(spark):
    corruptions = [*TEXT_CORRUPTIONS.values(), *[str] * 10]
    texts = [
        corruptions[seed % 15](generate_text(seed, 30 + seed % 200))
        for seed in range(600)
    ]
    label_rows = [(seed, int(seed % 15 >= 5)) for seed in range(300)]
    label_rows += [*label_rows[:50], (None, 0), (305, None), (306, 7)]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())
    docs_df = documents(spark, [*texts, texts[5]], [*range(600), None]).selectExpr(
        "*", "'mine' AS statistics"
    )
    model = train_quality_model(
        docs_df.select("doc_id", extract_text_features().alias("statistics")), labels_df
    )
    retained_rows = collect_sorted_rows(
        keep_good_documents(docs_df, model), "doc_id", "statistics"
    )
    assert retained_rows == [
        (None, "mine"),
        *((seed, "mine") for seed in range(600) if seed % 15 >= 5),
    ]
    scores = [
        score
        for (score,) in documents(spark, EDGE_CASE_TEXTS)
        .select(quality_score(model, extract_text_features()))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[:3] == [0, 0, 0]
    assert keep_good_documents(
        documents(spark, [None, "", " \n", "!!!", "404"]), model, threshold=1e-9
    ).isEmpty()


@pytest.mark.parametrize(
    ("marks", "prior"), [([], 0.75), ([(0, 0), (1, 0)], 0.25), ([(0, 1)], 0.875)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    features_df = documents(spark, [generate_text(0), generate_text(1), "$x$"]).select(
        "doc_id", extract_text_features().alias("statistics")
    )
    model = train_quality_model(
        features_df, table(spark, marks, doc_id=pa.int64(), quality=pa.int32())
    )
    assert (
        collect_sorted_rows(features_df.select(quality_score(model, col("statistics"))))
        == [(pytest.approx(prior),)] * 3
    )
    assert keep_good_documents(documents(spark, []), model).count() == 0


def test_quality_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        queries.document_quality(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "quality", "predicted"))
    assert (
        all(
            confusion_matrix[label, label] >= 20 * confusion_matrix[label, 1 - label]
            for label in (0, 1)
        )
        and confusion_matrix[0, 0]
    )
