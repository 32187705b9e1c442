"""Language identification: predict the language whose character model has the lowest cross-entropy on a text."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from cityhum.llm.arrays import to_binary, to_lists
from cityhum.llm.kneser_ney import (
    SHARD_ENTRIES,
    CharacterModels,
    StoredModels,
    estimate_models,
    iter_ngram_chunks,
)
from cityhum.llm.texts import (
    WorkerCachedBroadcast,
    map_texts,
    iter_text_batches,
    sanitize_text,
    with_struct_fields,
)
from cityhum.session import run_in_parallel, materialize, new_scratch_path

UNDETERMINED = "und"
ORDER = 4
# Target upper bound on each language's false rejection rate.
REJECTION_RATE = 0.001

# One in this many training texts is held out from the trial model for calibration.
_CALIBRATION_FOLDS = 8
# Sampling noise margin: the entropy of n characters may exceed the typical value by this many nats / sqrt(n).
_CHANCE_NATS = 8.0
_SHARPNESS_CHOICES = (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their entropy rejection thresholds (`limits`) and a softmax scale (`sharpness`)."""

    order: int
    languages: list[str]
    stored: StoredModels
    limits: np.ndarray
    sharpness: float = 1.0

    def measure(self, models: CharacterModels, texts: pa.Array) -> pa.Array:
        """Return `n_grams` and `entropies` for each text, with entropies in the same order as `languages`."""
        entropies, n_grams = models.cross_entropies(texts.to_pylist(), self.order)
        entropy_lists = to_lists(
            entropies.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return pa.record_batch(
            {"n_grams": n_grams, "entropies": entropy_lists}
        ).to_struct_array()

    def identify(self, models: CharacterModels, texts: pa.Array) -> pa.Array:
        """Return `lang_pred`, `score` and `rejected` for each text."""
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_outlier = np.zeros(len(texts), bool)
        if self.languages:
            entropies, n_grams = models.cross_entropies(texts.to_pylist(), self.order)
            best_model = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            sqrt_n = np.sqrt(np.maximum(n_grams, 1))
            # Add an "unknown language" class to the softmax, using the rejection threshold as its entropy.
            thresholds = self.limits[best_model] + _CHANCE_NATS / sqrt_n
            logits = (
                min_entropy[:, None] - np.column_stack([entropies, thresholds])
            ) * (self.sharpness * sqrt_n[:, None])
            scores = np.exp(-np.logaddexp.reduce(logits, axis=1)) * has_letter
            is_outlier = min_entropy > thresholds
            predictions[has_letter] = np.array(self.languages, object)[
                best_model[has_letter]
            ]
        result = {
            "lang_pred": pa.array(predictions, pa.string()),
            "score": scores,
            "rejected": is_outlier | ~has_letter,
        }
        return pa.record_batch(result).to_struct_array()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key in (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            group_mask = pc.and_(
                *(pc.equal(batch[name], value) for name, value in key.items())
            )
            partial_counts = []
            for text_batch in iter_text_batches(batch["text"].filter(group_mask)):
                for grams in iter_ngram_chunks(text_batch.to_pylist(), order):
                    encoded_grams = to_binary(
                        grams.distinct.ravel(),
                        np.arange(len(grams.distinct) + 1) * order,
                    )
                    partial_counts.append(
                        pa.table(
                            {"gram": encoded_grams, "count": np.bincount(grams.indices)}
                        )
                    )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            key_columns = {
                name: pa.repeat(value, len(totals)) for name, value in key.items()
            }
            yield from pa.table(
                key_columns | {"gram": totals["gram"], "count": totals["count_sum"]}
            ).to_batches()


def _fit_uncalibrated_identifier(
    counts: DataFrame, count_name: str, order: int, folder: str, shard_entries: int
) -> LanguageIdentifier:
    """Fit an identifier on the `count_name` column, leaving its rejection thresholds infinite."""
    counts = counts.filter(col(count_name) > 0)
    languages = sorted(
        language for (language,) in counts.select("lang").distinct().collect()
    )
    model_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    model_counts = counts.select(
        model_id.alias("model"), "gram", col(count_name).alias("count")
    )
    stored = estimate_models(model_counts, len(languages), folder, shard_entries)
    return LanguageIdentifier(order, languages, stored, np.full(len(languages), np.inf))


def _log_loss(sharpness: float) -> Column:
    """Return the log loss for the labelled language. A probability floor limits the impact of mislabelled texts."""
    min_entropy = array_min("entropies")
    scale = sharpness * sqrt("n_grams")
    normalizer = aggregate(
        "entropies",
        lit(0.0),
        lambda acc, entropy: acc + exp((min_entropy - entropy) * scale),
    )
    return -log(exp((min_entropy - col("own")) * scale) / normalizer + 1e-3)


def _calibrate(
    identifier: LanguageIdentifier,
    trial: LanguageIdentifier,
    holdout: DataFrame,
    rejection_rate: float,
) -> LanguageIdentifier:
    """Calibrate the rejection thresholds and sharpness by evaluating the `trial` models on held-out labelled texts.

    Each threshold is the midpoint between the model's median entropies on its own language and on the other
    languages, raised if necessary to keep the false rejection rate within `rejection_rate`.
    """
    broadcast_models = WorkerCachedBroadcast(
        holdout.sparkSession, partial(CharacterModels, trial.stored)
    )
    metrics = map_texts(
        lambda texts: trial.measure(broadcast_models.get(), texts),
        "n_grams long, entropies array<double>",
        "text",
    )
    label = array_position(lit(trial.languages), col("lang")).cast("int") - 1
    scored = holdout.select(label.alias("label"), metrics.alias("measure")).select(
        "label", "measure.*"
    )
    scored = materialize(scored.filter("label >= 0 AND n_grams > 0"))

    matches_label = col("model") == col("label")
    entropy = col("entropy")
    adjusted_entropy = entropy - _CHANCE_NATS / sqrt("n_grams")
    own_median, other_median = (
        percentile_approx(when(condition, entropy), 0.5)
        for condition in (matches_label, ~matches_label)
    )
    midpoint = (own_median + coalesce(other_median, own_median + _CHANCE_NATS)) / 2
    threshold = greatest(
        midpoint,
        percentile_approx(when(matches_label, adjusted_entropy), 1 - rejection_rate),
    )
    by_model = (
        scored.select("*", posexplode("entropies").alias("model", "entropy"))
        .groupBy("model")
        .agg(threshold)
    )
    thresholds = {
        trial.languages[model_id]: value
        for model_id, value in by_model.collect()
        if value is not None
    }

    with_label_entropy = scored.withColumn("own", col("entropies")[col("label")])
    losses = with_label_entropy.agg(
        *(zeroifnull(avg(_log_loss(choice))) for choice in _SHARPNESS_CHOICES)
    ).first()
    sharpness = min(zip(np.round(losses, 9), _SHARPNESS_CHOICES))[1]
    thresholds = np.array(
        [thresholds.get(language, np.inf) for language in identifier.languages]
    )
    return replace(identifier, limits=thresholds, sharpness=sharpness)


def train_identifier(
    labelled_docs: DataFrame,
    order: int = ORDER,
    rejection_rate: float = REJECTION_RATE,
    folder: str | None = None,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang`, counting and smoothing all n-grams in Spark.

    Models are written to a new `folder`, which defaults to a scratch path. Only the list of languages is collected.
    Languages whose texts contain no letters are skipped. Those with too few texts to calibrate have no rejection
    threshold.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        expr("string(lang) AS lang"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = (
        texts.mapInArrow(
            partial(_count_ngrams, order=order),
            "lang string, calibrates boolean, gram binary, count long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            expr("sum(if(calibrates, 0, count)) AS trial_count"),
        )
    )
    spark, counts = labelled_docs.sparkSession, materialize(counts)
    folders = {
        "count": folder or new_scratch_path(spark, "models"),
        "trial_count": new_scratch_path(spark, "models"),
    }
    identifier, trial = run_in_parallel(
        spark,
        *(
            partial(
                _fit_uncalibrated_identifier, counts, name, order, path, shard_entries
            )
            for name, path in folders.items()
        )
    )
    return (
        _calibrate(identifier, trial, texts.filter("calibrates"), rejection_rate)
        if trial.languages
        else identifier
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `rejected`, using only each row's full `text` and no shuffle.

    A text is rejected if its cross-entropy exceeds the best language's threshold; `lang_pred` is still that
    language. Text that is null or has no letters is rejected as `und` with score 0. Ties go to the language that
    sorts first. If the identifier has no languages, every text is `und` and only those without letters are rejected.
    All rows are preserved, including duplicates. Existing columns with these three names are replaced and the
    rest pass through. Empty input gives empty output.
    """
    broadcast_models = WorkerCachedBroadcast(
        docs.sparkSession, partial(CharacterModels, identifier.stored)
    )
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: identifier.identify(broadcast_models.get(), texts),
            schema,
            "text",
        ),
    )
