"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of text statistics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from cityhum.llm.arrays import to_lists
from cityhum.llm.text_statistics import N_STATISTICS, compute_text_statistics
from cityhum.llm.texts import map_texts
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize

# Minimum score for a document to be accepted.
THRESHOLD = 0.7
# How strongly each class covariance is shrunk towards the variances of all labelled texts.
SHRINKAGE = 0.1
# Maximum number of labelled documents whose features are extracted solely for training.
MAX_EXAMPLES = 30_000

# Prevents a feature that was constant in training from dominating the score.
_MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """A class distribution: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(det(covariance)))."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by both classes."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


class QualityModel(NamedTuple):
    """Class distributions for labels 0 (bad) and 1 (good)."""

    bad: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_STATISTICS)


def extract_text_features(text_col: str = "text") -> Column:
    """Return an array of statistics over the full text, regardless of length, or null if the text has no letters."""

    def compute_features(texts: pa.Array) -> pa.Array:
        features = to_lists(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * N_STATISTICS,
        )
        return pc.if_else(
            pc.match_substring_regex(texts, r"\pL"),
            features,
            pa.scalar(None, features.type),
        )

    return map_texts(compute_features, "array<double>", text_col)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of [1, features] per class, giving the count, sums and second moments in one matrix."""
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for batch in batches:
        features, labels = (
            np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1),
            batch["quality"].to_numpy(),
        )
        moments += [features.T * weights @ features for weights in (1 - labels, labels)]
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = moments / (moments[0, 0] or 1)
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def fit_from_moments(moments: np.ndarray, shrinkage: float) -> QualityModel:
    """Fit the model from the moments of both classes, applying more shrinkage to a class with few examples."""
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    variances = np.diag(np.diag(_mean_and_covariance(total_moments)[1]))
    # Smooth with 3:1 good-to-bad pseudocounts, so that the prior alone accepts a text.
    priors = (counts + [0.25, 0.75]) / (counts.sum() + 1)
    gaussians = []
    for class_moments, prior in zip(
        moments if counts.all() else [total_moments, total_moments], priors
    ):
        mean, covariance = _mean_and_covariance(class_moments)
        alpha = max(shrinkage, 1 / (class_moments[0, 0] + 1))
        cholesky = np.linalg.cholesky(
            (1 - alpha) * covariance
            + alpha * variances
            + _MIN_VARIANCE * np.eye(len(mean))
        )
        gaussians.append(
            Gaussian(
                mean,
                np.linalg.inv(cholesky),
                np.log(prior) - np.log(np.diag(cholesky)).sum(),
            )
        )
    return QualityModel(*gaussians)


def train_quality_model(
    features: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
) -> QualityModel:
    """Train on all rows of `features` (`doc_id`, `statistics`) labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Class moments are aggregated in Spark, so there is no row limit. Other labels, null ids and null statistics are
    ignored. A document with several labels contributes to each class proportionally. If a class has no examples,
    every text containing a letter gets the prior as its score, which is 0.75 when there are no labels.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    # Extracting features and aggregating in one task would start two Python workers, and executors would keep them all.
    examples = materialize(
        join_dimension(
            features.select("doc_id", "statistics"), targets, "doc_id", "inner"
        ).drop("doc_id")
    )
    partial_sums = examples.filter("statistics IS NOT NULL").mapInArrow(
        _sum_moments, "cell long, total double"
    )
    totals = dict(partial_sums.groupBy("cell").sum("total").collect())
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    moments.flat[list(totals)] = list(totals.values())
    return fit_from_moments(moments, shrinkage)


def train_on_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Sample up to `max_examples` labelled ids by hash, extract their text features and call `train_quality_model`."""
    labelled_ids = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = broadcast(
        labelled_ids.distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
    return train_quality_model(
        examples.select("doc_id", extract_text_features().alias("statistics")), labels
    )


def quality_score(model: QualityModel, features: Column) -> Column:
    """Return the probability that a text with these features is high quality, or 0 if it has no letters."""

    def score(batch: pa.Array) -> pa.Array:
        scores = np.zeros(len(batch))
        scores[batch.is_valid().to_numpy(zero_copy_only=False)] = model.score(
            _to_feature_matrix(batch)
        )
        return pa.array(scores)

    return arrow_udf(score, "double")(features)


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose `text` scores at least `threshold`, without a shuffle.

    Texts without letters, including null and blank ones, score 0. Identical texts score the same, so duplicates are
    kept or dropped together. No other column is read or modified, and empty input gives empty output.
    """
    return docs.filter(quality_score(model, extract_text_features()) >= threshold)
