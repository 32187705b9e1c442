"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, exp, lit

from cityhum.functions.numbers import finite_or_null

# Minimal L2 regularisation keeps the fit solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-3


def _fill_missing_features(features: Sequence[Column]) -> list[Column]:
    return [
        coalesce(finite_or_null(feature.cast("double")), lit(0.0))
        for feature in features
    ]


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the `features` vector column for Spark ML, replacing null and non-finite values with 0."""
    return array_to_vector(array(*_fill_missing_features(features))).alias("features")


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    if train_df.isEmpty():
        return lit(None).cast("double")
    model = estimator.fit(
        train_df.select(feature_vector(features), label.cast("double").alias("label"))
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _fill_missing_features(features))
    )
    return sum(terms, lit(model.intercept))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression in one pass and return the prediction, or null if `train_df` is empty."""
    return finite_or_null(
        _fit(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            train_df,
            features,
            label,
        )
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true, or null if `train_df` is empty."""
    logit = _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=20, tol=1e-4),
        train_df,
        features,
        label,
    )
    return finite_or_null(1 / (1 + exp(-logit)))
