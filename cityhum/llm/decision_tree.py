"""A small classification tree (Breiman et al., 1984) that tasks can apply to a whole matrix at once."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose feature is at most the threshold go to `low`, the others to `high`."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """The least Gini impurity that a threshold on these values leaves, and that threshold."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    sizes = np.arange(min_leaf, len(values) - min_leaf + 1)
    sizes = sizes[values[sizes - 1] < values[sizes]]
    if not len(sizes):
        return np.inf, np.nan
    low = positives[sizes - 1]
    high = positives[-1] - positives[sizes - 1]
    impurities = low * (1 - low / sizes) + high * (1 - high / (len(values) - sizes))
    size = sizes[impurities.argmin()]
    return impurities.min(), (values[size - 1] + values[size]) / 2


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Grow a tree greedily for boolean labels, and prune each branch that puts fewer than `min_leaf` rows right.

    A leaf says what most of its rows are, and True on a tie.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    cuts = [_find_best_split(values, labels, min_leaf) for values in features.T]
    feature = int(np.argmin([impurity for impurity, _ in cuts]))
    impurity, threshold = cuts[feature]
    if impurity == np.inf:
        return majority
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[side], labels[side], max_depth - 1, min_leaf)
        for side in (is_low, ~is_low)
    )
    branch = Split(feature, float(threshold), low, high)
    n_put_right = (predict(branch, features) == labels).sum() - (
        labels == majority
    ).sum()
    return branch if n_put_right >= min_leaf else majority


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's answer for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    answers = np.empty(len(features), bool)
    answers[is_low], answers[~is_low] = predict(tree.low, features[is_low]), predict(
        tree.high, features[~is_low]
    )
    return answers
