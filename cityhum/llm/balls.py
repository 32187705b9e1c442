"""Ball covers of unit vectors, used to prune groups of pairs that cannot reach a similarity threshold.

By the triangle inequality, the distance between members of two balls is at least the distance between the centres
minus both radii. Unit vectors with cosine similarity c are sqrt(2 - 2c) apart. The grouping affects only how many
pairs are pruned, not correctness.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KEY_BITS = 64
# Allows for floating-point error in the distances.
_TOLERANCE = 1e-5


class Balls(NamedTuple):
    """The centre and radius (distance to the farthest member) of each ball."""

    centres: np.ndarray
    radii: np.ndarray


def compute_lsh_keys(vectors: np.ndarray) -> np.ndarray:
    """Compute random-hyperplane LSH keys that sort non-zero vectors with similar directions close together.

    The hyperplanes are fixed and all products are integers, so keys are deterministic across batches and machines.
    """
    hyperplanes = (
        np.random.default_rng(0)
        .integers(-127, 128, (vectors.shape[1], _KEY_BITS))
        .astype(np.float64)
    )
    quantized = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127)
    return (
        np.packbits(quantized @ hyperplanes > 0, axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def build_ball_cover(unit_vectors: np.ndarray) -> tuple[Balls, np.ndarray]:
    """Return about sqrt(n) balls covering n unit vectors, and each vector's ball ID, using farthest-point sampling."""
    seeds = np.zeros(len(unit_vectors), np.int64)
    max_cosines = unit_vectors @ unit_vectors[0]
    for _ in range(int(np.sqrt(len(unit_vectors)))):
        seed = max_cosines.argmin()
        cosines = unit_vectors @ unit_vectors[seed]
        seeds[cosines > max_cosines] = seed
        max_cosines = np.maximum(max_cosines, cosines)
    _, ball_ids, sizes = np.unique(seeds, return_inverse=True, return_counts=True)
    centres = np.zeros((len(sizes), unit_vectors.shape[1]))
    radii = np.zeros(len(sizes))
    np.add.at(centres, ball_ids, unit_vectors / sizes[ball_ids, None])
    np.maximum.at(
        radii, ball_ids, np.linalg.norm(unit_vectors - centres[ball_ids], axis=1)
    )
    return Balls(centres, radii), ball_ids


def may_link(left: Balls, right: Balls, threshold: float) -> np.ndarray:
    """Return a mask over ball pairs that is false only if no pair of their members can reach the cosine `threshold`."""
    squared_norm_sums = np.add.outer(
        (left.centres**2).sum(axis=1), (right.centres**2).sum(axis=1)
    )
    distances = np.sqrt(
        np.maximum(squared_norm_sums - 2 * left.centres @ right.centres.T, 0)
    )
    return (
        distances - np.add.outer(left.radii, right.radii)
        <= np.sqrt(2 - 2 * threshold) + _TOLERANCE
    )


def iter_candidate_blocks(
    candidate_mask: np.ndarray, left_ball_ids: np.ndarray, right_ball_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (left, right) index blocks covering only the vector pairs from candidate ball pairs, each exactly once."""
    patterns, pattern_ids = np.unique(candidate_mask, axis=0, return_inverse=True)
    for i in np.flatnonzero(patterns.any(axis=1)):
        yield np.flatnonzero(pattern_ids.ravel()[left_ball_ids] == i), np.flatnonzero(
            patterns[i, right_ball_ids]
        )
