"""Coarse quantization: cluster vectors into cells by direction so that a search can skip parts of an index."""

import numpy as np

_ITERATIONS = 8
_MAX_BATCH_VALUES = 2**22


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors and cast them to float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return up to `k` nearest cells for each unit vector, ordered by distance to the centroid."""
    nearest = []
    for batch in np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _MAX_BATCH_VALUES + 1
    ):
        distances = -batch @ centroids.T
        order = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else np.argsort(distances, axis=1, kind="stable")
        )
        nearest.append(order[:, :k].astype(np.int32))
    return np.vstack(nearest)


def fit_centroids(unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means. The unit vectors must already be in random order."""
    centroids = unit_vectors[:n_cells].copy()
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])
    return centroids
