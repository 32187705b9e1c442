"""Douglas-Peucker line simplification, vectorized over all lines in an Arrow batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SIMPLIFIED_VERTICES_TYPE = "array<struct<vertex_no:int,ring_no:int,x:double,y:double>>"


def _douglas_peucker(
    points: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return a mask of points to keep, given each line's index range. Each pass splits active ranges at most once."""
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    while (is_active := last - first > 1).any():
        first, last = first[is_active], last[is_active]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        range_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = (
            first[range_idx] + 1 + np.arange(len(range_idx)) - starts[range_idx]
        )

        chord = (points[last] - points[first])[range_idx]
        offset = points[interior_idx] - points[first][range_idx]
        length_sq = (chord * chord).sum(axis=1)
        fraction = np.clip(
            (offset * chord).sum(axis=1) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.hypot(*(offset - fraction[:, None] * chord).T)

        max_distance = np.maximum.reduceat(distance, starts)
        pivot = np.minimum.reduceat(
            np.where(distance == max_distance[range_idx], interior_idx, len(points)),
            starts,
        )
        split = max_distance > tolerance[first]
        keep_mask[pivot[split]] = True
        first = np.concatenate([first[split], pivot[split]])
        last = np.concatenate([pivot[split], last[split]])
    return keep_mask


def _simplify_batch(rows: pa.Array, tolerances: pa.Array) -> pa.Array:
    rings = rows.flatten()
    points = np.column_stack([axis.to_numpy() for axis in rings.flatten().flatten()])
    row_ring_offsets = np.concatenate(
        [[0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy())]
    )
    ring_offsets = np.concatenate([[0], np.cumsum(rings.value_lengths().to_numpy())])
    row_offsets = ring_offsets[row_ring_offsets]
    nonempty = np.diff(ring_offsets) > 0
    tol = np.repeat(tolerances.to_numpy(), np.diff(row_offsets))

    keep_idx = np.flatnonzero(
        _douglas_peucker(
            points, ring_offsets[:-1][nonempty], ring_offsets[1:][nonempty] - 1, tol
        )
    )
    row_idx, ring_idx = (
        np.searchsorted(offsets, keep_idx, "right") - 1
        for offsets in (row_offsets, ring_offsets)
    )
    indices = (keep_idx - row_offsets[row_idx]).astype("int32"), (
        ring_idx - row_ring_offsets[row_idx]
    ).astype("int32")
    vertices = pa.StructArray.from_arrays(
        [*indices, *points[keep_idx].T], ["vertex_no", "ring_no", "x", "y"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(keep_idx, row_offsets).astype("int32"), vertices
    )


def simplify_rings(rings: Column | str, tolerance: Column) -> Column:
    """Simplify each vertex array in `rings` independently and return the retained vertices.

    Endpoints are always retained. Between two retained vertices, the one farthest from the segment
    joining them is retained if its distance exceeds `tolerance`; ties go to the lowest index. Each
    output vertex includes `vertex_no`, its index across all rings, and `ring_no`, its ring's index.
    """
    return arrow_udf(_simplify_batch, _SIMPLIFIED_VERTICES_TYPE)(
        rings, tolerance.cast("double")
    )
