"""Build polygons from the boundary edges of a region."""

import math
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct

from cityhum.functions.wkb import PARTS_TYPE

Point = tuple[float, float]


def _turn_angle(a: Point, b: Point, c: Point) -> float:
    (ux, uy), (vx, vy) = (b[0] - a[0], b[1] - a[1]), (c[0] - b[0], c[1] - b[1])
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _trace_rings(edges: list[dict]) -> list[list[Point]]:
    """Traverse directed edges, turning left where areas share a corner and closing a ring at each revisited vertex."""
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge["x0"], edge["y0"]].append((edge["x1"], edge["y1"]))
    rings = []
    for start in sorted(adjacency):
        path, path_index = [start], {start: 0}
        while successors := adjacency[path[-1]]:
            point = (
                max(successors, key=lambda p: _turn_angle(*path[-2:], p))
                if len(path) > 1
                else min(successors)
            )
            successors.remove(point)
            if point in path_index:
                rings.append([*path[path_index[point] :], point])
                while path[-1] != point:
                    del path_index[path.pop()]
            else:
                path_index[point] = len(path)
                path.append(point)
    return rings


def _signed_area(ring: list[Point]) -> float:
    return (
        sum(
            (x0 - x1) * (y0 + y1 - 2 * ring[0][1])
            for (x0, y0), (x1, y1) in pairwise(ring)
        )
        / 2
    )


def _encloses(shell: list[Point], hole: list[Point]) -> bool:
    x, y = ((start + end) / 2 for start, end in zip(*hole[:2]))
    crossing_edges = (
        (x0, y0, x1, y1)
        for (x0, y0), (x1, y1) in pairwise(shell)
        if (y0 > y) != (y1 > y)
    )
    return (
        sum(
            x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            for x0, y0, x1, y1 in crossing_edges
        )
        % 2
        == 1
    )


def _build_polygons(edges: list[dict]) -> list[list[list[Point]]]:
    rings = sorted((_signed_area(ring), ring) for ring in _trace_rings(edges))
    polygons = [[ring] for area, ring in rings if area > 0]
    for hole in (ring for area, ring in rings if area < 0):
        next(polygon for polygon in polygons if _encloses(polygon[0], hole)).append(
            hole
        )
    return polygons


def _polygonize_batch(regions: pa.Array) -> pa.Array:
    parts_type = pa.list_(
        pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    )
    return pa.array((_build_polygons(edges.as_py()) for edges in regions), parts_type)


def polygonize(edges: Column | str) -> Column:
    """Build a MultiPolygon shape from an array of directed boundary segments, each with the region on its left."""
    parts = arrow_udf(_polygonize_batch, PARTS_TYPE)(edges)
    return struct(lit("MultiPolygon").alias("type"), parts.alias("parts"))
