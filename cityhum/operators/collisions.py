"""Detect intersecting building footprints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cityhum.functions.geometry import (
    any_member_starts_inside,
    any_segments_meet,
    segments_in_box,
    vertices,
)
from cityhum.operators.joins import join_dimension, overlap_join
from cityhum.operators.rows import compute_once
from cityhum.session import materialize

_FINEST_CELL_METRES = 0.5


def find_intersecting_footprints(footprints: DataFrame) -> DataFrame:
    """Return the footprint pairs (`pk_a` < `pk_b`) that intersect, including touching, equal and contained shapes.

    Only keys and bounding boxes go through the grid join. Shapes are joined back for pairs whose boxes intersect,
    and only the edges within the other shape's box are compared. If no edges intersect, a point-in-polygon
    test on one vertex of each polygon determines containment.
    """
    footprints = materialize(footprints.select("pk", "box", "shape", "x", "y"))
    boxes = [
        footprints.selectExpr(f"pk AS pk_{side}", f"box AS box_{side}") for side in "ab"
    ]
    ranges = [
        [
            (col(f"box_{side}.min_{axis}"), col(f"box_{side}.max_{axis}"))
            for axis in "xy"
        ]
        for side in "ab"
    ]
    pairs = overlap_join(*boxes, *ranges, _FINEST_CELL_METRES).filter("pk_a < pk_b")
    for side in "ab":
        shapes = footprints.selectExpr(
            f"pk AS pk_{side}", f"struct(shape, x, y) AS {side}"
        )
        pairs = join_dimension(pairs, shapes, f"pk_{side}", "inner")

    edges = {
        "edges_a": segments_in_box("a.shape", "box_b"),
        "edges_b": segments_in_box("b.shape", "box_a"),
    }
    intersects = (
        any_member_starts_inside("a.shape", "b.shape")
        | any_member_starts_inside("b.shape", "a.shape")
        | any_segments_meet("edges_a", "edges_b")
    )
    return (
        compute_once(pairs, edges)
        .filter(intersects)
        .select(
            "pk_a",
            "pk_b",
            expr("hypot(a.x - b.x, a.y - b.y) AS centre_distance"),
            (vertices("a.shape") == vertices("b.shape")).alias("same_vertices"),
        )
    )
