"""Grid-based single-linkage clustering that avoids a pairwise join of points, regardless of their density.

Grid cells are small enough that all points in a cell are connected, so the problem reduces to finding neighbouring
cells with a pair of points within the radius. A representative point from each cell can confirm an edge, and the
bounding boxes can rule it out. If neither check is conclusive, both cells are subdivided and their subcells compared.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, bool_or, col, explode, expr, floor, lit

from cityhum.operators.components import with_components
from cityhum.operators.joins import join_dimension
from cityhum.operators.proximity import TIE_TOLERANCE_METRES
from cityhum.session import checkpoint, checkpoint_with_metric

# Subdivisions per cell side at each depth. A power of two keeps the cells nested exactly.
_SUBDIVISION_FACTOR = 8.0
# Cells up to two apart can be within the radius. Using only forward offsets avoids duplicate pairs.
_FORWARD_NEIGHBOUR_OFFSETS = [
    [dx, dy] for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]

# A cell's representative point (the one with the smallest key) and the bounding box of its points.
_CELL_SUMMARY = """
    struct(min(pk) AS pk, min_by(x, pk) AS x, min_by(y, pk) AS y,
           min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y)
"""
_SAMPLE_DISTANCE = "hypot(p.x - q.x, p.y - q.y)"
_BOX_DISTANCE = """
    hypot(greatest(p.min_x - q.max_x, q.min_x - p.max_x, 0), greatest(p.min_y - q.max_y, q.min_y - p.max_y, 0))
"""


def _cell(cell_size: float, depth: int) -> Column:
    return array(
        *(floor(col(axis) / cell_size * _SUBDIVISION_FACTOR**depth) for axis in "xy")
    )


def _summarize_cells(points: DataFrame, cell_size: float, depth: int) -> DataFrame:
    group_cols = _cell(cell_size, depth - 1).alias("parent"), _cell(
        cell_size, depth
    ).alias("cell")
    return points.groupBy(*group_cols).agg(expr(_CELL_SUMMARY).alias("summary"))


def _neighbours(cells: DataFrame) -> DataFrame:
    """Return neighbouring cell pairs with ids (`a`, `b`), coordinates (`cell_a`, `cell_b`) and summaries (`p`, `q`)."""
    return (
        cells.selectExpr("summary.pk AS a", "cell AS cell_a", "summary AS p")
        .withColumn("step", explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)))
        .withColumn("cell_b", expr("array(cell_a[0] + step[0], cell_a[1] + step[1])"))
        .join(
            cells.selectExpr("summary.pk AS b", "cell AS cell_b", "summary AS q"),
            "cell_b",
        )
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) whose closest points are at most `radius` apart."""
    is_linked = bool_or(expr(_SAMPLE_DISTANCE) <= radius).over(
        Window.partitionBy("a", "b")
    )
    max_depth = (
        math.ceil(math.log(cell_size / TIE_TOLERANCE_METRES, _SUBDIVISION_FACTOR)) + 1
    )
    pairs, edges = _neighbours(cells), None
    for depth in range(1, max_depth + 1):
        candidates = pairs.filter(expr(_BOX_DISTANCE) <= radius)
        checked, n_unresolved = checkpoint_with_metric(
            candidates.select("a", "b", "cell_a", "cell_b", is_linked.alias("linked")),
            expr("count_if(NOT linked)"),
        )
        edges = (
            checked.filter("linked")
            if edges is None
            else edges.union(checked.filter("linked"))
        )
        if not n_unresolved:
            break
        subcells = _summarize_cells(points, cell_size, depth)
        pairs = (
            checked.filter("NOT linked")
            .selectExpr("a", "b", "cell_a AS parent_a", "cell_b AS parent_b")
            .join(subcells.toDF("parent_a", "cell_a", "p"), "parent_a")
            .join(subcells.toDF("parent_b", "cell_b", "q"), "parent_b")
        )
    return edges


def cluster_points(points: DataFrame, radius: float) -> DataFrame:
    """Add a `component` label to points (`pk`, `x`, `y`), transitively grouping those at most `radius` apart.

    `points` is read several times.
    """
    cell_size = radius / 1.5
    cells = checkpoint(_summarize_cells(points, cell_size, 0))
    edges = _find_linked_cells(points, cells, cell_size, radius)
    labelled = with_components(cells.selectExpr("cell", "summary.pk AS node"), edges)
    return join_dimension(
        points.withColumn("cell", _cell(cell_size, 0)), labelled, "cell"
    ).drop("cell", "node")
