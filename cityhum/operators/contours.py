"""Build noise contour polygons from levels measured at scattered buildings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
)

from cityhum.functions.polygonize import polygonize
from cityhum.operators.exposure import BAND_LIMITS, band_name, band_number
from cityhum.operators.proximity import CELL_KEY, explode_to_cells
from cityhum.operators.rows import compute_once

BLOCK_KEY = ["block_x", "block_y"]
# Polygons are dissolved within blocks of this many cells per side, which bounds the edges collected per group.
_BLOCK_CELLS = 80
# A cell's corners, counter-clockwise, and its two triangles.
_CORNERS = [[0, 0], [1, 0], [1, 1], [0, 1]]
_TRIANGLES = ((0, 1, 2), (0, 2, 3))


def interpolate_surface(sites: DataFrame, spacing: float, radius: float) -> DataFrame:
    """Interpolate `level` at the south-west corner of every grid cell within `radius` of a site (`x`, `y`, `laeq`).

    Each site contributes to a fixed number of corners, using the inverse distance weights of Franke and Nielson (1980),
    which decay to 0 at the radius. Levels are snapped to the midpoints of 0.01 dB bins, so none equals a band limit.
    """
    site_cells = explode_to_cells(sites, spacing, radius)
    site_cells = site_cells.withColumn(
        "distance",
        expr(f"greatest(1, hypot(cell_x * {spacing} - x, cell_y * {spacing} - y))"),
    )
    weight = f"pow({radius} / distance - 1, 2)"
    level = expr(
        f"(floor(100 * sum({weight} * laeq) / sum({weight})) + 0.5D) / 100 AS level"
    )
    return site_cells.filter(f"{radius} / distance > 1").groupBy(CELL_KEY).agg(level)


def _triangulate(surface: DataFrame, spacing: float) -> DataFrame:
    """Split each grid cell into two triangles and keep those with a level at all three `corners`."""
    exploded = surface.select("*", posexplode(lit(_CORNERS)).alias("corner", "step"))
    cells = exploded.groupBy(
        expr("cell_x - step[0] AS cell_x"), expr("cell_y - step[1] AS cell_y")
    ).agg(
        *(
            expr(f"max(level) FILTER (WHERE corner = {index}) AS level_{index}")
            for index in range(len(_CORNERS))
        )
    )

    def build_corner(index: int) -> Column:
        x, y = (
            (col(name) + offset) * spacing
            for name, offset in zip(CELL_KEY, _CORNERS[index])
        )
        return struct(x.alias("x"), y.alias("y"), col(f"level_{index}").alias("level"))

    triangles = array(*(array(*map(build_corner, triangle)) for triangle in _TRIANGLES))
    has_all_levels = (
        "corners[0].level + corners[1].level + corners[2].level IS NOT NULL"
    )
    return cells.select(*CELL_KEY, explode(triangles).alias("corners")).filter(
        has_all_levels
    )


def _band_limits() -> dict[str, Column]:
    limits = lit([float(limit) for limit in BAND_LIMITS])
    return {
        "lower_db": get(limits, col("band_no") - 1),
        "upper_db": get(limits, "band_no"),
    }


def _level_crossing_sql(limit: str) -> str:
    """Return SQL for the point where the edge from corner `a` to corner `b` crosses `limit`, or null if it does not.

    The formula is symmetric in the two corners, so adjacent triangles compute exactly the same point.
    """
    weight_a = f"abs({limit} - b.level)"
    weight_b = f"abs({limit} - a.level)"
    x, y = (
        f"(a.{axis} * {weight_a} + b.{axis} * {weight_b}) / ({weight_a} + {weight_b})"
        for axis in "xy"
    )
    return f"if((a.level < {limit}) != (b.level < {limit}), named_struct('x', {x}, 'y', {y}), NULL)"


def _band_edges(triangles: DataFrame) -> DataFrame:
    """Clip each triangle to each `band_no` it spans and return the directed boundary edges (`start`, `end`)."""
    min_band, max_band = (
        band_number(array_fn("corners.level")) for array_fn in (array_min, array_max)
    )
    triangle_bands = triangles.withColumn(
        "band_no", explode(sequence(min_band, max_band))
    )
    outline_sql = f"""
        array_compact(flatten(zip_with(corners, array(corners[1], corners[2], corners[0]), (a, b) -> array(
            if(a.level < lower_db OR a.level >= upper_db, NULL, named_struct('x', a.x, 'y', a.y)),
            {_level_crossing_sql("if(a.level < b.level, lower_db, upper_db)")},
            {_level_crossing_sql("if(a.level < b.level, upper_db, lower_db)")}))))
    """
    outlines = compute_once(
        compute_once(triangle_bands, _band_limits()), {"outline": expr(outline_sql)}
    )
    vertices = outlines.select("*", posexplode("outline").alias("i", "start"))
    return vertices.selectExpr(
        *CELL_KEY, "band_no", "start", "outline[(i + 1) % size(outline)] AS end"
    )


def build_band_polygons(surface: DataFrame, spacing: float) -> DataFrame:
    """Return one MultiPolygon `shape` per block and 5 dB `band`, with the band's limits (null where unbounded).

    The surface is linear on each triangle, so its bands tile the triangle exactly. Edges shared by two pieces of
    the same band have opposite directions and cancel out in the aggregation, leaving only the band's outline.
    """
    blocks = (
        floor(col(f"cell_{axis}") / _BLOCK_CELLS).alias(f"block_{axis}")
        for axis in "xy"
    )
    outlines = (
        _band_edges(_triangulate(surface, spacing))
        .filter("start != end")
        .groupBy(
            *blocks,
            "band_no",
            least("start", "end").alias("low"),
            greatest("start", "end").alias("high"),
        )
        .agg(expr("sum(if(start < end, 1, -1)) AS direction"))
        .filter("direction != 0")
        .selectExpr(
            "*",
            "if(direction > 0, low, high) AS start",
            "if(direction > 0, high, low) AS end",
        )
        .groupBy(*BLOCK_KEY, "band_no")
        .agg(
            expr(
                "collect_list(struct(start.x AS x0, start.y AS y0, end.x AS x1, end.y AS y1)) AS edges"
            )
        )
    )
    labelled = outlines.withColumns(
        {"band": band_name(col("band_no")), **_band_limits()}
    )
    return compute_once(labelled, {"shape": polygonize("edges")}).drop(
        "edges", "band_no"
    )
