"""Distance joins on a square grid. Points are rows with planar `x` and `y` in metres."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from cityhum.functions.geometry import distance_to_segment, grid_cell, segments
from cityhum.operators.joins import join_dimension, balanced_join, overlap_join
from cityhum.session import checkpoint, checkpoint_all, checkpoint_with_metric

CELL_KEY = ["cell_x", "cell_y"]
SITE_KEY = ["x", "y"]
# A road within this many metres of a building's centre counts as nearby.
NEAR_METRES = 50.0
# Distances within this tolerance are treated as ties, such as those to the two directions of a street.
TIE_TOLERANCE_METRES = 1e-6

# Each level of the search tree splits a cell into 2**3 by 2**3 child cells.
_LEVEL_BITS = 3
# Only levels of at most 2**7 by 2**7 cells are broadcast, as deeper levels grow with the road network.
_SHARED_BITS = 7
# Leaf coordinates are clamped to this many cells from the origin to bound the tree depth.
_MAX_LEAF = 2**20
# Maximum number of pieces per segment. Longer pieces are joined to buildings on coarser grids.
_MAX_PIECES = 256
_BBOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]
# Bounds on the distance from a site to the nearest road in a bounding box. Every side of the box touches a road.
_DISTANCE_LOWER_BOUND = (
    "hypot(greatest(min_x - x, x - max_x, 0), greatest(min_y - y, y - max_y, 0))"
)
_DISTANCE_UPPER_BOUND = """
    least(hypot(least(abs(x - min_x), abs(x - max_x)), greatest(abs(y - min_y), abs(y - max_y))),
          hypot(greatest(abs(x - min_x), abs(x - max_x)), least(abs(y - min_y), abs(y - max_y))))
"""


def explode_to_cells(
    df: DataFrame, cell_size: float, margin: float, low: str = "{}", high: str = "{}"
) -> DataFrame:
    """Explode each row into one row per grid cell within `margin` of its extent.

    `low` and `high` are column name templates for the extent's bounds, with `{}` replaced by the axis.
    """
    for axis in "xy":
        start = col(low.format(axis)) - margin
        end = col(high.format(axis)) + margin
        df = df.withColumn(
            f"cell_{axis}",
            explode(sequence(floor(start / cell_size), floor(end / cell_size))),
        )
    return df


def _split_road_segments(lines: DataFrame, max_length: float) -> DataFrame:
    """Split segments into pieces of at most `max_length`, returning each piece's bounding box and full segment.

    Pieces are longer where needed to stay within `_MAX_PIECES`. Splitting maps a long diagonal to the cells
    along it rather than to every cell in its bounding box.
    """
    segments_df = lines.select("road_id", explode(segments("shape")).alias("s"))
    n_pieces = ceil(
        least(expr("hypot(s.x1 - s.x0, s.y1 - s.y0)") / max_length, lit(_MAX_PIECES))
    )
    segments_df = segments_df.withColumn("n", greatest(n_pieces, lit(1)))
    endpoints_sql = (
        "s.{0}0 + (s.{0}1 - s.{0}0) * i / n, s.{0}0 + (s.{0}1 - s.{0}0) * (i + 1) / n"
    )
    return segments_df.withColumn("i", expr("explode(sequence(0, n - 1))")).selectExpr(
        "road_id",
        "s AS segment",
        *(f"least({endpoints_sql.format(axis)}) AS min_{axis}" for axis in "xy"),
        *(f"greatest({endpoints_sql.format(axis)}) AS max_{axis}" for axis in "xy"),
    )


def _road_distances(
    pairs: DataFrame, point_keys: list[str], radius: float = math.inf
) -> DataFrame:
    distances = pairs.withColumn("distance_m", distance_to_segment("x", "y", "segment"))
    within_radius = distances.filter(col("distance_m") <= radius)
    return within_radius.groupBy(*point_keys, "road_id").agg(
        F.min("distance_m").alias("distance_m")
    )


def _join_nearby_segments(
    points: DataFrame, pieces: DataFrame, radius: float
) -> DataFrame:
    margin = radius + TIE_TOLERANCE_METRES
    search_bounds = [
        (col(f"min_{axis}") - margin, col(f"max_{axis}") + margin) for axis in SITE_KEY
    ]
    return overlap_join(
        points,
        pieces,
        [(col(axis), col(axis)) for axis in SITE_KEY],
        search_bounds,
        4 * margin,
    )


def find_roads_within_radius(
    footprints: DataFrame, lines: DataFrame, radius: float = NEAR_METRES
) -> DataFrame:
    """Return `pk`, `road_id` and `distance_m` for every road line within `radius` of a footprint's centre."""
    points, pieces = checkpoint_all(
        footprints.select("pk", *SITE_KEY), _split_road_segments(lines, 2 * radius)
    )
    return _road_distances(
        _join_nearby_segments(points, pieces, radius), ["pk"], radius
    )


def _parent_cell(cell: str, bits: int) -> Column:
    return expr(f"array(shiftright({cell}[0], {bits}), shiftright({cell}[1], {bits}))")


def _find_nearest_candidates(
    sites: DataFrame, pieces: DataFrame, leaf_size: float
) -> DataFrame:
    """Pair each site with a small set of nearest-neighbour candidate pieces, with no distance limit.

    An expanding radius search would pair a remote site with every road in a town. Instead, this traverses a
    bounding box tree and at each level prunes boxes whose lower distance bound exceeds the smallest upper bound
    (Roussopoulos, Kelley and Vincent, 1995).
    """
    max_coord = _MAX_LEAF * leaf_size
    clamped_corner = (
        f"greatest(least(min_{axis}, {max_coord}), -{max_coord})" for axis in SITE_KEY
    )
    pieces = pieces.select("*", *grid_cell(leaf_size, *clamped_corner))
    cell_bounds = (
        zeroifnull(agg_fn(cell)) for agg_fn in (F.min, F.max) for cell in CELL_KEY
    )
    west, south, east, north = pieces.agg(*cell_bounds).first()
    pieces = pieces.withColumn(
        "leaf", array(col("cell_x") - west, col("cell_y") - south)
    )

    # A node's coordinates are its leaves' coordinates without the low bits. The search starts at the four quadrants.
    root_bits = max(east - west, north - south, 1).bit_length()
    parent_bits = root_bits - 1
    quadrants = lit([[0, 0], [0, 1], [1, 0], [1, 1]]).cast("array<array<bigint>>")
    candidates = sites.select(*SITE_KEY, explode(quadrants).alias("parent"))
    while parent_bits > 0:
        child_bits = max(parent_bits - _LEVEL_BITS, 0)
        boxes = (
            pieces.groupBy(_parent_cell("leaf", child_bits).alias("node"))
            .agg(F.min("min_x"), F.min("min_y"), F.max("max_x"), F.max("max_y"))
            .toDF("node", *_BBOX_COLUMNS)
            .withColumn("parent", _parent_cell("node", parent_bits - child_bits))
        )
        candidates = (
            candidates.join(
                boxes.hint(
                    "broadcast" if root_bits - child_bits <= _SHARED_BITS else "merge"
                ),
                "parent",
            )
            .withColumn(
                "sure",
                F.min(expr(_DISTANCE_UPPER_BOUND)).over(Window.partitionBy(SITE_KEY)),
            )
            .filter(
                expr(_DISTANCE_LOWER_BOUND) <= col("sure") + 2 * TIE_TOLERANCE_METRES
            )
            .selectExpr(*SITE_KEY, "node AS parent")
        )
        parent_bits = child_bits
    return balanced_join(
        checkpoint(candidates),
        pieces.selectExpr("leaf AS parent", "road_id", "segment"),
        ["parent"],
    )


def _select_nearest_road(distances: DataFrame) -> DataFrame:
    min_dist = F.min("distance_m").over(Window.partitionBy(SITE_KEY))
    ties = distances.withColumn("least", min_dist).filter(
        col("distance_m") <= col("least") + TIE_TOLERANCE_METRES
    )
    return ties.groupBy(SITE_KEY).agg(
        F.min("road_id").alias("road_id"),
        F.min("distance_m").alias("distance_m"),
        count("*").alias("n_tied"),
    )


def find_nearest_roads(
    footprints: DataFrame, lines: DataFrame, initial_radius: float = 2 * NEAR_METRES
) -> DataFrame:
    """Return `road_id`, `distance_m` and `n_tied` for each footprint's nearest road, with no distance limit.

    Ties resolve to the smallest `road_id`. A single grid join matches buildings with a road within
    `initial_radius`; the rest fall back to a tree search. Building centres are deduplicated before the lookup.
    """
    points, pieces = checkpoint_all(
        footprints.select("pk", *SITE_KEY),
        _split_road_segments(lines, 2 * initial_radius),
    )
    sites = points.select(SITE_KEY).distinct()
    nearby = _select_nearest_road(
        _road_distances(
            _join_nearby_segments(sites, pieces, initial_radius),
            SITE_KEY,
            initial_radius,
        )
    )
    matched = nearby.filter(col("distance_m") + TIE_TOLERANCE_METRES <= initial_radius)
    nearest, n_unmatched = checkpoint_with_metric(
        sites.join(matched, SITE_KEY, "left"), expr("count_if(road_id IS NULL)")
    )
    if n_unmatched:
        candidates = _find_nearest_candidates(
            nearest.filter("road_id IS NULL"), pieces, 2 * initial_radius
        )
        nearest = nearest.filter("road_id IS NOT NULL").union(
            _select_nearest_road(_road_distances(candidates, SITE_KEY))
        )
    return join_dimension(points, nearest, SITE_KEY).selectExpr(
        "pk", "road_id", "distance_m", "int(coalesce(n_tied, 0)) AS n_tied"
    )
