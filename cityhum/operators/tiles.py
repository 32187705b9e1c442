"""Generate vector tiles from map layers.

Each line and ring is scaled, simplified and clipped independently before the results are grouped by tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    sequence,
    size,
    sort_array,
    transform,
)

from cityhum.functions.geometry import POLYGON_TYPES
from cityhum.functions.mvt import EXTENT, encode_tile
from cityhum.functions.projection import shape_to_wgs84, world_position
from cityhum.functions.simplify import simplify_rings
from cityhum.functions.styling import building_elevation
from cityhum.operators.exposure import building_levels
from cityhum.operators.joins import join_dimension
from cityhum.operators.rows import compute_once
from cityhum.operators.traffic import dated, finalize_totals, sum_flows
from cityhum.session import materialize

TILE_KEY = ["zoom", "tile_x", "tile_y"]
# Minimum zoom level at which each layer is rendered.
MIN_ZOOMS = {"roads": 10, "traffic": 12, "buildings": 14, "noise": 14}

# In tile units: the clipping buffer, which avoids seams between tiles, and the simplification tolerance.
_BUFFER = 64
_TOLERANCE = 2
_VERTICES_PER_PART = 100_000
# The point preceding index `i`, wrapping around from the first to the last.
_PREVIOUS_POINT = "points[pmod(i - 1, size(points))]"


def build_map_features(
    lines: DataFrame,
    footprints: DataFrame,
    traffic: DataFrame,
    usable_readings: DataFrame,
) -> DataFrame:
    """Return each road and building as `id`, WGS84 `shape` and `layers`, a map from layer name to numeric properties.

    Roads and buildings with measurements also appear in `traffic` and `noise` respectively, with metrics
    aggregated over the whole period.
    """
    road_totals = finalize_totals(sum_flows(dated(traffic), ["road_id"]))
    roads = lines.join(road_totals, "road_id", "left").selectExpr(
        "road_id AS id",
        "shape",
        "epsg",
        """map('roads', map('length', length_m), 'traffic', if(vehicles IS NULL, NULL,
               map('vehicles', vehicles, 'speed', speed, 'speedRelative', speed_relative))) AS layers""",
    )
    footprints_with_noise = footprints.join(
        building_levels(usable_readings), "pk", "left"
    )
    buildings = footprints_with_noise.withColumn(
        "elevation", building_elevation("height")
    ).selectExpr(
        "string(pk)",
        "shape",
        "epsg",
        """map('buildings', map('HEIGHT', height, 'POP', pop, 'elevation', elevation),
               'noise', if(laeq IS NULL, NULL, map('LAeq', laeq, 'POP', pop)))""",
    )
    non_null_layers = map_filter("layers", lambda _, properties: properties.isNotNull())
    return compute_once(
        roads.union(buildings),
        {"shape": shape_to_wgs84("shape"), "layers": non_null_layers},
    ).drop("epsg")


def _min_zoom(layer: Column) -> Column:
    return map_from_arrays(lit(list(MIN_ZOOMS)), lit(list(MIN_ZOOMS.values())))[layer]


def _with_points(rings: DataFrame, points_sql: str) -> DataFrame:
    return compute_once(rings, {"points": expr(points_sql)})


def _scaled_rings(features: DataFrame, max_zoom: int) -> DataFrame:
    """Return one row per line or ring and zoom level, with simplified `points` in tile units.

    A line's first point has `jump` set, which marks a MoveTo.
    """
    min_zoom = array_min(transform(map_keys("layers"), _min_zoom))
    members = features.filter(min_zoom <= max_zoom).selectExpr(
        "id",
        "layers",
        f"shape.type IN {POLYGON_TYPES} AS closed",
        "posexplode(shape.parts) AS (member_no, member)",
    )
    rings = members.selectExpr(
        "* EXCEPT (member)", "posexplode(member) AS (ring_no, ring)"
    )
    rings_by_zoom = (
        compute_once(rings, {"ring": transform("ring", world_position)})
        .withColumn("zoom", explode(sequence(min_zoom, lit(max_zoom))))
        .withColumn("scale", expr(f"shiftleft({EXTENT}L, zoom)"))
    )
    simplified = compute_once(
        rings_by_zoom,
        {"kept": simplify_rings(array("ring"), _TOLERANCE / col("scale"))},
    )
    point_sql = (
        "named_struct('x', v.x * scale, 'y', v.y * scale, 'jump', i = 0 AND NOT closed)"
    )
    return _with_points(simplified, f"transform(kept, (v, i) -> {point_sql})").drop(
        "ring", "kept", "scale"
    )


def _clip(rings: DataFrame, axis: str, comparison: str, boundary: str) -> DataFrame:
    """Apply one Sutherland-Hodgman clipping step. Rings are closed along the boundary, while lines are split at it."""
    is_inside, prev_inside = (
        f"({point}.{axis} {comparison} {boundary})" for point in ("v", _PREVIOUS_POINT)
    )
    fraction = f"({boundary} - v.{axis}) / ({_PREVIOUS_POINT}.{axis} - v.{axis})"
    intersection = f"""
        named_struct('x', v.x + ({_PREVIOUS_POINT}.x - v.x) * {fraction},
                     'y', v.y + ({_PREVIOUS_POINT}.y - v.y) * {fraction},
                     'jump', {is_inside} AND NOT closed)
    """
    clipped = f"""
        flatten(transform(points, (v, i) -> concat(
            if(NOT v.jump AND {is_inside} != {prev_inside}, array({intersection}), array()),
            if({is_inside}, array(v), array()))))
    """
    return _with_points(
        rings, f"if(forall(points, v -> {is_inside}), points, {clipped})"
    )


def _clip_to_tiles(rings: DataFrame, axis: str) -> DataFrame:
    """Explode each ring across the tile columns (or rows) it overlaps and clip it to each one."""

    def get_tile_index(position: str) -> Column:
        return expr(
            f"int(greatest(0, least(floor(({position}) / {EXTENT}), shiftleft(1, zoom) - 1)))"
        )

    min_tile = get_tile_index(f"array_min(points.{axis}) - {_BUFFER}")
    max_tile = get_tile_index(f"array_max(points.{axis}) + {_BUFFER}")
    strips = rings.filter("size(points) > 1").withColumn(
        f"tile_{axis}", explode(sequence(min_tile, max_tile))
    )
    strips = _clip(strips, axis, ">=", f"(tile_{axis} * {EXTENT}D - {_BUFFER})")
    return _clip(strips, axis, "<=", f"((tile_{axis} + 1) * {EXTENT}D + {_BUFFER})")


def _split_at_move_to(rings: DataFrame) -> DataFrame:
    """Split each clipped line or ring into one row per continuous subpath."""
    split_indices = "filter(sequence(0, size(points)), i -> i = 0 OR coalesce(get(points, i).jump, true))"
    subpaths = "transform(sequence(1, size(cuts) - 1), k -> slice(points, cuts[k - 1] + 1, cuts[k] - cuts[k - 1]))"
    with_splits = compute_once(
        rings.filter("size(points) > 1"), {"cuts": expr(split_indices)}
    )
    return with_splits.selectExpr(
        "* EXCEPT (points, cuts)", f"posexplode({subpaths}) AS (stroke_no, points)"
    )


def _snap_to_grid(paths: DataFrame) -> DataFrame:
    """Round points to integer tile coordinates, enforce ring winding order, and drop degenerate paths."""
    snapped_coords = ", ".join(
        f"'{axis}', floor(v.{axis} - tile_{axis} * {EXTENT}D + 0.5)" for axis in "xy"
    )
    paths = _with_points(
        paths, f"transform(points, v -> named_struct({snapped_coords}))"
    )
    paths = _with_points(
        paths,
        f"filter(points, (v, i) -> (i = 0 AND NOT closed) OR v != {_PREVIOUS_POINT})",
    )
    cross_products = f"transform(points, (v, i) -> {_PREVIOUS_POINT}.x * v.y - v.x * {_PREVIOUS_POINT}.y)"
    paths = compute_once(
        paths,
        {
            "area": expr(
                f"aggregate({cross_products}, 0L, (total, wedge) -> total + wedge)"
            )
        },
    )
    paths = _with_points(
        paths, "if(closed AND (area > 0) != (ring_no = 0), reverse(points), points)"
    )
    return paths.filter("if(closed, area != 0, size(points) > 1)")


def build_tiles(
    features: DataFrame, max_zoom: int = 15, vertices_per_part: int = _VERTICES_PER_PART
) -> DataFrame:
    """Encode `build_map_features` output as one vector `tile` per zoom, position and `part_no`, with layers and counts.

    Features are never dropped to reduce tile size. A tile that exceeds `vertices_per_part` is instead
    hash-partitioned by feature ID into several parts, each a valid tile, which the client overlays.
    """
    paths = materialize(
        _scaled_rings(features, max_zoom)
        .transform(_clip_to_tiles, "x")
        .transform(_clip_to_tiles, "y")
        .transform(_split_at_move_to)
        .transform(_snap_to_grid)
        .selectExpr("* EXCEPT (layers)", "explode(layers) AS (layer, numbers)")
        .filter(col("zoom") >= _min_zoom(col("layer")))
    )

    part_counts = paths.groupBy(TILE_KEY).agg(
        ceil(F.sum(size("points")) / vertices_per_part).alias("n_parts")
    )
    path_sql = """
        struct(layer, id, member_no, ring_no, stroke_no, closed, points.x AS xs, points.y AS ys,
               filter(map_entries(numbers), entry -> entry.value IS NOT NULL) AS numbers)
    """
    tiles = (
        join_dimension(paths, part_counts.filter("n_parts > 1"), TILE_KEY)
        .groupBy(
            *TILE_KEY, expr("int(pmod(xxhash64(id), coalesce(n_parts, 1))) AS part_no")
        )
        .agg(sort_array(collect_list(expr(path_sql))).alias("paths"))
    )
    return tiles.select(
        *TILE_KEY,
        "part_no",
        expr("array_join(array_distinct(paths.layer), ',') AS layers"),
        expr(
            "size(array_distinct(transform(paths, path -> concat(path.layer, '/', path.id)))) AS n_features"
        ),
        expr("size(flatten(paths.xs)) AS n_vertices"),
        encode_tile("paths").alias("tile"),
    )
