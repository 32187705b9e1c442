"""Spatial traffic aggregations by road length, map tile and grid cell.

Measurements are always aggregated per road before joining to geometry, so joins see few rows per road.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, to_date

from cityhum.functions.geometry import segments
from cityhum.functions.numbers import finite_or_null, safe_divide, sum_or_zero
from cityhum.functions.projection import point_to_wgs84, world_position
from cityhum.functions.times import hour_start
from cityhum.operators.joins import join_dimension
from cityhum.operators.proximity import CELL_KEY
from cityhum.operators.rows import compute_once
from cityhum.operators.shapes import with_centre
from cityhum.operators.traffic import dated

# Cells with less road length than this contain only floating-point artefacts.
_MIN_CELL_METRES = 0.005
# Segments are distributed across tasks in chunks that span roughly this many cells.
_CELLS_PER_CHUNK = 2**16


def distance_travelled(traffic_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute vehicle kilometres and hours per day and class, plus the flow with and without matching road geometry."""
    group_keys = ["begin_day", "vclass"]
    per_road = (
        dated(traffic_df)
        .groupBy("road_id", to_date("begin_at").alias("begin_day"), "vclass")
        .agg(
            F.sum("flow").alias("flow"),
            F.sum(finite_or_null(safe_divide("flow", "speed"))).alias(
                "seconds_per_metre"
            ),
        )
    )
    joined = join_dimension(per_road, lines.select("road_id", "length_m"), "road_id")
    metrics = {
        "vehicle_km": "flow * length_m / 1000",
        "vehicle_hours": "seconds_per_metre * length_m / 3600",
        "located_flow": "if(length_m IS NOT NULL, flow, 0)",
        "unlocated_flow": "if(length_m IS NULL, flow, 0)",
    }
    return joined.groupBy(group_keys).agg(
        *(sum_or_zero(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )


def tile_pyramid(
    regular_totals: DataFrame, lines: DataFrame, min_zoom: int = 12, max_zoom: int = 16
) -> DataFrame:
    """Aggregate hourly road count, vehicles and speed per web map tile at each zoom level.

    Each road is assigned to the tile containing its centre. Lower zoom levels are rolled up from `max_zoom`;
    road counts are also additive because each road belongs to exactly one tile.
    """
    centres = compute_once(with_centre(lines), {"centre": point_to_wgs84("x", "y")})
    world_xy = world_position(col("centre"))
    tiles = centres.select(
        "road_id",
        *(floor(world_xy[axis] * 2**max_zoom).alias(f"tile_{axis}") for axis in "xy"),
    )
    hourly = regular_totals.groupBy(
        "road_id", hour_start("begin_at").alias("hour_start")
    ).agg(
        lit(1).alias("n_roads"),
        F.sum("vehicles").alias("vehicles"),
        F.expr("sum(speed * vehicles) AS speed_flow"),
        F.expr("sum(vehicles) FILTER (WHERE speed IS NOT NULL) AS timed_flow"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_roads", "vehicles", "speed_flow", "timed_flow")
    ]
    base_tiles = (
        join_dimension(hourly, tiles, "road_id", "inner")
        .groupBy("tile_x", "tile_y", "hour_start")
        .agg(*sums)
    )
    per_zoom = base_tiles.withColumn(
        "zoom", F.expr(f"explode(sequence({min_zoom}, {max_zoom}))")
    )
    ancestor_coords = (
        F.expr(f"int(shiftright(tile_{axis}, {max_zoom} - zoom)) AS tile_{axis}")
        for axis in "xy"
    )
    pyramid = per_zoom.groupBy("zoom", *ancestor_coords, "hour_start").agg(*sums)
    return pyramid.withColumn("speed", safe_divide("speed_flow", "timed_flow")).drop(
        "speed_flow", "timed_flow"
    )


def _chunk_segments(lines: DataFrame, max_length: float) -> DataFrame:
    """Split segments into chunks from length fraction `t0` to `t1`, so very long ones are spread across tasks."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lines.select("road_id", inline(segments("shape")))
        .withColumn(
            "n", F.expr(f"greatest(1, ceil(hypot(x1 - x0, y1 - y0) / {max_length}))")
        )
        .withColumn("i", F.expr("explode(sequence(0, n - 1))"))
        .repartition(num_partitions, "road_id", "i")
        .withColumns({"t0": F.expr("i / n"), "t1": F.expr("(i + 1) / n")})
    )


def _split_at_cell_boundaries(
    chunks: DataFrame, axis: str, cell_size: float
) -> DataFrame:
    """Split each segment chunk (`t0` to `t1`) at the cell boundaries along one axis."""
    origin = f"{axis}0"
    delta = f"({axis}1 - {axis}0)"
    cell_col = f"cell_{axis}"
    first_cell, last_cell = (
        f"floor(({origin} + {delta} * {t}) / {cell_size})" for t in ("t0", "t1")
    )
    crossings = ", ".join(
        f"try_divide(({cell_col} + {side}) * {cell_size}D - {origin}, {delta})"
        for side in (0, 1)
    )
    per_cell = chunks.withColumn(
        cell_col, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
    )
    # Both crossings are null for a segment parallel to the boundaries; `least` and `greatest` ignore nulls.
    clipped_bounds = {
        "t0": F.expr(f"greatest(t0, least({crossings}))"),
        "t1": F.expr(f"least(t1, greatest({crossings}))"),
    }
    return per_cell.withColumns(clipped_bounds).filter("t1 > t0")


def density_grid(
    traffic_df: DataFrame, lines: DataFrame, cell_metres: float = 250.0
) -> DataFrame:
    """Compute road metres and vehicle kilometres per square grid cell, clipping segments at cell boundaries."""
    chunks = _chunk_segments(lines, _CELLS_PER_CHUNK * cell_metres)
    chunks = _split_at_cell_boundaries(
        _split_at_cell_boundaries(chunks, "x", cell_metres), "y", cell_metres
    )
    lengths = chunks.groupBy("road_id", *CELL_KEY).agg(
        F.expr("sum((t1 - t0) * hypot(x1 - x0, y1 - y0)) AS road_m")
    )
    flows = dated(traffic_df).groupBy("road_id").agg(F.sum("flow").alias("flow"))
    return (
        join_dimension(lengths, flows, "road_id")
        .groupBy(CELL_KEY)
        .agg(
            F.sum("road_m").alias("road_m"),
            sum_or_zero(F.expr("road_m / 1000 * flow")).alias("vehicle_km"),
        )
        .filter(col("road_m") > _MIN_CELL_METRES)
    )
