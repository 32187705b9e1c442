"""DataFrame operators for road and building geometry.

Inputs contain WKB in `geom`, its coordinate reference system (CRS) in `epsg`, and the input order in `row_no`.
The *current* road or building is the latest record for its key. A *line* is a current road with non-empty
line geometry, and a *footprint* is a current building with non-empty polygon geometry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
)

from cityhum.functions import geometry
from cityhum.functions.numbers import safe_divide
from cityhum.functions.projection import (
    ASSUMED_EPSG,
    is_supported_epsg_sql,
    shape_to_wgs84,
)
from cityhum.functions.simplify import simplify_rings
from cityhum.functions.wkb import decode_wkb
from cityhum.operators.rows import compute_once, keep_last, read_number, require_columns


def clean_roads(raw: DataFrame) -> DataFrame:
    """Validate a road table's required columns and cast `road_id` to string, accepting `id` as an alias."""
    roads = raw if "road_id" in raw.columns else raw.withColumnRenamed("id", "road_id")
    require_columns(roads, ["road_id", "geom"], "The road table")
    return roads.select("row_no", col("road_id").cast("string"), "geom", "epsg")


def clean_buildings(raw: DataFrame, key: str = "pk") -> DataFrame:
    """Validate required building columns, rename the key to `pk`, and set invalid heights and populations to null."""
    df = require_columns(
        raw, [key, "height", "pop", "geom"], "The building table"
    ).withColumn("pk", col(key))
    attributes = (read_number(df, name).alias(name) for name in ("height", "pop"))
    return df.select("row_no", "pk", *attributes, "geom", "epsg")


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record, by input order, for each non-null key."""
    return keep_last(df.filter(col(key).isNotNull()), [key])


def decode_geometry(df: DataFrame) -> DataFrame:
    """Decode `geom` into a `shape` column in the source CRS, null where the WKB is missing or malformed."""
    return compute_once(df, {"shape": decode_wkb("geom")})


def to_wgs84(df: DataFrame, utm: bool = False) -> DataFrame:
    """Replace `geom` with a WGS84 `shape`. Rows that fail are kept, with a null shape and the reason in `problem`.

    Rows without a CRS default to Web Mercator. UTM zones are supported only when `utm` is true.
    """
    decoded = decode_geometry(
        df.withColumn("epsg", coalesce("epsg", lit(ASSUMED_EPSG)))
    )
    error_reason = expr(f"""
        CASE WHEN geom IS NULL THEN 'absent_geometry' WHEN shape IS NULL THEN 'unreadable_geometry'
             WHEN NOT {is_supported_epsg_sql("epsg", utm)} THEN 'unsupported_system' END
    """)
    return compute_once(
        decoded, {"shape": shape_to_wgs84("shape", utm=utm), "problem": error_reason}
    ).drop("geom")


def first_vertex_columns(shape_col: str) -> list[Column]:
    """Return `lon` and `lat` of a WGS84 shape's first vertex, or nulls if it is empty."""
    vertex = geometry.first_vertex(shape_col)
    return [vertex.x.alias("lon"), vertex.y.alias("lat")]


def extent(shape_col: str) -> list[Column]:
    """Return `min_lon`, `min_lat`, `max_lon` and `max_lat` of a WGS84 shape, or nulls if it is empty."""
    bbox = geometry.bounding_box(shape_col)
    axis_names = {"x": "lon", "y": "lat"}
    return [
        bbox[f"{bound}_{axis}"].alias(f"{bound}_{axis_names[axis]}")
        for bound in ("min", "max")
        for axis in axis_names
    ]


def outline(shape_col: str) -> list[Column]:
    """Return a WGS84 shape's `geom_type` and the `lon` and `lat` of its first vertex."""
    return [col(shape_col).type.alias("geom_type"), *first_vertex_columns(shape_col)]


def explode_vertices(layer: DataFrame) -> DataFrame:
    """Explode a WGS84 layer to one row per vertex, with zero-based indices. An empty shape yields one null vertex."""
    vertices = layer.select(
        "*",
        posexplode_outer(geometry.labelled_vertices("shape")).alias(
            "vertex_no", "vertex"
        ),
    )
    return vertices.selectExpr(
        "* EXCEPT (shape, vertex_no, vertex)",
        "coalesce(vertex_no, 0) AS vertex_no",
        "shape.type AS geom_type",
        "vertex.member_no",
        "vertex.ring_no",
        "vertex.x AS lon",
        "vertex.y AS lat",
    )


def _get_latest_shapes_of_type(
    df: DataFrame, key: str, geom_types: tuple[str, ...]
) -> DataFrame:
    decoded = decode_geometry(get_latest_records(df, key)).drop("geom")
    return decoded.filter(
        col("shape.type").isin(*geom_types) & (geometry.vertex_count("shape") > 0)
    )


def road_lines(roads: DataFrame) -> DataFrame:
    """Return road lines in their source CRS, with `length_m`, first vertex `tail` and last vertex `head`."""
    return _get_latest_shapes_of_type(roads, "road_id", geometry.LINE_TYPES).select(
        "*",
        geometry.length("shape").alias("length_m"),
        geometry.first_vertex("shape").alias("tail"),
        geometry.last_vertex("shape").alias("head"),
    )


def with_centre(shapes: DataFrame) -> DataFrame:
    """Add each shape's bounding `box` and its centre `x`, `y`."""
    return shapes.withColumn("box", geometry.bounding_box("shape")).select(
        "*", *geometry.box_centre("box")
    )


def building_footprints(buildings: DataFrame) -> DataFrame:
    """Return building footprints in their source CRS, with the bounding `box` and its centre."""
    return with_centre(
        _get_latest_shapes_of_type(buildings, "pk", geometry.POLYGON_TYPES)
    )


def measure_footprints(footprints: DataFrame) -> DataFrame:
    """Compute each footprint's area, perimeter, centroid, volume and population per square metre."""
    df = footprints.withColumn("centre", struct("x", "y"))
    return compute_once(
        df, {"moments": geometry.area_moments("shape", "centre")}
    ).select(
        "pk",
        "moments.area",
        geometry.length("shape").alias("perimeter"),
        *(
            (col(axis) + safe_divide(f"moments.{axis}", "moments.area")).alias(
                f"centroid_{axis}"
            )
            for axis in "xy"
        ),
        expr("if(height > 0, moments.area * height, NULL) AS volume"),
        safe_divide("pop", "moments.area").alias("pop_density"),
    )


def simplify_lines(lines: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Simplify each line member to within `tolerance` metres. Return retained vertices with their original indices."""
    members = lines.selectExpr("road_id", "flatten(shape.parts) AS members")
    simplified = members.select(
        "road_id", inline(simplify_rings("members", lit(tolerance)))
    )
    return simplified.select(
        "road_id", "vertex_no", col("ring_no").alias("member_no"), "x", "y"
    )
