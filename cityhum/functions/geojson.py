"""Serialize shapes and features to GeoJSON (RFC 7946) and parse GeoJSON geometries into shapes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, struct, to_json

from cityhum.functions.wkb import PARTS_TYPE

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def geometry_json(shape: str) -> Column:
    """Serialize a shape to a GeoJSON geometry string, or null if the shape is null."""
    ring_sql = "transform(ring, v -> array(v.x, v.y))"
    positions_sql = f"transform(flatten(flatten({shape}.parts)), v -> array(v.x, v.y))"
    return expr(f"""
        concat('{{"type":"', {shape}.type, '","coordinates":', CASE
            WHEN {shape}.type = 'Point' THEN to_json(flatten({positions_sql}))
            WHEN {shape}.type IN ('LineString', 'MultiPoint') THEN to_json({positions_sql})
            WHEN {shape}.type = 'MultiPolygon'
                THEN to_json(transform({shape}.parts, member -> transform(member, ring -> {ring_sql})))
            ELSE to_json(transform(flatten({shape}.parts), ring -> {ring_sql}))
        END, '}}')
    """)


def object_json(fields: dict[str, Column]) -> Column:
    """Serialize named columns to a JSON object, including null fields."""
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())), _JSON_OPTIONS
    )


def feature_json(geometry: Column, properties: Column) -> Column:
    """Build a GeoJSON feature from geometry and properties JSON strings. The geometry may be null."""
    geometry = coalesce(geometry, lit("null"))
    return concat(
        lit('{"type":"Feature","geometry":'),
        geometry,
        lit(',"properties":'),
        properties,
        lit("}"),
    )


def shape_from_geojson(geometry: str) -> Column:
    """Parse a GeoJSON geometry variant into a shape, or null for unsupported types or non-finite coordinates."""
    type_sql = f"try_variant_get({geometry}, '$.type', 'string')"

    def coordinates_sql(depth: int) -> str:
        return f"try_variant_get({geometry}, '$.coordinates', '{'array<' * depth}double{'>' * depth}')"

    parts_sql = f"""
        CASE {type_sql}
            WHEN 'Point' THEN array(array(array({coordinates_sql(1)})))
            WHEN 'LineString' THEN array(array({coordinates_sql(2)}))
            WHEN 'Polygon' THEN array({coordinates_sql(3)})
            WHEN 'MultiPoint' THEN transform({coordinates_sql(2)}, xy -> array(array(xy)))
            WHEN 'MultiLineString' THEN transform({coordinates_sql(3)}, line -> array(line))
            WHEN 'MultiPolygon' THEN {coordinates_sql(4)}
        END
    """
    vertex_sql = "named_struct('x', xy[0], 'y', xy[1])"
    return expr(f"""
        if(forall(flatten(flatten({parts_sql})), xy -> abs(get(xy, 0)) + abs(get(xy, 1)) < double('inf')),
           named_struct('type', {type_sql}, 'parts', CAST(
               transform({parts_sql}, member -> transform(member, ring -> transform(ring, xy -> {vertex_sql})))
               AS {PARTS_TYPE})),
           NULL)
    """)
