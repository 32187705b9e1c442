"""Build map layers and their GeoJSON features.

Geometry is converted and serialised once per road or building, before it is joined to measurements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, concat, expr, isnull, lit, zeroifnull

from cityhum.functions.geojson import feature_json, geometry_json, object_json
from cityhum.functions.geometry import ring_count, vertex_count
from cityhum.functions.numbers import finite_or_null
from cityhum.functions.styling import building_elevation
from cityhum.functions.times import iso_seconds
from cityhum.functions.wkb import encode_wkb
from cityhum.operators.joins import join_dimension
from cityhum.operators.rows import column, nullify_non_finite, with_global_aggregates
from cityhum.operators.shapes import extent, outline
from cityhum.operators.variables import TOTAL_VARIABLES
from cityhum.operators.vehicle_classes import class_column_name, get_layer_classes

# Mappings from GeoJSON property name to source column.
ROAD_PROPERTIES = {"id": "road_id"}
BUILDING_PROPERTIES = {"PK": "pk", "HEIGHT": "height", "POP": "pop"}


def render_geometry(shapes: DataFrame, attributes: Sequence[Column | str]) -> DataFrame:
    """Select `attributes` along with each WGS84 shape's outline, `n_vertices`, WKB `geom` and `geojson` string.

    Catalyst prunes any of these columns that are not used.
    """
    return shapes.select(
        *attributes,
        *outline("shape"),
        vertex_count("shape").alias("n_vertices"),
        encode_wkb("shape").alias("geom"),
        geometry_json("shape").alias("geojson"),
    )


def _properties_json(properties: dict[str, str]) -> Column:
    return object_json({name: column(source) for name, source in properties.items()})


def to_geojson_features(df: DataFrame, properties: dict[str, str]) -> DataFrame:
    """Build a GeoJSON `feature` from each row's `geojson` geometry. `properties` maps property names to columns."""
    feature = feature_json(col("geojson"), _properties_json(properties))
    return nullify_non_finite(df).select(feature.alias("feature"))


def describe_buildings(shapes: DataFrame) -> DataFrame:
    """Return each WGS84 building's attributes, geometry type, ring and vertex counts, extent and display `elevation`."""
    return shapes.select(
        "row_no",
        "pk",
        "height",
        "pop",
        col("shape.type").alias("geom_type"),
        ring_count("shape").alias("n_rings"),
        vertex_count("shape").alias("n_vertices"),
        *extent("shape"),
        building_elevation("height").alias("elevation"),
    )


def render_roads(road_shapes: DataFrame) -> DataFrame:
    """Return the `road_id`, row number (`road_row`) and serialised geometry of each road row."""
    return render_geometry(road_shapes, ["road_id", col("row_no").alias("road_row")])


def join_roads(totals: DataFrame, road_shapes: DataFrame) -> DataFrame:
    """Left join totals to roads on `road_id`, adding `road_row` and serialised geometry for every matching road row."""
    return join_dimension(totals, render_roads(road_shapes), "road_id")


def class_columns(layer: DataFrame, classes: Sequence[str]) -> list[Column]:
    """Return flow (`<class>`) and speed (`<class>_s`) columns for `classes`, null for those missing from the layer."""
    layer_classes = get_layer_classes(layer)
    return [
        (
            column(class_column_name(measure, vclass))
            if vclass in layer_classes
            else lit(None).cast("double")
        ).alias(name)
        for vclass in classes
        for measure, name in (("flow", vclass), ("speed", f"{vclass}_s"))
    ]


def _class_json_fragments(
    classes: DataFrame, reserved_names: Sequence[str]
) -> DataFrame:
    """Build each class's `flow` and `speed` JSON key prefixes, null where a higher-priority property uses the name.

    Also returns complete default fragments for totals that lack this class (`absent`) or all classes (`unclassed`).
    """
    class_properties = classes.selectExpr(
        "*", "stack(2, false, vclass, true, vclass || '_s') AS (is_speed, name)"
    )
    prefix = "',' || btrim(to_json(array(name)), '[]') || ':'"
    return (
        class_properties.filter(~col("name").isin(*reserved_names))
        .groupBy("name")
        .agg(expr("min(struct(is_speed, vclass, dated)) AS meaning"))
        .groupBy("meaning.vclass", "meaning.dated")
        .agg(
            expr(f"max({prefix}) FILTER (WHERE NOT meaning.is_speed) AS flow"),
            expr(f"max({prefix}) FILTER (WHERE meaning.is_speed) AS speed"),
        )
        .withColumn(
            "absent",
            expr("concat_ws('', flow || if(dated, '0.0', 'null'), speed || 'null')"),
        )
        .withColumn("unclassed", expr("concat_ws('', flow || 'null', speed || 'null')"))
    )


def traffic_features(
    layer: DataFrame, classes: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build traffic GeoJSON features with ISO timestamps, all classes and explicit nulls, plus per-feature statistics.

    Each task receives the full class list. It is only about as large as one feature, as features include every class.
    """
    properties = {
        "id": "road_id",
        "begin": "begin_iso",
        "end": "end_iso",
        **TOTAL_VARIABLES,
    }
    layer = with_global_aggregates(
        layer,
        expr("sort_array(collect_list(struct(*))) AS members"),
        expr(f"int({len(properties)} + count(flow) + count(speed)) AS n_properties"),
        source=_class_json_fragments(classes.coalesce(1), list(properties)),
    )
    class_json = expr(
        """array_join(transform(members, member -> CASE
        WHEN size(classes) = 0 THEN member.unclassed
        WHEN classes[member.vclass] IS NULL THEN member.absent
        ELSE concat_ws('',
            member.flow || nvl(string(classes[member.vclass].flow), 'null'),
            member.speed || nvl(string(classes[member.vclass].speed), 'null')) END), '')"""
    )
    class_null_count = expr(
        """aggregate(members, 0, (n, member) -> n
        + int(member.speed IS NOT NULL AND classes[member.vclass].speed IS NULL)
        + int(member.flow IS NOT NULL AND classes[member.vclass].flow IS NULL
              AND NOT (member.dated AND size(classes) > 0 AND classes[member.vclass] IS NULL)))"""
    )
    properties_json = concat(
        btrim(_properties_json(properties), lit("}")), class_json, lit("}")
    )
    finite_measures = {name: finite_or_null(name) for name in TOTAL_VARIABLES.values()}
    return layer.withColumns(
        {
            "begin_iso": iso_seconds("begin_at"),
            "end_iso": iso_seconds("end_at"),
            **finite_measures,
        }
    ).select(
        *passthrough_cols,
        "road_id",
        "begin_iso",
        "end_iso",
        "vehicles",
        "geom_type",
        zeroifnull("n_vertices").alias("n_vertices"),
        "n_properties",
        sum(
            (isnull(source).cast("int") for source in properties.values()),
            class_null_count,
        ).alias("null_properties"),
        "lon",
        "lat",
        feature_json(col("geojson"), properties_json).alias("feature"),
    )
