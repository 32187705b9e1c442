"""Tests for geometry decoding, encoding, reprojection, measurement and simplification."""

import json
import math
import random

import pytest
from pyspark.sql.functions import parse_json

from cityhum.functions.geojson import geometry_json, shape_from_geojson
from cityhum.functions.projection import point_to_wgs84
from cityhum.functions.wkb import decode_wkb, encode_wkb
from cityhum.operators.collisions import find_intersecting_footprints
from cityhum.operators.shapes import measure_footprints, simplify_lines
from cityhum.plans.spatial.queries import road_simplification
from tests import wkb
from tests.awkward_city import INVALID_GEOMETRIES
from tests.support import (
    run_duckdb_query,
    make_footprints_df,
    make_lines_df,
    collect_sorted_rows,
)

LINE_COORDS = [[0.0, 1.0], [2.5, -3.0]]
SHELL, HOLE = (
    [list(vertex) for vertex in wkb.square(*args)] for args in ((0, 0, 10), (2, 2, 4))
)
SHAPES = [
    (wkb.point(1, 2), "Point", [1, 2]),
    (wkb.line(LINE_COORDS), "LineString", LINE_COORDS),
    (wkb.line([]), "LineString", []),
    (wkb.polygon(SHELL, HOLE), "Polygon", [SHELL, HOLE]),
    (wkb.polygon(), "Polygon", []),
    (wkb.multi(4, wkb.point(1, 2), wkb.point(3, 4)), "MultiPoint", [[1, 2], [3, 4]]),
    (
        wkb.multi(5, wkb.line([]), wkb.line(LINE_COORDS)),
        "MultiLineString",
        [[], LINE_COORDS],
    ),
    (
        wkb.multi(6, wkb.polygon(SHELL, HOLE), wkb.polygon(HOLE)),
        "MultiPolygon",
        [[SHELL, HOLE], [HOLE]],
    ),
    (wkb.multi(6), "MultiPolygon", []),
]


def make_decoded_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "geom binary").select(
        decode_wkb("geom").alias("shape")
    )


def test_all_geometry_types_round_trip_through_wkb_and_geojson(spark):
    json_df = make_decoded_df(spark, [value for value, _, _ in SHAPES]).select(
        geometry_json("shape").alias("text")
    )
    parsed_df = json_df.withColumn("geometry", parse_json("text"))
    rows = parsed_df.select(
        "text", encode_wkb(shape_from_geojson("geometry"))
    ).collect()
    assert [(json.loads(text), value) for text, value in rows] == [
        ({"type": geometry_type, "coordinates": coordinates}, value)
        for value, geometry_type, coordinates in SHAPES
    ]


def test_decode_wkb_handles_both_byte_orders_and_drops_extra_dimensions(spark):
    variants = [
        (0, 0),
        (1000, 1),
        (2000, 1),
        (3000, 2),
        (0x80000000, 1),
        (0x40000000, 1),
        (0xE0000000, 2),
    ]
    values = [
        wkb.line(LINE_COORDS, order, flags, extra_dims)
        for order in "<>"
        for flags, extra_dims in variants
    ]
    assert make_decoded_df(spark, values).select(
        encode_wkb("shape")
    ).distinct().collect() == [(wkb.line(LINE_COORDS),)]


def test_malformed_bytes_decode_to_null(spark):
    # Synthetic cases: headers declaring billions of members or vertices, and an unknown byte order.
    malformed = [
        wkb.multi(5)[:5] + b"\xff" * 4,
        wkb.line([])[:5] + b"\xff" * 4,
        b"\x02" + wkb.point(1, 2)[1:],
    ]
    assert (
        make_decoded_df(spark, INVALID_GEOMETRIES + malformed)
        .filter("shape IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("epsg", "stored", "expected"),
    [
        (3003, (1_500_000, 4_800_000), (8.9996701, 43.3527147)),
        (3003, (1_602_000, 4_835_000), (10.2646853, 43.6608660)),
        (3857, (1_143_000, 5_414_000), (10.2677437, 43.6666527)),
        (4326, (7.5, 44), (7.5, 44)),
    ],
)
def test_control_points_convert_to_wgs84(spark, epsg, stored, expected):
    point = point_to_wgs84(*(f"{value}D" for value in stored), epsg)
    assert tuple(spark.range(1).select(point).first()[0]) == pytest.approx(
        expected, abs=1e-7
    )


def test_hole_reduces_area_and_shifts_centroid(spark):
    footprints_df = make_footprints_df(
        spark, [wkb.polygon(SHELL, HOLE), wkb.polygon(SHELL[::-1], HOLE)]
    )
    centroid = (100 * 5 - 16 * 4) / 84
    for row in measure_footprints(footprints_df).drop("pk").collect():
        assert tuple(row) == pytest.approx((84, 56, centroid, centroid, 840, 5 / 84))


def test_intersections_include_touching_and_containment_but_not_holes_or_bbox_overlap(
    spark,
):
    shapes = [
        wkb.polygon(SHELL, HOLE),
        wkb.polygon(wkb.square(3, 3, 1)),
        wkb.polygon(wkb.square(7, 7, 1)),
        wkb.polygon([(10, 10), (20, 10), (10, 20), (10, 10)]),
        wkb.polygon(wkb.square(18, 18, 5)),
        wkb.polygon(wkb.square(18, 18, 5), order=">"),
    ]
    pairs_df = find_intersecting_footprints(make_footprints_df(spark, shapes))
    assert collect_sorted_rows(pairs_df, "pk_a", "pk_b", "same_vertices") == [
        (0, 2, False),
        (0, 3, False),
        (4, 5, True),
    ]


def reference_simplify(points: list[tuple]) -> list[tuple]:
    """Simplify a line with recursive Douglas-Peucker. Each point is a tuple ending in x and y."""
    if len(points) < 3:
        return points
    a = complex(*points[0][-2:])
    b = complex(*points[-1][-2:])

    def distance(index: int) -> float:
        p = complex(*points[index][-2:]) - a
        return abs(p - (min(1, max(0, (p / (b - a)).real)) * (b - a) if a != b else 0))

    farthest = max(range(1, len(points) - 1), key=distance)
    if distance(farthest) <= 5:
        return [points[0], points[-1]]
    return reference_simplify(points[: farthest + 1])[:-1] + reference_simplify(
        points[farthest:]
    )


def test_road_simplification_matches_recursive_douglas_peucker(spark, data_dir):
    members = run_duckdb_query(
        data_dir,
        """SELECT list((road_id, vertex_no, member_no, v.x, v.y) ORDER BY vertex_no)
           FROM lines JOIN vertices AS v USING (source, row_no) GROUP BY road_id, member_no""",
    )
    assert collect_sorted_rows(road_simplification(spark, data_dir)) == sorted(
        row for (member,) in members for row in reference_simplify(member)
    )


def test_simplification_handles_ties_loops_and_long_lines(spark):
    rng = random.Random(2)
    paths = {
        "tie": [(0, 0), (10, 6), (20, 6), (30, 0)],
        "exactly five": [(0, 0), (10, 5), (20, 0)],
        "loop": [(0, 0), (4, 0), (9, 0), (0, 0)],
        "overshoot": [(0, 0), (30, 0), (20, 0)],
        "long": [
            (step + rng.random(), 40 * math.sin(step / 30) + rng.gauss(0, 3))
            for step in range(3_000)
        ],
    }
    lines_df = make_lines_df(
        spark, {name: wkb.line(path) for name, path in paths.items()}
    )
    expected = (
        reference_simplify([(name, i, 0, *xy) for i, xy in enumerate(path)])
        for name, path in paths.items()
    )
    assert collect_sorted_rows(simplify_lines(lines_df)) == sorted(
        row for rows in expected for row in rows
    )
