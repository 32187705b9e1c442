"""Planar geometry operations implemented with Spark array functions.

Arguments are column names or SQL expressions. A shape is the struct that `decode_wkb` returns,
a vertex is `struct<x, y>`, a segment is `struct<x0, y0, x1, y1>` and a bounding box is
`struct<min_x, min_y, max_x, max_y>`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    expr,
    floor,
    hypot,
    lit,
    try_element_at,
)

LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")

# SQL for the segments between consecutive vertices of the array named `ring`.
_RING_SEGMENTS = """
    transform(
        slice(ring, 2, greatest(size(ring) - 1, 0)),
        (head, i) -> named_struct('x0', ring[i].x, 'y0', ring[i].y, 'x1', head.x, 'y1', head.y))
"""


def vertices(shape: str) -> Column:
    """Return the vertices of all members and rings in stored order, including closing vertices."""
    return expr(f"flatten(flatten({shape}.parts))")


def vertex_count(shape: str) -> Column:
    """Return the number of vertices, or 0 if the shape is null."""
    return coalesce(array_size(vertices(shape)), lit(0))


def ring_count(shape: str) -> Column:
    """Return the number of polygon rings, including holes, or 0 for other geometry types."""
    return expr(f"if({shape}.type IN {POLYGON_TYPES}, size(flatten({shape}.parts)), 0)")


def first_vertex(shape: str) -> Column:
    """Return the first vertex, or null if the shape is null or empty."""
    return try_element_at(vertices(shape), lit(1))


def last_vertex(shape: str) -> Column:
    """Return the last vertex, or null if the shape is null or empty."""
    return try_element_at(vertices(shape), lit(-1))


def labelled_vertices(shape: str) -> Column:
    """Return all vertices with their member and ring indices as `struct<member_no, ring_no, x, y>`."""
    return expr(f"""
        flatten(flatten(transform({shape}.parts, (member, m) -> transform(member, (ring, r) ->
            transform(ring, v -> named_struct('member_no', m, 'ring_no', r, 'x', v.x, 'y', v.y))))))
    """)


def bounding_box(shape: str) -> Column:
    """Return the bounding box of a shape. Its fields are null if there are no vertices."""
    points = f"flatten(flatten({shape}.parts))"
    return expr(f"""
        named_struct('min_x', array_min({points}.x), 'min_y', array_min({points}.y),
                     'max_x', array_max({points}.x), 'max_y', array_max({points}.y))
    """)


def box_centre(bbox: str) -> list[Column]:
    """Return the centre of a bounding box as the columns `x` and `y`."""
    return [
        expr(f"({bbox}.min_{axis} + {bbox}.max_{axis}) / 2 AS {axis}") for axis in "xy"
    ]


def segments(shape: str) -> Column:
    """Return all segments of a shape. Segments never connect separate rings or members."""
    return expr(f"flatten(transform(flatten({shape}.parts), ring -> {_RING_SEGMENTS}))")


def length(shape: str) -> Column:
    """Return the total segment length: a line's length or a polygon's perimeter."""
    return aggregate(
        segments(shape),
        lit(0.0),
        lambda acc, seg: acc + hypot(seg.x1 - seg.x0, seg.y1 - seg.y0),
    )


def area_moments(shape: str, origin: str) -> Column:
    """Return a polygon's area and first moments about the vertex `origin` as `struct<area, x, y>`.

    Exterior rings are added and holes subtracted, regardless of winding order. Using a nearby origin
    avoids precision loss in the shoelace sums when coordinates are in the millions of metres.
    """
    zero_sql = "named_struct('area', 0D, 'x', 0D, 'y', 0D)"
    cross_product_sql = "(s.x0 * s.y1 - s.x1 * s.y0)"
    shifted = f"transform(member, ring -> transform(ring, v -> struct(v.x - {origin}.x AS x, v.y - {origin}.y AS y)))"
    signed_moments_sql = f"""
        aggregate({_RING_SEGMENTS}, {zero_sql}, (total, s) -> named_struct(
            'area', total.area + {cross_product_sql} / 2,
            'x', total.x + (s.x0 + s.x1) * {cross_product_sql} / 6,
            'y', total.y + (s.y0 + s.y1) * {cross_product_sql} / 6))
    """
    return expr(f"""
        aggregate(
            flatten(transform({shape}.parts, member ->
                transform({shifted}, (ring, r) -> named_struct('side', if(r = 0, 1, -1), 'sums', {signed_moments_sql})))),
            {zero_sql},
            (whole, part) -> named_struct(
                'area', whole.area + part.side * abs(part.sums.area),
                'x', whole.x + part.side * signum(part.sums.area) * part.sums.x,
                'y', whole.y + part.side * signum(part.sums.area) * part.sums.y))
    """)


def distance_to_segment(x: str, y: str, segment: str) -> Column:
    """Return the shortest distance from a point to a segment."""
    dx = f"({segment}.x1 - {segment}.x0)"
    dy = f"({segment}.y1 - {segment}.y0)"
    px = f"({x} - {segment}.x0)"
    py = f"({y} - {segment}.y0)"
    fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return expr(f"hypot({px} - {fraction} * {dx}, {py} - {fraction} * {dy})")


def segments_in_box(shape: str, bbox: str) -> Column:
    """Return the segments whose bounding boxes intersect or touch `bbox`."""
    return expr(f"""
        flatten(transform(flatten({shape}.parts), ring -> filter({_RING_SEGMENTS}, s ->
            greatest(s.x0, s.x1) >= {bbox}.min_x AND least(s.x0, s.x1) <= {bbox}.max_x AND
            greatest(s.y0, s.y1) >= {bbox}.min_y AND least(s.y0, s.y1) <= {bbox}.max_y)))
    """)


def any_segments_meet(left: str, right: str) -> Column:
    """Return whether any segment in `left` crosses or touches a segment in `right`."""

    def straddles(s: str, t: str) -> str:
        orientations = [
            f"signum(({s}.x1 - {s}.x0) * ({t}.y{end} - {s}.y0) - ({s}.y1 - {s}.y0) * ({t}.x{end} - {s}.x0))"
            for end in "01"
        ]
        bbox_checks = [
            f"greatest({s}.{axis}0, {s}.{axis}1) >= least({t}.{axis}0, {t}.{axis}1)"
            for axis in "xy"
        ]
        return " AND ".join(
            [*bbox_checks, f"{orientations[0]} * {orientations[1]} <= 0"]
        )

    return expr(
        f"exists({left}, p -> exists({right}, q -> {straddles('p', 'q')} AND {straddles('q', 'p')}))"
    )


def any_member_starts_inside(inner: str, outer: str) -> Column:
    """Return whether the first vertex of any polygon in `inner` lies inside `outer`, excluding its holes."""

    def point_in_ring_sql(ring: str) -> str:
        return f"""
            size(filter({ring}, (v, i) -> CASE
                WHEN i = 0 THEN false
                WHEN (v.y > p.y) = ({ring}[i - 1].y > p.y) THEN false
                ELSE p.x < v.x + (p.y - v.y) * ({ring}[i - 1].x - v.x) / ({ring}[i - 1].y - v.y)
            END)) % 2 = 1
        """

    return expr(f"""
        exists(transform(filter({inner}.parts, member -> size(member) > 0), member -> member[0][0]), p ->
            exists({outer}.parts, member -> size(member) > 0 AND
                size(filter(member, (ring, r) -> ({point_in_ring_sql("ring")}) != (r = 0))) = 0))
    """)


def grid_cell(cell_size: float, x: str = "x", y: str = "y") -> list[Column]:
    """Return the `cell_x` and `cell_y` indices of the square grid cell containing a point."""
    return [
        floor(expr(x) / cell_size).alias("cell_x"),
        floor(expr(y) / cell_size).alias("cell_y"),
    ]
