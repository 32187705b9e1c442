"""Noise band polygons tile the interpolated surface and are consistent with its input levels."""

import json
import math
import random
from itertools import pairwise

import pytest

from cityhum.operators.contours import build_band_polygons, interpolate_surface


def area(ring):
    return (
        sum(
            (x0 - x1) * (y0 + y1 - 2 * ring[0][1])
            for (x0, y0), (x1, y1) in pairwise(ring)
        )
        / 2
    )


def contains_point(polygons, x, y):
    edges = (
        edge for polygon in polygons for ring in polygon for edge in pairwise(ring)
    )
    return (
        sum(
            (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            for (x0, y0), (x1, y1) in edges
        )
        % 2
        == 1
    )


def collect_band_polygons(spark, levels):
    surface_df = spark.createDataFrame(
        [(*cell, level) for cell, level in levels.items()],
        "cell_x long, cell_y long, level double",
    )
    return build_band_polygons(surface_df, 1.0).collect()


def test_conical_surface_yields_nested_rings_with_expected_areas(spark):
    bands = collect_band_polygons(
        spark,
        {
            (x, y): 80.005 - math.hypot(x - 35, y - 35)
            for x in range(71)
            for y in range(71)
        },
    )
    areas = {
        row.band: [area(ring) for polygon in row.shape.parts for ring in polygon]
        for row in bands
    }
    assert areas["75_up"] == pytest.approx([math.pi * 5**2], rel=0.01)
    assert areas["60_65"] == pytest.approx(
        [math.pi * 20**2, -math.pi * 15**2], rel=0.01
    )
    assert areas["under_55"] == pytest.approx([70**2, -math.pi * 25**2], rel=0.01)


def test_points_on_surface_with_missing_cells_fall_only_in_matching_band(spark):
    rng = random.Random(11)
    levels = {
        (x, y): rng.uniform(50, 80)
        for x in range(-12, 12)
        for y in range(70, 90)
        if rng.random() < 0.85
    }
    bands = collect_band_polygons(spark, levels)
    for _ in range(400):
        (x, dx), (y, dy) = divmod(rng.uniform(-13, 13), 1), divmod(
            rng.uniform(69, 91), 1
        )
        corners = [
            levels.get(corner)
            for corner in (
                (x, y),
                (x + 1, y) if dx > dy else (x, y + 1),
                (x + 1, y + 1),
            )
        ]
        matching_bands = [
            row for row in bands if contains_point(row.shape.parts, x + dx, y + dy)
        ]
        assert len(matching_bands) == (None not in corners)
        for row in matching_bands:
            level = math.sumprod(corners, (1 - max(dx, dy), abs(dx - dy), min(dx, dy)))
            assert (row.lower_db or 0) <= level < (row.upper_db or 99)


def test_interpolation_matches_site_levels_and_stops_at_radius(spark):
    sites_df = spark.createDataFrame(
        [(0.0, 0.0, 50.0), (100.0, 0.0, 70.0)], "x double, y double, laeq double"
    )
    levels = {
        (x, y): level
        for x, y, level in interpolate_surface(sites_df, 25.0, 100.0).collect()
    }
    assert [levels[x, 0] for x in (0, 2, 4)] == pytest.approx([50, 60, 70], abs=0.01)
    assert (-3, 0) in levels and (-4, 0) not in levels
