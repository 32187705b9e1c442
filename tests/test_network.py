"""Tests for graph traversals on small road networks with known results."""

import pytest

from cityhum.operators import network
from cityhum.operators.traffic import traffic_totals
from tests import wkb
from tests.support import at, make_lines_df, collect_sorted_rows, make_traffic_df


def make_x_axis_lines_df(spark, roads):
    """Build lines on the x axis from a mapping of road ID to (start, end)."""
    return make_lines_df(
        spark,
        {
            road: wkb.line([(start, 0), (end, 0)])
            for road, (start, end) in roads.items()
        },
    )


def make_totals_df(spark, metrics):
    """Build traffic totals for one interval from a mapping of road ID to (vehicles, speed, relative speed)."""
    interval = at("08:00"), at("08:05")
    rows = [
        (road, *interval, "bus", vehicles, vehicles, *speeds)
        for road, (vehicles, *speeds) in metrics.items()
    ]
    return traffic_totals(make_traffic_df(spark, rows))


def test_long_chain_is_one_component_and_overlap_does_not_connect_roads(spark):
    chain = {f"link {i:04}": (i, i + 1) for i in range(5_000)}
    components_df = network.road_components(
        make_x_axis_lines_df(spark, {**chain, "bridge": (0.5, 9.5)})
    )
    assert collect_sorted_rows(components_df.drop("road_id").distinct()) == [
        ("bridge", 1, 9),
        ("link 0000", 5_000, 5_000),
    ]


def test_shortest_path_prefers_many_fast_roads_over_one_slow_road(spark):
    bypass = {f"bypass {i}": (100 + 80 * i, 180 + 80 * i) for i in range(6)}
    lines_df = make_x_axis_lines_df(
        spark,
        {
            "origin": (0, 100),
            "jam": (100, 580),
            **bypass,
            "goal": (580, 980),
            "wrong way": (50, 100),
        },
    )
    totals_df = make_totals_df(
        spark, {"origin": (30.0, 10.0, 1.0), "jam": (29.0, 4.8, 0.2)}
    )
    travel_times = dict(
        collect_sorted_rows(
            network.find_reachable_roads(totals_df, lines_df),
            "road_id",
            "travel_seconds",
        )
    )
    assert travel_times == pytest.approx(
        {"origin": 10, "jam": 110, "goal": 120, **dict(zip(bypass, range(20, 80, 10)))}
    )


@pytest.mark.parametrize("broadcast_frontier", [0, 1_000])
def test_missing_speeds_are_imputed_from_nearest_measured_roads(
    spark, monkeypatch, broadcast_frontier
):
    monkeypatch.setattr(network, "_LEVELS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(network, "_BROADCAST_FRONTIER", broadcast_frontier)
    lines_df = make_x_axis_lines_df(
        spark,
        {**{str(i): (i, i + 1) for i in range(7)}, "0 back": (1, 0), "off": (9, 8)},
    )
    imputed_df = network.impute_missing_speeds(
        make_totals_df(spark, {"0": (1.0, 5.0, 0.25), "6": (9.0, 5.0, 0.75)}), lines_df
    )
    assert collect_sorted_rows(imputed_df, "road_id", "speed_relative", "hops") == [
        ("0", 0.25, 0),
        ("0 back", 0.25, 1),
        ("1", 0.25, 1),
        ("2", 0.25, 2),
        ("3", 0.5, 3),
        ("4", 0.75, 2),
        ("5", 0.75, 1),
        ("6", 0.75, 0),
        ("off", None, None),
    ]


def test_each_outgoing_road_of_hub_is_reached_once_per_origin(spark):
    roads = {
        "east": (-80, 0),
        "west": (-160, 0),
        **{f"exit {i}": (0, 8 * i) for i in range(1, 301)},
    }
    totals_df = make_totals_df(
        spark, {"east": (40.0, 8.0, 1.0), "west": (40.0, 8.0, 1.0)}
    )
    reachable_df = network.find_reachable_roads(
        totals_df, make_x_axis_lines_df(spark, roads), max_seconds=400
    ).filter("origin_id != road_id")
    starts = {"east": 10, "west": 20}.items()
    assert collect_sorted_rows(reachable_df) == sorted(
        (road, f"exit {n}", start + n) for road, start in starts for n in range(1, 301)
    )
