"""Operators that avoid single-task bottlenecks and join explosions match their brute-force equivalents."""

import math
import random
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id

from cityhum.operators.clustering import cluster_points
from cityhum.operators.components import with_components
from cityhum.operators.intervals import (
    find_interval_gaps,
    merge_intervals,
    aggregate_overlapping,
    window_bounds,
)
from cityhum.operators.joins import balanced_join, overlap_join
from cityhum.operators.ordering import (
    assign_range_blocks,
    with_row_number,
    with_running_aggregates,
)
from cityhum.operators.proximity import find_nearest_roads
from cityhum.operators.rows import keep_last
from tests import wkb
from tests.support import at, make_footprints_df, make_lines_df, collect_sorted_rows


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def collect_components(df, key):
    return {
        frozenset(members)
        for _, members in df.groupBy("component").agg(collect_list(key)).collect()
    }


def test_keep_last_returns_entire_latest_row_regardless_of_partitioning(spark):
    df = spark.createDataFrame(
        [(3, "a", None), (1, "a", 1.0), (2, None, 2.0), (4, None, 4.0)],
        "row_no int, k string, v double",
    )
    for n_partitions in (1, 3):
        assert collect_sorted_rows(keep_last(df.repartition(n_partitions), ["k"])) == [
            (None, 4, 4.0),
            ("a", 3, None),
        ]


def test_rows_are_numbered_across_partitions(spark, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(1_000).selectExpr("id * 7919 % 1000 AS value"),
        ["value"],
        "position",
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == [
        (value, value) for value in range(1_000)
    ]


def test_running_aggregates_carry_across_blocks(spark, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(1).choices(range(-50, 50), k=200)
    df = spark.createDataFrame(
        [(key, i, value) for key in "abc" for i, value in enumerate(values)],
        "k string, i int, v int",
    )
    blocks_df = assign_range_blocks(df, "k", ["i"])
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] < 200
    running_df = with_running_aggregates(
        blocks_df, "k", ["i"], sums={"total": col("v")}, maxima={"top": col("v")}
    )
    expected = list(
        zip(range(200), accumulate(values, initial=0), [None, *accumulate(values, max)])
    )
    assert collect_sorted_rows(running_df, "k", "i", "total", "top") == [
        (key, *row) for key in "abc" for row in expected
    ]


def test_balanced_join_splits_hot_key_without_dropping_or_duplicating_rows(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS k", "id AS a")
    right_df = spark.range(250).selectExpr("if(id < 150, 0, id) AS k", "id AS b")
    joined_df = balanced_join(left_df, right_df, ["k"], tile_rows=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "k")
    )
    sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 2


def test_overlap_join_matches_boxes_of_any_size_exactly_once(spark):
    rng = random.Random(4)

    def random_range():
        low = rng.randrange(-64, 64) / 2
        return low, low + rng.choice([0, 0.5, 1, 2, 8, 30, 1e7])

    left, right = (
        [(i, *random_range(), *random_range()) for i in range(150)] for _ in "ab"
    )
    columns = {
        side: [f"{side}{suffix}" for suffix in ("", "x0", "x1", "y0", "y1")]
        for side in "ab"
    }
    ranges = (
        [(col(f"{side}{axis}0"), col(f"{side}{axis}1")) for axis in "xy"]
        for side in "ab"
    )
    pairs_df = overlap_join(
        spark.createDataFrame(left, columns["a"]),
        spark.createDataFrame(right, columns["b"]),
        *ranges,
        0.5,
    )
    assert collect_sorted_rows(pairs_df, "a", "b") == [
        (a[0], b[0])
        for a in left
        for b in right
        if all(max(a[i], b[i]) <= min(a[i + 1], b[i + 1]) for i in (1, 3))
    ]


def test_aggregate_overlapping_matches_full_interval_scan(spark):
    rng = random.Random(6)

    def random_interval():
        begin = at("00:00") + timedelta(
            seconds=rng.choice([1, 1e3, 1e6, 1e9]) * rng.uniform(-2, 1)
        )
        return begin, begin + timedelta(
            seconds=rng.choice([0, 1, -1]) * 10 ** rng.uniform(-3, 8)
        )

    intervals = [
        (rng.choice("ab"), *random_interval(), 1, rng.random()) for _ in range(6_000)
    ]
    windows = [
        (
            i,
            rng.choice("abc"),
            *(rng.choice([time] * 5 + [None]) for time in random_interval()),
        )
        for i in range(200)
    ]
    windows_df = spark.createDataFrame(
        windows, "id int, series string, low timestamp_ntz, high timestamp_ntz"
    )
    aggregated_df = aggregate_overlapping(
        windows_df.select("id", "series", *window_bounds(col("low"), col("high"))),
        spark.createDataFrame(
            intervals,
            "series string, begin_at timestamp_ntz, end_at timestamp_ntz, n int, top double",
        ),
        {"n": F.sum, "top": F.max},
    )
    expected = []
    for window_id, series, low, high in windows:
        overlapping_values = [
            row[4]
            for row in intervals
            if row[0] == series
            and row[2] >= (low or row[2])
            and row[1] <= (high or row[1])
        ]
        expected.append(
            (
                window_id,
                len(overlapping_values) or None,
                max(overlapping_values, default=None),
            )
        )
    assert collect_sorted_rows(aggregated_df, "id", "n", "top") == expected


def test_merges_intervals_and_finds_gaps_across_days(spark):
    intervals = [
        (at("23:00", 11), at("00:00", 12)),
        (at("00:00", 12), at("09:00", 14)),
        (at("08:00", 13), at("09:00", 13)),
        (at("08:00", 14), at("10:00", 14)),
        (at("10:00:00.5", 14), at("11:00", 14)),
        (at("10:00", 16), at("11:00", 16)),
    ]
    df = spark.createDataFrame(
        [("k", *interval, 1) for interval in intervals],
        "k string, begin_at timestamp_ntz, end_at timestamp_ntz, n int",
    )
    merged = [
        (intervals[0][0], intervals[3][1], 4),
        (*intervals[4], 1),
        (*intervals[5], 1),
    ]
    assert (
        collect_sorted_rows(merge_intervals(df, "k", {"n": F.sum}).drop("k")) == merged
    )
    gaps = [
        (before[1], after[0], gap_no)
        for gap_no, (before, after) in enumerate(pairwise(merged), 1)
    ]
    assert collect_sorted_rows(find_interval_gaps(df, "k").drop("k")) == gaps


@pytest.mark.parametrize("remainder_links", [0, 1_000_000])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, remainder_links
):
    nodes = random.Random(7).sample(range(-(10**12), 10**12), 900)
    edges = [
        *pairwise(nodes[:500]),
        *((nodes[500], node) for node in nodes[500:800]),
        *combinations(nodes[800:810], 2),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    labelled_df = with_components(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), remainder_links
    )
    assert collect_components(labelled_df, "node") == reference_components(nodes, edges)


def test_cluster_points_matches_all_pairs_reference(spark):
    rng = random.Random(8)
    points = [
        (rng.uniform(-1_500, 1_500), rng.uniform(-1_500, 1_500)) for _ in range(700)
    ]
    # Two dense diagonal lines just beyond the distance threshold, and two linked by a single pair just within it.
    for origin, gap in ((5_000, 100.01), (9_000, 99.99999)):
        for shift in (0, gap / math.sqrt(2)):
            points += [
                (origin + step + shift, -step + shift)
                for step in [0.0, *(rng.uniform(-40, 40) for _ in range(80))]
            ]
    points += [(20_000.0, 0.0)] * 30 + [(20_060.0, 80.0)]
    rng.shuffle(points)
    df = spark.createDataFrame(
        [(pk, *point) for pk, point in enumerate(points)], "pk long, x double, y double"
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if math.dist(points[a], points[b]) <= 100
    ]
    assert collect_components(cluster_points(df, 100.0), "pk") == reference_components(
        range(len(points)), edges
    )


def test_finds_nearest_roads_at_any_distance(spark):
    rng = random.Random(9)
    starts = [(rng.uniform(0, 30_000), rng.uniform(0, 30_000)) for _ in range(150)]
    centres = [
        (rng.uniform(-extent, extent), rng.uniform(-extent, extent))
        for extent in (3e4, 1e7)
        for _ in range(40)
    ]
    lines_df = make_lines_df(
        spark,
        {str(i): wkb.line([(x, y), (x + 700, y)]) for i, (x, y) in enumerate(starts)},
    )
    footprints_df = make_footprints_df(
        spark, [wkb.polygon(wkb.square(x - 1, y - 1, 2)) for x, y in centres]
    )
    for (x, y), (_, road_id, distance, n_tied) in zip(
        centres,
        collect_sorted_rows(find_nearest_roads(footprints_df, lines_df)),
        strict=True,
    ):
        distances = [
            math.hypot(max(start_x - x, x - start_x - 700, 0), y - start_y)
            for start_x, start_y in starts
        ]
        assert (int(road_id), distance, n_tied) == (
            distances.index(min(distances)),
            pytest.approx(min(distances)),
            1,
        )
    assert collect_sorted_rows(
        find_nearest_roads(footprints_df.filter("pk = 0"), lines_df.limit(0))
    ) == [(0, None, None, 0)]
