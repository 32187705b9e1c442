"""Graph operations on the road network. Two lines are *adjacent* if they share an exactly equal endpoint.

Lines are linked through junctions rather than pairwise, so the cost of a junction is linear in its
degree. Iterative algorithms checkpoint every iteration to tolerate executor loss.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    to_date,
    when,
    xxhash64,
)

from cityhum.functions.numbers import weighted_mean
from cityhum.operators.components import with_components
from cityhum.operators.joins import join_dimension
from cityhum.operators.traffic_patterns import IS_CONGESTED
from cityhum.session import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metric,
    run_in_parallel,
    materialize,
)

_HOPS_PER_PASS = 4
_EXITS_PER_SHARD = 64
# Broadcast a frontier and its messages (at most three per row) when its row count is known to be within this limit.
_BROADCAST_FRONTIER = 50_000
# Checkpoint the union of completed search levels at this interval to keep the query plan small.
_LEVELS_PER_CHECKPOINT = 32


def _label_connected_lines(lines: DataFrame, scope: list[str]) -> DataFrame:
    """Label each line with its connected `component`, computed separately for each `scope` group."""
    nodes = checkpoint(lines.withColumn("node", monotonically_increasing_id()))
    junction_key = [*scope, "x", "y"]
    endpoints = nodes.select(
        *scope, col("node").alias("a"), inline(array("tail", "head"))
    )
    representatives = endpoints.groupBy(junction_key).agg(F.min("a").alias("b"))
    return with_components(
        nodes, join_dimension(endpoints, representatives, junction_key).filter("a != b")
    )


def road_components(lines: DataFrame) -> DataFrame:
    """Return the smallest road id, line count and total length of each line's connected component."""
    labelled = checkpoint(
        _label_connected_lines(lines.select("road_id", "length_m", "tail", "head"), [])
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("road_id").alias("component_id"),
        F.count("*").alias("n_roads"),
        F.sum("length_m").alias("length_m"),
    )
    return join_dimension(
        labelled.select("road_id", "component"), component_stats, "component"
    ).drop("component")


def congestion_clusters(regular_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Cluster adjacent congested lines in each five-minute interval. All intervals are processed as one graph."""
    congested = regular_totals.filter(IS_CONGESTED).select(
        "road_id", "begin_at", "vehicles", "speed"
    )
    congested_lines = join_dimension(
        congested,
        lines.select("road_id", "length_m", "tail", "head"),
        "road_id",
        "inner",
    )
    return (
        _label_connected_lines(congested_lines, ["begin_at"])
        .groupBy("begin_at", "component")
        .agg(
            F.min("road_id").alias("cluster_id"),
            F.count("*").alias("n_roads"),
            F.sum("length_m").alias("length_m"),
            F.sum("vehicles").alias("vehicles"),
            weighted_mean("speed", "vehicles").alias("speed"),
        )
        .drop("component")
    )


def _with_travel_times(
    regular_totals: DataFrame, lines: DataFrame, default_speed: float
) -> DataFrame:
    """Compute each line's `mean_vehicles` and travel `cost` in seconds at its measured speed, or else `default_speed`."""
    road_stats = regular_totals.groupBy("road_id").agg(
        weighted_mean("speed", "vehicles").alias("pace"),
        avg("vehicles").alias("mean_vehicles"),
    )
    cost = col("length_m") / when(col("pace") > 0, col("pace")).otherwise(default_speed)
    with_stats = lines.join(road_stats, "road_id", "left")
    return with_stats.select(
        "road_id", "tail", "head", cost.alias("cost"), "mean_vehicles"
    )


def find_reachable_roads(
    regular_totals: DataFrame,
    lines: DataFrame,
    max_seconds: float = 120.0,
    min_origin_vehicles: float = 30.0,
    default_speed: float = 8.0,
) -> DataFrame:
    """Compute the shortest `travel_seconds` from each busy line to all lines within `max_seconds`, both lines included.

    Runs Bellman-Ford from all origins at once. The state is the earliest arrival per origin and junction,
    and only arrivals that improved in the previous iteration are expanded. Outgoing edges of high-degree
    junctions are sharded to spread their join with the arrivals across tasks.
    """
    edges = materialize(
        _with_travel_times(regular_totals, lines, default_speed).filter(
            col("cost") <= max_seconds
        )
    )
    origins = edges.filter(col("mean_vehicles") >= min_origin_vehicles).selectExpr(
        "road_id AS origin_id", "*"
    )

    out_edges = edges.withColumnRenamed("tail", "junction")
    hubs = out_edges.groupBy("junction").agg(
        ceil(F.count("*") / _EXITS_PER_SHARD).alias("n_shares")
    )
    hubs, n_shards = materialize(hubs.filter("n_shares > 1")), coalesce(
        "n_shares", lit(1)
    )

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            df.join(hubs, "junction", "left")
            .withColumn("share", shard)
            .drop("n_shares")
        )

    out_edges = materialize(with_shard(out_edges, pmod(xxhash64("road_id"), n_shards)))

    def expand_frontier(arrivals: DataFrame) -> DataFrame:
        expanded = with_shard(arrivals, explode(sequence(lit(0), n_shards - 1))).join(
            out_edges, ["junction", "share"]
        )
        return expanded.withColumn("seconds", expr("seconds + cost")).filter(
            col("seconds") <= max_seconds
        )

    arrivals = origins.selectExpr(
        "origin_id", "head AS junction", "cost AS seconds", "true AS pending"
    )
    n_pending = 1
    while n_pending:
        frontier = arrivals.filter("pending")
        candidates = arrivals.withColumn("pending", lit(False))
        for hop in range(1, _HOPS_PER_PASS + 1):
            frontier = expand_frontier(frontier).groupBy(
                "origin_id", col("head").alias("junction")
            )
            frontier = frontier.agg(F.min("seconds").alias("seconds"))
            candidates = candidates.union(
                frontier.withColumn("pending", lit(hop == _HOPS_PER_PASS))
            )
        earliest_arrivals = candidates.groupBy("origin_id", "junction").agg(
            F.min("seconds").alias("seconds"),
            expr(
                "min(seconds) IS DISTINCT FROM min(seconds) FILTER (WHERE NOT pending) AS pending"
            ),
        )
        arrivals, n_pending = checkpoint_with_metric(
            earliest_arrivals, count_if("pending")
        )

    destinations = (
        expand_frontier(arrivals)
        .filter("road_id != origin_id")
        .select("origin_id", "road_id", "seconds")
    )
    return origins.selectExpr("origin_id", "road_id", "cost AS travel_seconds").union(
        destinations
    )


def _signed_contact_points(lines: DataFrame) -> DataFrame:
    """Return each line's `contact` keys, with a `sign` that sums to 1 over the keys shared by any two adjacent lines.

    Each endpoint has sign 1. The endpoint pair has sign -1, to avoid double-counting lines that share both.
    """
    return lines.selectExpr(
        "road_id",
        """inline(slice(array(
            named_struct('contact', array(tail, tail), 'sign', 1),
            named_struct('contact', array(head, head), 'sign', 1),
            named_struct('contact', array(least(tail, head), greatest(tail, head)), 'sign', -1)
        ), 1, if(tail = head, 1, 3)))""",
    )


def impute_missing_speeds(regular_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Impute relative speed per line and day by breadth-first search from measured lines; null if unreachable.

    Measured lines have `hops` 0. A line first reached at hop k gets the unweighted mean of its neighbours
    at hop k - 1. Their own neighbours are at hop k - 2, k - 1 or k, so each iteration needs only the last
    two levels rather than the full visited set.
    """
    key = ["road_id", "begin_day"]
    daily = regular_totals.groupBy(
        "road_id", to_date("begin_at").alias("begin_day")
    ).agg(weighted_mean("speed_relative", "vehicles").alias("speed_relative"))
    daily, contacts = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(daily),
        lambda: materialize(_signed_contact_points(lines)),
    )

    frontier = daily.filter("speed_relative IS NOT NULL").withColumn("hops", lit(0))
    visited = frontier
    recent_levels = frontier
    n_reached = math.inf
    for hops in count(1):
        # Late iterations have small frontiers; broadcast them to avoid shuffling the whole network.
        maybe_broadcast = (
            broadcast if n_reached <= _BROADCAST_FRONTIER else lambda df: df
        )
        messages = (
            maybe_broadcast(frontier)
            .join(contacts, "road_id")
            .groupBy("contact", "begin_day")
            .agg(F.sum("speed_relative").alias("total"), F.count("*").alias("n"))
        )
        next_frontier, n_reached = checkpoint_with_count(
            maybe_broadcast(messages)
            .join(contacts, "contact")
            .unionByName(recent_levels.select(*key, "hops"), allowMissingColumns=True)
            .groupBy(key)
            .agg(
                expr("try_divide(sum(sign * total), sum(sign * n)) AS speed_relative"),
                F.max("hops").alias("hops"),
            )
            .filter("hops IS NULL")
            .withColumn("hops", lit(hops))
        )
        if not n_reached:
            break
        visited = visited.union(next_frontier)
        recent_levels = frontier.union(next_frontier)
        frontier = next_frontier
        if hops % _LEVELS_PER_CHECKPOINT == 0:
            visited = checkpoint(visited)

    all_lines = (
        contacts.select("road_id")
        .distinct()
        .withColumn("days", daily.agg(collect_set("begin_day")).scalar())
    )
    return all_lines.select("road_id", explode("days").alias("begin_day")).join(
        visited, key, "left"
    )
