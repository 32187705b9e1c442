"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from cityhum.session import materialize

# Contraction continues until at most this many edges remain, which is 16 MB in a single task.
MAX_LOCAL_EDGES = 1_000_000


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the smallest hash among itself and its neighbours."""
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    endpoints = ranked.selectExpr(
        "explode(array(a, b)) AS node",
        "if(rank_a < rank_b, a, b) AS leader",
        "least(rank_a, rank_b) AS rank",
    )
    return endpoints.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    edges = edges.filter("leader_a != leader_b")
    return edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run a local union-find on `root` with edges (`a`, `b`) and return the smallest index in each element's set."""
    root = root.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    root = union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def with_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Add a `component` label identifying the connected component of each `node`, given `edges` (`a`, `b`).

    Each iteration merges every node into a pseudo-randomly chosen neighbour, which shrinks the graph by
    a constant factor regardless of topology. Long chains therefore take O(log n) iterations, and high-degree
    nodes add no extra cost because neighbours are only aggregated. Once at most `max_local_edges` edges remain,
    the graph is labelled in a single task and the labels are propagated back through the iterations.
    """
    leader_maps = []
    edges = materialize(edges.select("a", "b"))
    while not leader_maps or edges.count() > max_local_edges:
        leader_maps.append(materialize(_choose_leaders(edges, seed=len(leader_maps))))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for leaders in reversed(leader_maps):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
