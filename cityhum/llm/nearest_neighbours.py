"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

Vectors are clustered into cells by direction, and large cells are split into shards. The number of cells to probe
and the graph search breadth are tuned on a sample of the queries. Well-clustered data needs few probes, while
data with no cluster structure uses as many as the target recall requires.
"""

from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cityhum.llm.arrays import (
    lengths_to_offsets,
    paired_dot_products,
    places,
    spans,
    to_lists,
    to_matrix,
)
from cityhum.llm.cells import normalize_vectors, fit_centroids, nearest_cells
from cityhum.llm.hnsw import build_graph, search_graph
from cityhum.llm.pairing import map_groups
from cityhum.llm.vectors import is_valid_vector
from cityhum.operators.joins import join_dimension
from cityhum.session import run_in_parallel, materialize

# Edges added per layer for a new node (HNSW's M). A node keeps twice as many in the bottom layer.
DEGREE = 16
# Candidate list sizes for graph construction and for queries (HNSW's efConstruction and efSearch).
EF_CONSTRUCTION = 64
SEARCH_BREADTH = 128
# Approximate maximum shard size. Shards hold fewer vectors if their dimension exceeds `_REFERENCE_DIMENSION`.
VECTORS_PER_SHARD = 12_288
MIN_SHARDS = 8
# Maximum number of scalar values in the centroid training sample. The centroids hold at most a sixteenth as many.
SAMPLE_VALUES = 2**23
MAX_CELLS = 4_096
# Tuning widens the search until it reaches this recall on a sample of `TUNING_QUERIES` queries.
TARGET_RECALL = 0.95
TUNING_QUERIES = 256

_REFERENCE_DIMENSION = 256
_SAMPLE_PER_CELL = 64
_MIN_PROBES = 8
# A shard is replicated once per block of this many queries (fewer at high dimensions). A full block is larger than it.
_QUERIES_PER_BLOCK = 2**15
_QUERIES_PER_BATCH = 256
_SHARD_KEYS = ["dimension", "cell", "shard"]
_SHARD_SCHEMA = """
    dimension int, cell int, shard bigint, degree int, n_ids bigint,
    centroid binary, ids binary, copies binary, vectors binary, graph binary
"""
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)


class SearchParams(NamedTuple):
    """Number of cells to probe per query and candidate list size per graph. A `breadth` of None uses brute force."""

    probes: int
    breadth: int | None


EXHAUSTIVE = SearchParams(MAX_CELLS, None)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one `vector` per `vec_id`, adding its `dimension`."""
    valid_rows = embeddings.where(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    vectors = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    return vectors.withColumn("dimension", F.size("vector"))


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return a float32 copy for graph traversal, scaled to avoid overflow in products. Rankings are unaffected."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _assign_cells(
    spark: SparkSession, centroids: np.ndarray, numbers: np.ndarray, count: int
) -> Column:
    """Return the ids of the `count` nearest cells for each `vector`, or cell 0 on a dimension mismatch."""
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        dim_matches = (
            pc.list_value_length(vectors).to_numpy()
            == broadcast_centroids.value.shape[1]
        )
        offsets = lengths_to_offsets(np.where(dim_matches, min(count, len(numbers)), 1))
        cells = np.zeros(offsets[-1], np.int32)
        if dim_matches.any():
            unit_vectors = normalize_vectors(
                to_matrix(pa.chunked_array([vectors.filter(dim_matches)]))
            )
            cells[np.repeat(dim_matches, np.diff(offsets))] = numbers[
                nearest_cells(unit_vectors, broadcast_centroids.value, count)
            ].ravel()
        return to_lists(cells, offsets)

    return arrow_udf(find_nearest_cells, "array<int>").asNondeterministic()("vector")


def _fit_cells(rows: DataFrame, n_cells: int, max_dimension: int) -> np.ndarray:
    """Fit centroids on the sampled vectors that have the most common dimension."""
    sample_size = max(
        1, min(n_cells * _SAMPLE_PER_CELL, SAMPLE_VALUES // max_dimension)
    )
    sample = rows.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    if not len(sample):
        return np.zeros((0, 0), np.float32)
    ((dimension, _),) = Counter(sample["dimension"].to_pylist()).most_common(1)
    unit_vectors = normalize_vectors(
        to_matrix(sample["vector"].filter(pc.equal(sample["dimension"], dimension)))
    )
    return fit_centroids(unit_vectors, min(n_cells, sample_size // 16 + 1))


def _index_shard(
    rows: pa.Table, centroids: np.ndarray, degree: int, breadth: int
) -> pa.Table:
    """Build one shard's index row. Duplicate vectors share a node, whose `copies` ids are contiguous and ascending."""
    unique_vectors, nodes = np.unique(
        to_matrix(rows["vector"]).astype(np.float64), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    nodes = np.argsort(order)[nodes.ravel()]
    ids = rows["vec_id"].to_numpy()
    dimension = rows["dimension"][0].as_py()
    cell = rows["cell"][0].as_py()
    arrays = {
        "centroid": centroids[cell] if centroids.shape[1] == dimension else np.zeros(0),
        "ids": ids[np.lexsort([ids, nodes])],
        "copies": np.bincount(nodes),
        "vectors": vectors,
        "graph": build_graph(_to_scaled_float32(vectors), degree, breadth),
    }
    metadata = {name: rows[name][:1] for name in _SHARD_KEYS} | {
        "degree": pa.array([degree], pa.int32()),
        "n_ids": [len(ids)],
    }
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    breadth: int = EF_CONSTRUCTION,
    shard_vectors: int = VECTORS_PER_SHARD,
    least_shards: int = MIN_SHARDS,
) -> DataFrame:
    """Index each `embedding` by its `vec_id`, returning a DataFrame with one row of flat arrays per shard.

    The index can be saved and loaded like any DataFrame. Rows are dropped if the id is null or the vector is null,
    empty, all zeros or contains a null or non-finite value. For duplicate ids, the greatest vector is kept.
    Other columns are ignored, and empty input gives an index that returns no results. Each cell is
    hash-partitioned by id, so shards stay small even when the vectors are skewed.
    """
    if not 2 <= degree <= breadth:
        raise ValueError(f"The degree must lie between 2 and the breadth, {breadth}")
    rows = materialize(_select_valid_vectors(embeddings))
    n_shards = ceil(
        F.sum(greatest("dimension", lit(_REFERENCE_DIMENSION)))
        / (shard_vectors * _REFERENCE_DIMENSION)
    )
    required_shards, max_dimension = rows.agg(
        zeroifnull(n_shards), F.max("dimension")
    ).first()
    centroids = _fit_cells(
        rows, min(max(least_shards, required_shards), MAX_CELLS), max_dimension or 1
    )
    cells = _assign_cells(rows.sparkSession, centroids, np.arange(len(centroids)), 1)
    rows = materialize(rows.withColumn("cell", cells[0]))
    shard_counts = rows.groupBy("dimension", "cell").agg(n_shards.alias("n_shards"))
    rows = join_dimension(rows, shard_counts, ["dimension", "cell"]).withColumn(
        "shard", expr("pmod(xxhash64(vec_id), n_shards)")
    )
    index_shard = partial(
        _index_shard, centroids=centroids, degree=degree, breadth=breadth
    )
    return materialize(map_groups(rows, _SHARD_KEYS, index_shard, _SHARD_SCHEMA))


def _search_shard(
    block: pa.Table, shards: pa.Table, k: int, breadth: int | None
) -> pa.Table:
    """Return each query's top `k` in one shard, scored in double precision. Use brute force if `breadth` is None."""
    if not len(block) or not len(shards):
        return _RESULT_SCHEMA.empty_table()
    (shard,) = shards.to_pylist()
    ids, id_counts = (
        np.frombuffer(shard[name], np.int64) for name in ("ids", "copies")
    )
    vectors = np.frombuffer(shard["vectors"], np.float64).reshape(len(id_counts), -1)
    graph = np.frombuffer(shard["graph"], np.int32)
    scaled_vectors = _to_scaled_float32(vectors)
    id_offsets = lengths_to_offsets(id_counts)

    results = []
    for start in range(0, len(block), _QUERIES_PER_BATCH):
        batch = block.slice(start, _QUERIES_PER_BATCH)
        query_ids = batch["vec_id"].to_numpy()
        queries = to_matrix(batch["vector"]).astype(np.float64)
        if breadth is None:
            candidates = np.argsort(-queries @ vectors.T, axis=1)[:, : k + 1]
        else:
            candidates = search_graph(
                scaled_vectors,
                graph,
                shard["degree"],
                _to_scaled_float32(queries, 1),
                max(breadth, k + 1),
            )
        rows = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        counts = np.minimum(id_counts[nodes], k + 1)
        scores = np.repeat(paired_dot_products(queries, rows, vectors, nodes), counts)
        rows = np.repeat(rows, counts)
        candidate_ids = ids[spans(id_offsets[nodes], counts)]
        order = np.lexsort([candidate_ids, -scores, rows])
        order = order[candidate_ids[order] != query_ids[rows[order]]]
        top_k = order[places(rows[order]) < k]
        columns = [
            query_ids[rows[top_k]],
            candidate_ids[top_k],
            scores[top_k],
            batch["probe"].take(rows[top_k]),
        ]
        results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


class _IndexSearcher:
    """Run top-`k` searches against an index. Only each cell's centroid and size are collected to the driver."""

    def __init__(self, index: DataFrame, k: int):
        self._index, self._k = index, k
        cells = sorted(
            index.where("length(centroid) > 0")
            .groupBy("cell", "centroid")
            .sum("n_ids")
            .collect()
        )
        self._numbers = np.array([cell_id for cell_id, _, _ in cells], np.int32)
        self._centroids = np.array(
            [np.frombuffer(centroid, np.float32) for _, centroid, _ in cells], ndmin=2
        )
        # Probe enough cells that even the smallest ones hold more than k candidates in total.
        n_small_cells = np.searchsorted(
            np.cumsum(sorted(size for *_, size in cells)), k, "right"
        )
        self._least_probes = max(_MIN_PROBES, int(n_small_cells) + 1)

    def run(self, queries: DataFrame, params: SearchParams) -> DataFrame:
        """Return ranked neighbours. `probe` is the position of the neighbour's cell in the query's probe order."""
        spark = queries.sparkSession
        k = self._k
        cell_keys = ["dimension", "cell"]
        cells = _assign_cells(spark, self._centroids, self._numbers, params.probes)
        probes = materialize(queries.withColumn("cells", cells))
        probes = probes.selectExpr(
            "* EXCEPT (cells)", "posexplode(cells) AS (probe, cell)"
        )
        n_blocks = ceil(
            F.sum(greatest("dimension", lit(_REFERENCE_DIMENSION)))
            / (_QUERIES_PER_BLOCK * _REFERENCE_DIMENSION)
        )
        cell_stats = probes.groupBy(cell_keys).agg(n_blocks.alias("n_blocks"))
        cell_stats = materialize(
            cell_stats.join(
                self._index.groupBy(cell_keys).agg(F.max("shard").alias("last_shard")),
                cell_keys,
            )
        )
        probes = join_dimension(probes, cell_stats, cell_keys, "inner").selectExpr(
            "*",
            "pmod(xxhash64(vec_id), n_blocks) AS block",
            "explode(sequence(0L, last_shard)) AS shard",
        )
        shards = join_dimension(self._index, cell_stats, cell_keys, "inner")
        shards = shards.withColumn("block", expr("explode(sequence(0L, n_blocks - 1))"))
        group_keys = [*_SHARD_KEYS, "block"]
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = (
            df.drop("n_blocks", "last_shard").repartition(n_partitions, *group_keys)
            for df in (probes, shards)
        )
        probes, shards = (df.groupBy(*group_keys) for df in partitioned)
        results = probes.cogroup(shards).applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, params.breadth),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return results.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        ).where(col("rank") <= k)

    def tune(self, queries: DataFrame, recall: float) -> SearchParams:
        """Find the cheapest parameters that reach `recall` on a sample. Unprobed cells get a third of the miss budget."""
        sample = materialize(
            queries.orderBy(xxhash64(lit(1), "vec_id")).limit(TUNING_QUERIES)
        )
        breadth = SEARCH_BREADTH
        ground_truth, results = run_in_parallel(
            sample.sparkSession,
            lambda: self.run(sample, EXHAUSTIVE).collect(),
            lambda: self.run(sample, SearchParams(MAX_CELLS, breadth)).collect(),
        )
        probe_cutoff = np.quantile(
            [0, *(row.probe for row in ground_truth)],
            1 - (1 - recall) / 3,
            method="higher",
        )
        n_probes = max(self._least_probes, int(probe_cutoff) + 1)
        true_pairs = {(row.query_id, row.vec_id) for row in ground_truth}
        while sum(
            (row.query_id, row.vec_id) in true_pairs
            for row in results
            if row.probe < n_probes
        ) < recall * len(true_pairs):
            if self._index.where(col("n_ids") > breadth).isEmpty():
                break
            breadth *= 2
            results = self.run(sample, SearchParams(n_probes, breadth)).collect()
        return SearchParams(n_probes, breadth)


def tune_search(
    index: DataFrame, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> SearchParams:
    """Tune the search parameters to reach `recall` on a hash-based sample of `TUNING_QUERIES` queries."""
    return _IndexSearcher(index, k).tune(_select_valid_vectors(queries), recall)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    params: SearchParams | float | None = TARGET_RECALL,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank` (1-based), `vec_id` and `score` (inner product).

    Queries follow the same schema and validation rules as the indexed table. Results exclude the query's own id and
    vectors of a different dimension; if fewer than `k` remain, all are returned. Ties go to the smaller id. `params`
    is the result of `tune_search`, a target recall to tune for, or None for a brute-force scan of all shards.
    """
    searcher = _IndexSearcher(index, k)
    queries = materialize(_select_valid_vectors(queries))
    if not isinstance(params, SearchParams):
        params = EXHAUSTIVE if params is None else searcher.tune(queries, params)
    return searcher.run(queries, params).drop("probe")


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    params: SearchParams | float = TARGET_RECALL,
) -> float:
    """Compute recall@k against a brute-force scan of all shards. Return 1 if there are no true neighbours."""
    results = search_index(index, queries, k, params).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    ground_truth = search_index(index, queries, k, None).join(
        results, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
