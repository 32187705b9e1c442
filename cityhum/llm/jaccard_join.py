"""Exact Jaccard self-join on word shingles using vertical partitioning (based on Rong et al., 2017).

The global shingle order is partitioned into fragments, which split every set into segments. The overlap of two
sets is computed per fragment, and these partial overlaps are then summed per pair.

Prefix filtering limits the candidates: two sets can only match if they share one of their rarest shingles. The set
with the highest centrality for such a shingle is its hub, and all sets with that shingle join the hub's
neighbourhood, so every matching pair falls within a neighbourhood. Neighbourhoods are compared in tiles of bounded
size, and overlap counts are shuffled as packed matrices rather than as one row per pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cityhum.llm.arrays import from_binary, is_run_start, owners
from cityhum.llm.pairing import deal_into_tiles, map_groups, with_component_ids
from cityhum.llm.shingles import (
    BLOCK_BYTES,
    FAN_OUT,
    SimilarityConfig,
    build_shingle_sets,
)
from cityhum.llm.texts import wrap
from cityhum.operators.components import union_components
from cityhum.operators.joins import join_dimension
from cityhum.session import materialize

FRAGMENTS = 4
# Approximate number of sets per tile side; fewer if they have more than `_REFERENCE_SHINGLE_COUNT` shingles.
SETS_PER_STRIP = 512

_REFERENCE_SHINGLE_COUNT = 4096
_MATRIX_CELLS = 2**22
_TILE = ["hub", "left", "right"]
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def _find_neighbours(classes: DataFrame, percent: int) -> DataFrame:
    """Return one row per `hub` and neighbour (including the hub itself), with their set sizes and `largest_partner`.

    A pair only needs to be found at the hub of its first shared shingle, in rarest-first order. Only that shingle
    and later ones can overlap, so `largest_partner` is an upper bound on the other set's size (Xiao et al., 2008).
    """
    with_prefix_length = classes.withColumn("n_rarest", size("rarest"))
    postings = with_prefix_length.selectExpr(
        "*", "posexplode(rarest) AS (place, shingle)"
    )
    hubs = postings.groupBy("shingle").agg(
        max_by("node", "centrality").alias("hub"),
        max_by("n_shingles", "centrality").alias("hub_size"),
        count("*").alias("n_sets"),
    )
    max_overlap_sql = f"(n_shingles * {percent} + 99) div 100 + n_rarest - 1 - place"
    return (
        join_dimension(postings, hubs.filter("n_sets > 1"), "shingle", "inner")
        .groupBy("hub", "hub_size", "node", "n_shingles")
        .agg(
            expr(
                f"max({max_overlap_sql}) * {100 + percent} div {percent} - n_shingles AS largest_partner"
            )
        )
    )


def _mark_probe_neighbours(neighbours: DataFrame) -> DataFrame:
    """Flag a small set of probes (`is_open`) that covers every edge, except those whose endpoints both match the hub.

    Probing all unmatched neighbours would be sufficient. However, many of them can only match a set smaller than
    the hub, so the smaller sets are probed in their place when there are fewer of those.
    """
    is_unmatched = isnull("is_settled")
    is_smaller = expr("n_shingles < hub_size")
    needs_smaller = is_unmatched & expr("largest_partner < hub_size")
    strategies = neighbours.groupBy("hub").agg(
        (count_if(is_smaller) < count_if(needs_smaller)).alias("takes_small")
    )
    is_probe = when(
        col("takes_small"), is_unmatched & ~needs_smaller | is_smaller
    ).otherwise(is_unmatched)
    return join_dimension(neighbours, strategies, "hub").select(
        "hub", "node", "n_shingles", is_probe.alias("is_open")
    )


def _count_partial_overlaps(segments: pa.Table) -> pa.Table:
    """Return one row for a tile and fragment, with both sides as (node, set size) and their pairwise overlap counts."""
    segments = segments.sort_by("node")
    strips = segments["strip"].to_numpy()
    left_mask, right_mask = (
        strips == segments[side][0].as_py() for side in ("left", "right")
    )
    shingles, offsets = from_binary(segments["segment"], np.uint64)
    sort_indices = np.argsort(shingles)
    # Skip shingles that occur in only one set of the tile, since they contribute to no overlap.
    is_first = is_run_start(shingles[sort_indices])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = owners(offsets)[sort_indices[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    n_columns = is_first[is_shared].sum()
    block_width = _MATRIX_CELLS // len(segments)
    for block_start in range(0, n_columns, block_width):
        start, stop = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros(
            (len(segments), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - block_start] = 1
        overlaps += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int64)

    sets = np.column_stack(
        [segments["node"].to_numpy(), segments["n_shingles"].to_numpy()]
    )
    overlaps = overlaps.astype(np.min_scalar_type(overlaps.max(initial=0)))
    arrays = {
        "left_sets": sets[left_mask],
        "right_sets": sets[right_mask],
        "overlaps": overlaps,
    }
    row = {name: segments[name][:1] for name in _TILE} | {
        name: [values.tobytes()] for name, values in arrays.items()
    }
    return pa.table(row | {"count_type": [overlaps.dtype.str]})


def _sum_overlaps(partials: pa.Table, percent: int) -> dict[str, np.ndarray]:
    """Sum a tile's partial overlaps and return the matching pairs with their intersection and union sizes."""
    tile, *_ = fragments = partials.to_pylist()
    left, right = (
        np.frombuffer(tile[side], np.int64).reshape(-1, 2)
        for side in ("left_sets", "right_sets")
    )
    overlaps = sum(
        np.frombuffer(row["overlaps"], row["count_type"]).astype(np.int64)
        for row in fragments
    )
    overlaps = overlaps.reshape(len(left), len(right))
    union_sizes = left[:, 1:] + right[:, 1] - overlaps
    is_match = 100 * overlaps >= percent * union_sizes
    i, j = np.nonzero(
        np.triu(is_match, 1) if tile["left"] == tile["right"] else is_match
    )
    edges = {"hub": np.full(len(i), tile["hub"]), "a": left[i, 0], "b": right[j, 0]}
    return edges | {"n_shared": overlaps[i, j], "n_union": union_sizes[i, j]}


def _find_all_links(partials: pa.Table, percent: int) -> pa.Table:
    return pa.table(_sum_overlaps(partials, percent))


def _find_spanning_links(partials: pa.Table, percent: int) -> pa.Table:
    """Return (root, node) edges that preserve the tile's connected components, using fewer edges than it has sets."""
    edges = _sum_overlaps(partials, percent)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    roots = nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)


class JaccardJoin:
    """Find similar documents in a DataFrame with `doc_id` and `text`. Results are exact, even for frequent passages.

    Documents with identical shingle sets form an equivalence class, which is compared once. Text that is null,
    empty or has no words yields an empty set and never matches. Every row is a document: repeated rows are
    duplicates, and rows with the same or a null id are distinguished by their text. Text is never truncated,
    other columns may have any name, and empty input gives empty results. Shingles are compared by 64-bit hash.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        fragments: int = FRAGMENTS,
        strip_sets: int = SETS_PER_STRIP,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ):
        self._docs = docs
        self._percent = similarity.percent
        self._strip_sets = strip_sets
        self._sets = _materialize_and_release(
            build_shingle_sets(docs, similarity, fragments, block_bytes, fan_out)
        )
        shared_columns = (
            any_value(name).alias(name)
            for name in ("n_shingles", "centrality", "rarest", "segments")
        )
        self._classes = materialize(
            self._sets.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"), *shared_columns)
            .withColumn("node", monotonically_increasing_id())
        )
        self._neighbours = materialize(
            _find_neighbours(self._classes, similarity.percent)
        )

    def _compare(
        self,
        neighbours: DataFrame,
        is_probe: Column | None = None,
        spanning: bool = False,
    ) -> DataFrame:
        """Return each neighbourhood's edges that involve a probe, or with `spanning` just enough to connect them."""
        weight = greatest("n_shingles", lit(_REFERENCE_SHINGLE_COUNT))
        tiles = deal_into_tiles(
            neighbours,
            ["hub"],
            weight,
            self._strip_sets * _REFERENCE_SHINGLE_COUNT,
            is_probe,
        )
        segments = tiles.join(self._classes.select("node", "segments"), "node").select(
            *_TILE,
            "strip",
            "node",
            "n_shingles",
            posexplode("segments").alias("fragment", "segment"),
        )
        packed_schema = (
            "left_sets binary, right_sets binary, overlaps binary, count_type string"
        )
        partials = map_groups(
            segments,
            [*_TILE, "fragment"],
            _count_partial_overlaps,
            f"hub bigint, left bigint, right bigint, {packed_schema}",
        )
        schema = (
            "a bigint, b bigint"
            if spanning
            else "hub bigint, a bigint, b bigint, n_shared bigint, n_union bigint"
        )
        find_links = partial(
            _find_spanning_links if spanning else _find_all_links, percent=self._percent
        )
        return map_groups(partials, _TILE, find_links, schema)

    def _label_documents(self, classes: DataFrame, label: str) -> DataFrame:
        """Join each document to its class's `label`. Documents without shingles are labelled with their own id."""
        sets = self._sets.select("doc_id", "text_hash", "n_shingles", "fingerprint")
        empty_sets = sets.filter("fingerprint IS NULL").withColumn(label, col("doc_id"))
        return join_dimension(sets, classes, "fingerprint", "inner").unionByName(
            empty_sets, allowMissingColumns=True
        )

    def classes(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `class_id`, the minimum id with the same shingle set."""
        classes = self._classes.selectExpr("fingerprint", "first_id AS class_id")
        return self._label_documents(classes, "class_id").select(
            "doc_id", "n_shingles", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching class pair once: `class_a` <= `class_b`, `n_shared`, `n_union` and `similarity`."""
        edges = self._compare(self._neighbours)
        edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "n_shared", "n_union"
        ).distinct()
        for endpoint in "ab":
            edges = edges.join(
                self._classes.selectExpr(
                    f"node AS {endpoint}", f"first_id AS id_{endpoint}"
                ),
                endpoint,
            )
        return edges.withColumn("ids", sort_array(array("id_a", "id_b"))).selectExpr(
            "ids[0] AS class_a",
            "ids[1] AS class_b",
            "n_shared",
            "n_union",
            "n_shared / n_union AS similarity",
        )

    def _grouped(self) -> DataFrame:
        """Label each document with its connected component.

        Each hub is compared with its neighbours first. Neighbours that match it are already connected and need no
        pairwise comparison, so the cost of a cluster of near-duplicates is roughly linear in its size.
        """
        is_hub = col("node") == col("hub")
        hub_edges = materialize(
            self._compare(self._neighbours, is_hub).select("a", "b")
        )
        hub_matches = hub_edges.selectExpr(
            "a AS hub", "b AS node", "true AS is_settled"
        )
        non_hubs = self._neighbours.filter(~is_hub).join(
            hub_matches, ["hub", "node"], "left"
        )
        edges = hub_edges.union(
            self._compare(
                materialize(_mark_probe_neighbours(non_hubs)),
                col("is_open"),
                spanning=True,
            )
        )
        classes = with_component_ids(
            self._classes.select("node", "fingerprint", "first_id"), edges
        )
        return self._label_documents(
            classes.select("fingerprint", "component", "component_id"), "component_id"
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its component."""
        return self._grouped().select("doc_id", "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Return the first input row of each component, ordered by `doc_id` (nulls last) and then by text hash.

        Documents without words are all kept, except that rows with the same id and text are deduplicated.
        """
        components = self._grouped().withColumn("key", struct("doc_id", "text_hash"))
        min_key = min_by("key", struct(isnull("doc_id"), "key")).alias("key")
        canonical_keys = (
            components.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(min_key)
            .select("key")
        )
        retained_keys = canonical_keys.union(
            components.filter("component IS NULL").select("key")
        )
        key = struct(
            col("doc_id").cast("bigint").alias("doc_id"),
            xxhash64("text").alias("text_hash"),
        )
        keyed_docs = wrap(
            self._docs, key=key, tie=xxhash64(to_json(struct("*").dropFields("text")))
        )
        row_num = row_number().over(Window.partitionBy("key").orderBy("tie"))
        return (
            keyed_docs.withColumn("copy", row_num)
            .filter("copy = 1")
            .join(retained_keys, "key", "left_semi")
            .select("row.*")
        )
