"""Exact near-duplicate detection for embeddings, using an int8 prefilter with a proven error bound.

A unit vector u is quantized to u' = scale * (int8 codes), with error e = |u - u'|. By Cauchy-Schwarz, the
cosine similarity of u and v is at most u'.v' + e_u + e_v + e_u * e_v. Only pairs whose upper bound reaches the
threshold need to be verified in double precision, and the prefilter has no false negatives.

Vectors with similar directions are partitioned into strips, quantized once, and written to a shared directory. A tile
is a pair of strips. Its task first reads their ball covers. It loads the int8 codes only if there are candidate ball
pairs, compares only the members of those balls, and loads the full vectors only if a pair passes the prefilter.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    equal_null,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from cityhum.llm.arrays import paired_dot_products, to_matrix
from cityhum.llm.balls import (
    Balls,
    build_ball_cover,
    compute_lsh_keys,
    may_link,
    iter_candidate_blocks,
)
from cityhum.llm.pairing import map_groups, with_component_ids
from cityhum.llm.vectors import is_valid_vector
from cityhum.operators.components import union_components
from cityhum.operators.joins import join_dimension
from cityhum.operators.ordering import with_row_number
from cityhum.session import materialize, new_scratch_path
from cityhum.sources import filesystem
from cityhum.sources.task_files import create_file, open_file

THRESHOLD = 0.98
# Maximum vectors per strip (one side of a tile). Scaled down for dimensions above `_REFERENCE_DIMENSION`.
VECTORS_PER_STRIP = 4096

_REFERENCE_DIMENSION = 512
# Maximum number of strips that a strip is compared with in one work item.
_TILES_PER_ROW = 64
_MAX_BATCH_PAIRS = 2**19
# Allows for floating-point error in the bound itself, which is computed in single precision.
_TOLERANCE = 1e-5


class Quantized(NamedTuple):
    """Unit vectors as int8 codes, with each vector's scale and the L2 norm of its quantization error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def take(self, indices: np.ndarray) -> "Quantized":
        """Select vectors by index, casting their codes to a float type that gives fast, exact dot products."""
        fits_float32 = self.codes.shape[1] * 127**2 < 2**24
        codes = self.codes[indices].astype(np.float32 if fits_float32 else np.float64)
        return Quantized(codes, self.scales[indices], self.errors[indices])


def quantize(unit_vectors: np.ndarray) -> Quantized:
    """Quantize each unit vector to int8, scaling its largest absolute component to 127."""
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return Quantized(codes, scales, errors.astype(np.float32))


def cosine_bounds(left: Quantized, right: Quantized) -> np.ndarray:
    """Return an upper bound on the true cosine similarity of every pair."""
    bounds = left.codes @ right.codes.T
    bounds *= left.scales[:, None]
    bounds *= right.scales
    bounds += np.outer(1 + left.errors, 1 + right.errors)
    return bounds - (1 - _TOLERANCE)


def _to_scaled_float64(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their L2 norms. Power-of-two scaling preserves cosines and prevents norm overflow."""
    vectors = to_matrix(column).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _compute_lsh_keys(vectors: pa.Array) -> pa.Array:
    dimensions = pc.list_value_length(vectors).to_numpy()
    keys = np.zeros(len(vectors), np.int64)
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        keys[mask] = compute_lsh_keys(
            to_matrix(pa.chunked_array([vectors.filter(mask)]))
        )
    return pa.array(keys)


def _write_strip(members: pa.Table, folder: str) -> pa.Table:
    members = members.sort_by("node")
    vectors, norms = _to_scaled_float64(members["vector"])
    unit_vectors = vectors / norms[:, None]
    (codes, scales, errors), (balls, ball_ids) = quantize(
        unit_vectors
    ), build_ball_cover(unit_vectors)
    to_list_array = partial(
        pa.FixedSizeListArray.from_arrays, list_size=unit_vectors.shape[1]
    )
    prefilter_columns = {
        "ball": ball_ids,
        "codes": to_list_array(codes.ravel()),
        "scale": scales,
        "error": errors,
    }
    parts = {
        "balls": pa.table(
            {"centre": to_list_array(balls.centres.ravel()), "radius": balls.radii}
        ),
        "codes": pa.table(
            {"node": members["node"], "copies": members["copies"], **prefilter_columns}
        ),
        "vectors": members.select(["vector"]),
    }
    name = f"{members['family'][0]}-{members['strip'][0]}"
    for part, table in parts.items():
        with create_file(folder, f"{name}.{part}") as file, pa.ipc.new_stream(
            file, table.schema
        ) as writer:
            writer.write_table(table)
    return members.select(["family", "strip"]).slice(0, 1)


class _StripMembers(NamedTuple):
    """The node ID, input row count, ball ID and quantized codes of each vector in a strip."""

    nodes: np.ndarray
    copies: np.ndarray
    ball: np.ndarray
    quantized: Quantized


class _Strip:
    """A stored strip whose codes and full vectors are loaded lazily."""

    def __init__(self, folder: str, family: int, number: int):
        self._path = f"{folder}/{family}-{number}"
        table = self._read("balls")
        self.balls = Balls(to_matrix(table["centre"]), table["radius"].to_numpy())

    def _read(self, part: str) -> pa.Table:
        with open_file(f"{self._path}.{part}") as file:
            return pa.ipc.open_stream(file).read_all()

    @cached_property
    def members(self) -> _StripMembers:
        """The per-vector data needed by the int8 prefilter."""
        table = self._read("codes")
        quantized = Quantized(
            to_matrix(table["codes"]),
            table["scale"].to_numpy(),
            table["error"].to_numpy(),
        )
        return _StripMembers(
            *(table[name].to_numpy() for name in ("node", "copies", "ball")), quantized
        )

    @cached_property
    def exact(self) -> tuple[np.ndarray, np.ndarray]:
        """The full-precision vectors and their L2 norms."""
        return _to_scaled_float64(self._read("vectors")["vector"])


def _iter_candidate_pairs(
    left: _StripMembers,
    right: _StripMembers,
    candidate_mask: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of index pairs from candidate balls whose int8 upper bound reaches the threshold."""
    for rows, columns in iter_candidate_blocks(candidate_mask, left.ball, right.ball):
        right_block = right.quantized.take(columns)
        batch_size = max(1, _MAX_BATCH_PAIRS // (len(rows) + len(columns)))
        for start in range(0, len(rows), batch_size):
            i, j = np.nonzero(
                cosine_bounds(
                    left.quantized.take(rows[start : start + batch_size]), right_block
                )
                >= threshold
            )
            yield rows[i + start], columns[j]


def _link_tile(
    left: _Strip, right: _Strip, candidate_mask: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return the linked row count and connected-component `root` of each linked vector, both local to this tile."""
    left_members = left.members
    right_members = right.members
    right_offset = 0 if left is right else len(left_members.nodes)
    nodes = np.concatenate([left_members.nodes[:right_offset], right_members.nodes])
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for i, j in _iter_candidate_pairs(
        left_members, right_members, candidate_mask, threshold
    ):
        is_unique_pair = i < j + right_offset
        if is_unique_pair.any():
            (left_vectors, left_norms), (right_vectors, right_norms), i, j = (
                left.exact,
                right.exact,
                i[is_unique_pair],
                j[is_unique_pair],
            )
            is_link = (
                paired_dot_products(left_vectors, i, right_vectors, j)
                / (left_norms[i] * right_norms[j])
                >= threshold
            )
            i, j = i[is_link], j[is_link]
            np.add.at(n_links, i, right_members.copies[j])
            np.add.at(n_links, j + right_offset, left_members.copies[i])
            roots = union_components(roots, i, j + right_offset)
    return pa.record_batch(
        {"node": nodes, "n_links": n_links, "root": nodes[roots]}
    ).filter(pa.array(n_links > 0))


def _link_strips(
    batches: Iterator[pa.RecordBatch], folder: str, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for family, left_id, right_ids in zip(*batch.to_pydict().values()):
            left = _Strip(folder, family, left_id)
            for right_id in right_ids:
                right = (
                    left if right_id == left_id else _Strip(folder, family, right_id)
                )
                candidate_mask = may_link(left.balls, right.balls, threshold)
                if candidate_mask.any():
                    yield _link_tile(left, right, candidate_mask, threshold)


def _assign_strips(distinct_df: DataFrame, strip_vectors: int) -> DataFrame:
    """Assign each `node` a `strip` and a `family`, the minimum node ID of its (label, dimension) group."""
    lsh_key = arrow_udf(_compute_lsh_keys, "bigint")("vector").alias("direction")
    keyed_df = materialize(distinct_df.select("label", "dimension", "node", lsh_key))
    families_df = keyed_df.groupBy("label", "dimension").agg(
        F.min("node").alias("family"), count("*").alias("size")
    )
    members_df = join_dimension(
        keyed_df, families_df.filter("size > 1"), ["label", "dimension"], "inner"
    )
    strip_size_sql = f"greatest(1, {strip_vectors * _REFERENCE_DIMENSION} div greatest(dimension, {_REFERENCE_DIMENSION}))"
    numbered_df = with_row_number(
        members_df, ["family", "direction", "node"], "position"
    )
    return numbered_df.selectExpr(
        "node", "family", f"position div {strip_size_sql} AS strip"
    )


def _find_links(
    distinct_df: DataFrame, threshold: float, strip_vectors: int
) -> DataFrame:
    """Compare all strip pairs within each family and sum the link counts by `node` and `root`."""
    spark = distinct_df.sparkSession
    folder = filesystem.qualify_path(spark, new_scratch_path(spark, "strips"))
    members_df = distinct_df.select("node", "copies", "vector").join(
        _assign_strips(distinct_df, strip_vectors), "node"
    )
    write_strip = partial(_write_strip, folder=folder)
    strips_df = materialize(
        map_groups(
            members_df, ["family", "strip"], write_strip, "family bigint, strip bigint"
        )
    )
    bands_df = strips_df.groupBy("family", expr(f"strip div {_TILES_PER_ROW}")).agg(
        collect_list("strip").alias("band")
    )
    work_items_df = (
        strips_df.join(bands_df, "family")
        .selectExpr(
            "family",
            "strip",
            "filter(sort_array(band), partner -> partner >= strip) AS partners",
        )
        .filter("size(partners) > 0")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            "family",
            "strip",
            "partners",
        )
    )
    link_strips = partial(_link_strips, folder=folder, threshold=threshold)
    links_df = work_items_df.mapInArrow(
        link_strips, "node bigint, n_links bigint, root bigint"
    )
    return links_df.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = THRESHOLD,
    strip_vectors: int = VECTORS_PER_STRIP,
) -> DataFrame:
    """Link all rows with the same `label` whose `embedding` values have a cosine similarity of at least `threshold`.

    Return one row per input row: `vec_id`, `n_links` (number of other rows linked to it), `component_id` (minimum ID
    in its connected component) and `kept` (whether `vec_id` equals `component_id`). Rows are never linked if the label
    is null or the vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different
    dimensions are not compared. Duplicate rows link to each other, and `component_id` is null only if every ID in the
    component is null. Extra columns are ignored, and empty input produces an empty result.

    Identical vectors are deduplicated first. Each label's distinct vectors are then compared in bounded tiles,
    without materializing a row per pair. Clusters that are provably too far apart are pruned. If the data has no such
    structure, all pairs are compared, so the cost is quadratic in the number of distinct vectors per label.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine of {threshold} cannot be a threshold")
    vector = col("embedding")
    fingerprint = struct(
        *(xxhash64(lit(seed), "label", vector).alias(f"hash_{seed}") for seed in (1, 2))
    )
    is_valid = col("label").isNotNull() & is_valid_vector(vector)
    valid_df = embeddings_df.filter(is_valid).select(
        "vec_id", "label", vector.alias("vector"), fingerprint.alias("key")
    )
    distinct_df = materialize(
        valid_df.groupBy("key", "label", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimension": size("vector")}
        )
    )

    links_df = materialize(_find_links(distinct_df, threshold, strip_vectors))
    edges_df = links_df.filter("node != root").selectExpr("root AS a", "node AS b")
    components_df = (
        with_component_ids(
            distinct_df.select("node", "key", "copies", "first_id"), edges_df
        )
        .join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_others")),
            "node",
            "left",
        )
        .selectExpr(
            "key", "zeroifnull(n_others) + copies - 1 AS n_links", "component_id"
        )
    )
    clustered_df = join_dimension(valid_df, components_df, "key", "inner").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = embeddings_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered_df.union(invalid_df).withColumn(
        "kept", equal_null("vec_id", "component_id")
    )
