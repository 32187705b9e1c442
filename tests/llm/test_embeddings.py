"""Tests for near-duplicate vector detection and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from cityhum.llm import nearest_neighbours, queries
from cityhum.llm.balls import (
    build_ball_cover,
    compute_lsh_keys,
    may_link,
    iter_candidate_blocks,
)
from cityhum.llm.definitions import DUPLICATE_VECTORS_SQL
from cityhum.llm.embedding_dedup import (
    cosine_bounds,
    find_near_duplicate_vectors,
    quantize,
)
from cityhum.llm.hnsw import build_graph, layer_shapes, search_graph
from cityhum.llm.nearest_neighbours import (
    EF_CONSTRUCTION,
    DEGREE,
    SEARCH_BREADTH,
    VECTORS_PER_SHARD,
    build_index,
    measure_recall,
    search_index,
    tune_search,
)
from tests.llm.support import embeddings, run_sql, measure_shuffle_writes
from tests.support import assert_same_rows, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def generate_near_threshold_vectors(n_vectors: int, dimension: int) -> np.ndarray:
    """Generate vectors with varying norms, a third of them in one cluster with similarities near the threshold."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_vectors, dimension))
    vectors[::3] = vectors[0] + 0.13 * rng.normal(size=vectors[::3].shape)
    return vectors * rng.lognormal(0, 0.5, (n_vectors, 1))


def generate_clustered_unit_vectors(
    n_vectors: int, dimension: int, n_clusters: int
) -> np.ndarray:
    """Generate unit vectors in clusters whose diameter is close to the distance threshold."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_clusters, dimension))[
        np.arange(n_vectors) % n_clusters
    ]
    vectors += 0.15 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("threshold", [-1, 0, 0.98, 1])
@pytest.mark.parametrize("dimension", [1, 2, 3, 64])
def test_ball_cover_pruning_has_no_false_negatives(dimension, threshold):
    unit_vectors = generate_clustered_unit_vectors(600, dimension, 7)
    for left, right in (
        (unit_vectors[:400], unit_vectors[300:]),
        (unit_vectors[:1], unit_vectors[:2]),
        (unit_vectors[:2], -unit_vectors[:2]),
    ):
        (left_balls, left_assignments), (right_balls, right_assignments) = (
            build_ball_cover(left),
            build_ball_cover(right),
        )
        n_compared = np.zeros((len(left), len(right)))
        for block in iter_candidate_blocks(
            may_link(left_balls, right_balls, threshold),
            left_assignments,
            right_assignments,
        ):
            n_compared[np.ix_(*block)] += 1
        assert (n_compared[left @ right.T >= threshold - 1e-15] == 1).all()


def test_ball_cover_prunes_most_pairs_of_clustered_vectors():
    unit_vectors = generate_clustered_unit_vectors(16_384, 64, 100)
    covers = [
        build_ball_cover(strip)
        for strip in np.split(
            unit_vectors[np.argsort(compute_lsh_keys(unit_vectors))], 32
        )
    ]
    tiles = [
        iter_candidate_blocks(may_link(left_balls, right_balls, 0.98), a, b)
        for left_balls, a in covers
        for right_balls, b in covers
    ]
    assert (
        sum(len(rows) * len(columns) for tile in tiles for rows, columns in tile)
        < 0.05 * len(unit_vectors) ** 2
    )


def test_clustered_duplicates_match_brute_force_with_tile_pruning(spark):
    embeddings_df = embeddings(
        spark,
        [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(
                generate_clustered_unit_vectors(900, 16, 30).tolist()
            )
        ],
    )
    expected = run_sql(DUPLICATE_VECTORS_SQL, embeddings=embeddings_df)
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, strip_vectors=40).toArrow(), expected
    )
    assert len(set(expected["n_links"].to_pylist())) > 10


@pytest.mark.parametrize("dimension", [2, 64, 1_500])
def test_quantized_cosine_bound_is_a_tight_upper_bound(dimension):
    vectors = np.random.default_rng(0).standard_t(3, (300, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = quantize(unit_vectors)
    assert quantized.codes.dtype == np.int8
    slack = (
        cosine_bounds(*[quantized.take(np.arange(300))] * 2)
        - unit_vectors @ unit_vectors.T
    )
    assert 0 < slack.min() and slack.max() < 0.2


def test_links_and_components_match_brute_force_with_small_tiles(spark):
    threshold_angle = np.arccos(0.98)
    arc_vectors = [
        [np.cos(angle), np.sin(angle)]
        for angle in np.cumsum(
            [
                0,
                *[threshold_angle - 1e-9] * 9,
                threshold_angle + 1e-9,
                threshold_angle - 1e-9,
            ]
        )
    ]
    vectors = [
        *generate_near_threshold_vectors(300, 24).tolist(),
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        *[[3.0, 4.0, 0.0]] * 40,
    ]
    rows = [
        (i * 7 % 1_000, vector, (0, 0, 0, 1, None)[i % 5])
        for i, vector in enumerate(vectors)
    ]
    rows += [
        *((2_000 - i, vector, 2) for i, vector in enumerate(arc_vectors)),
        rows[1],
        (None, *rows[2][1:]),
    ]
    embeddings_df = embeddings(spark, rows).selectExpr("*", "1 AS kept", "2 AS copies")
    expected = run_sql(DUPLICATE_VECTORS_SQL, embeddings=embeddings_df)
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, strip_vectors=32).toArrow(), expected
    )
    assert len(set(expected["n_links"].to_pylist())) > 10


def test_shuffle_writes_scale_near_linearly_within_one_label(spark):
    def measure_shuffle(n_vectors: int):
        vectors = np.random.default_rng(0).normal(size=(n_vectors, 32)).tolist()
        embeddings_df = embeddings(
            spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
        )
        return measure_shuffle_writes(
            spark,
            lambda: find_near_duplicate_vectors(
                embeddings_df, strip_vectors=64
            ).collect(),
        )

    assert (measure_shuffle(2_000) < 5 * measure_shuffle(500)).all()


def test_normalization_preserves_direction_at_extreme_magnitudes(spark):
    embeddings_df = embeddings(
        spark,
        [(1, [1e300, 1e300], 0), (2, [1e-300, 1e-300], 0), (3, [1e300, -1e300], 0)],
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(embeddings_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_empty_results(spark):
    empty_df = embeddings(spark, [])
    assert find_near_duplicate_vectors(empty_df).count() == 0
    assert (
        search_index(
            build_index(empty_df), embeddings(spark, [(1, [1.0], 0)]), 5
        ).count()
        == 0
    )


def test_duplicate_vectors_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(DUPLICATE_VECTORS_SQL, embeddings=sample_dir)
    assert_same_rows(queries.duplicate_vectors(spark, sample_dir).toArrow(), expected)


def test_hnsw_recall_on_full_shard_of_random_vectors():
    points = (
        np.random.default_rng(0)
        .normal(size=(VECTORS_PER_SHARD + 200, 64))
        .astype(np.float32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = points[:VECTORS_PER_SHARD]
    query_vectors = points[VECTORS_PER_SHARD:]
    graph = build_graph(vectors, DEGREE, EF_CONSTRUCTION)
    assert len(graph) == sum(
        size * width for size, width in layer_shapes(VECTORS_PER_SHARD, DEGREE)
    )
    retrieved = search_graph(vectors, graph, DEGREE, query_vectors, SEARCH_BREADTH)
    ground_truth = np.argsort(-query_vectors @ vectors.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(true_ids, retrieved_ids)
                for true_ids, retrieved_ids in zip(ground_truth, retrieved)
            ]
        )
        >= 0.9
    )


def test_recall_with_many_near_duplicates_and_varying_norms(spark):
    vectors = generate_near_threshold_vectors(4_000, 32)
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index_df = build_index(embeddings_df, least_shards=2)
    queries_df = embeddings_df.filter("vec_id % 40 = 0")
    dot_products = vectors[::40] @ vectors.T
    dot_products[np.arange(100), np.arange(0, 4_000, 40)] = -np.inf
    full_scan_ids = [
        vec_id
        for *_, vec_id in collect_sorted_rows(
            search_index(index_df, queries_df, 20, None), "query_id", "rank", "vec_id"
        )
    ]
    assert full_scan_ids == np.argsort(-dot_products)[:, :20].ravel().tolist()
    assert measure_recall(index_df, queries_df, 20) >= 0.95


def test_search_probes_few_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 32))[np.arange(3_000) % 60] + 0.3 * rng.normal(
        size=(3_000, 32)
    )
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index_df = build_index(embeddings_df, shard_vectors=60)
    queries_df = embeddings_df.filter("vec_id % 7 = 0")
    search_params = tune_search(index_df, queries_df, 20)
    assert search_params.probes <= index_df.select("cell").distinct().count() / 5
    assert measure_recall(index_df, queries_df, 20, search_params) >= 0.95


def test_tuning_increases_search_breadth_for_high_dimensional_random_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_neighbours, "SEARCH_BREADTH", 48)
    vectors = np.random.default_rng(0).normal(size=(2_000, 768))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    index_df = build_index(embeddings_df, degree=6, breadth=16, least_shards=1)
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    search_params = tune_search(index_df, queries_df, 20)
    assert (
        search_params.breadth > 48
        and measure_recall(index_df, queries_df, 20, search_params) >= 0.9
    )


def test_search_handles_ties_duplicates_invalid_vectors_and_too_few_candidates(spark):
    rows = [(vec_id, [1.0, 0.0], 0) for vec_id in range(40)] + [
        (3, [1.0, 0.0], 1),
        (None, [9.0, 0.0], 0),
    ]
    rows += [
        (50, [1.0, 2.0, 3.0], 0),
        (51, [-1.0, 0.0, 0.0], 0),
        *((60 + i, v, 0) for i, v in enumerate(INVALID_VECTORS)),
    ]
    embeddings_df = embeddings(spark, rows).selectExpr("*", "1 AS shard", "2 AS score")
    assert collect_sorted_rows(
        search_index(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id = 1 OR vec_id >= 51"),
            3,
        )
    ) == [
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
        (51, 1, 50, -1.0),
    ]


def test_sample_queries_return_true_neighbours_with_exact_scores(spark, sample_dir):
    ids, vectors = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    dot_products = np.array(vectors) @ np.array(vectors).T
    np.fill_diagonal(dot_products, -np.inf)
    assert collect_sorted_rows(queries.nearest_vectors(spark, sample_dir)) == [
        (
            ids[query_idx],
            rank,
            ids[neighbour_idx],
            pytest.approx(dot_products[query_idx, neighbour_idx], abs=1e-14),
        )
        for query_idx in range(len(ids))
        if ids[query_idx] % 20 == 0
        for rank, neighbour_idx in enumerate(
            np.argsort(-dot_products[query_idx])[:20], 1
        )
    ]
