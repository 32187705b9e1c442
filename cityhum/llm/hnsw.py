"""Per-shard hierarchical navigable small world (HNSW) graph for inner product search (Malkov and Yashunin, 2018).

Vectors arrive in random order, so each layer is simply a prefix of them. A layer is a flat adjacency array with
a fixed number of neighbours per node, where a node's own ID marks an empty slot. Searches and insertions run
in batches so that they can be vectorized with NumPy.

Each candidate is packed into one integer that sorts nearest first: negated inner product, node ID, expanded flag.
"""

import numpy as np

from cityhum.llm.arrays import is_run_start, paired_dot_products, places

_EMPTY_CANDIDATE = np.iinfo(np.int64).max
_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_UPPER_LAYER_EF = 8
_MAX_BATCH_VALUES = 2**20


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, neighbours per node) for each layer, from the bottom up."""
    shapes = [(n_nodes, 2 * degree + 1)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


def _candidates(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32).astype(np.int64)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    """Return the node ID of each candidate, or -1 for an empty slot."""
    return np.where(candidates == _EMPTY_CANDIDATE, -1, (candidates & 0xFFFFFFFF) >> 1)


def _merge_candidates(
    existing: np.ndarray, rows: np.ndarray, candidates: np.ndarray, width: int
) -> np.ndarray:
    """Merge candidates into `existing` and keep the `width` nearest per row. The `rows` indices must be sorted."""
    columns = places(rows)
    added = np.full(
        (len(existing), max(columns.max(initial=0) + 1, width - existing.shape[1])),
        _EMPTY_CANDIDATE,
    )
    added[rows, columns] = candidates
    return np.sort(np.hstack([existing, added]), axis=1)[:, :width]


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    breadth: int,
):
    """Run a beam search from the entry points and return the `breadth` nearest candidates found per query."""
    beam = np.full((len(queries), breadth), _EMPTY_CANDIDATE)
    is_visited = np.zeros(len(queries) * len(layer), bool)
    rows, columns = np.nonzero(entry_points >= 0)
    flat_indices = rows * len(layer) + entry_points[rows, columns]
    while len(flat_indices):
        flat_indices = np.sort(flat_indices[~is_visited[flat_indices]])
        flat_indices = flat_indices[is_run_start(flat_indices)]
        is_visited[flat_indices] = True
        rows, nodes = np.divmod(flat_indices, len(layer))
        candidates = _candidates(
            paired_dot_products(queries, rows, vectors, nodes), nodes
        )
        is_nearer = candidates < beam[rows, -1]
        beam = _merge_candidates(beam, rows[is_nearer], candidates[is_nearer], breadth)

        rows, columns = np.nonzero(beam & 1 == 0)
        should_expand = places(rows) < _EXPANDED_PER_STEP
        rows = rows[should_expand]
        columns = columns[should_expand]
        beam[rows, columns] |= 1
        flat_indices = (
            rows[:, None] * len(layer) + layer[_decode_node_ids(beam[rows, columns])]
        ).ravel()
    return beam


def _select_diverse(
    vectors: np.ndarray, candidates: np.ndarray, base_nodes: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` of each base node's sorted candidates using the HNSW neighbour selection heuristic.

    Candidates nearer to the base node than to any previously selected candidate take priority.
    """
    selected = [candidates[:0, :count]]
    step = max(1, _MAX_BATCH_VALUES // (candidates.shape[1] * vectors.shape[1]))
    for start in range(0, len(candidates), step):
        batch = candidates[start : start + step]
        batch_vectors = vectors[_decode_node_ids(batch)]
        base_scores = vectors[
            base_nodes[start : start + step], None
        ] @ batch_vectors.transpose(0, 2, 1)
        dominates = batch_vectors @ batch_vectors.transpose(0, 2, 1) > base_scores
        is_pruned = batch == _EMPTY_CANDIDATE
        for rank in range(batch.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        top_indices = np.argsort(is_pruned, axis=1, kind="stable")[:, :count]
        selected.append(np.take_along_axis(batch, top_indices, axis=1))
    return np.vstack(selected)


def _connect_nodes(
    vectors: np.ndarray,
    links: np.ndarray,
    nodes: np.ndarray,
    beam: np.ndarray,
    degree: int,
) -> np.ndarray:
    """Link new nodes bidirectionally to their search results and to each other. Return the updated node IDs."""
    batch_candidates = _candidates(vectors[nodes] @ vectors[nodes].T, nodes)
    batch_candidates[np.triu_indices(len(nodes))] = _EMPTY_CANDIDATE
    nearest = np.sort(np.hstack([beam, batch_candidates]), axis=1)[:, : beam.shape[1]]
    links[nodes, :degree] = selected = _select_diverse(vectors, nearest, nodes, degree)

    rows, columns = np.nonzero(selected != _EMPTY_CANDIDATE)
    forward_links = selected[rows, columns]
    width = links.shape[1]
    order = np.argsort(_decode_node_ids(forward_links), kind="stable")
    targets, target_indices = np.unique(
        _decode_node_ids(forward_links)[order], return_inverse=True
    )
    reverse_links = forward_links >> 32 << 32 | nodes[rows] << 1
    merged = _merge_candidates(
        links[targets], target_indices, reverse_links[order], width + degree // 2
    )
    needs_pruning = merged[:, width] != _EMPTY_CANDIDATE
    merged[needs_pruning, :width] = _select_diverse(
        vectors, merged[needs_pruning], targets[needs_pruning], width
    )
    links[targets] = merged[:, :width]
    return np.concatenate([nodes, targets])


def build_graph(vectors: np.ndarray, degree: int, breadth: int) -> np.ndarray:
    """Build the graph from randomly ordered float32 vectors and return all layers as one flat adjacency array.

    In the bottom layer, each node's last neighbour is the next node. This ring keeps every node reachable, even a
    low-norm vector that is no node's nearest neighbour, and lets searches escape clusters of near-duplicates.
    """
    shapes = layer_shapes(len(vectors), degree)
    layers = [
        np.repeat(np.arange(size, dtype=np.int32), width).reshape(size, width)
        for size, width in shapes
    ]
    links = [
        np.full((size, min(width, 2 * degree)), _EMPTY_CANDIDATE)
        for size, width in shapes
    ]
    start = 1
    while start < len(vectors):
        stop = min(
            start + _BATCH_SIZE,
            2 * start + degree,
            *(size for size, _ in shapes if size > start)
        )
        nodes = np.arange(start, stop)
        entry_points = np.zeros((stop - start, 1), np.int64)
        for layer, layer_links in zip(reversed(layers), reversed(links)):
            in_layer = start < len(layer)
            beam = _search_layer(
                vectors,
                layer,
                vectors[nodes],
                entry_points,
                breadth if in_layer else _UPPER_LAYER_EF,
            )
            entry_points = _decode_node_ids(beam)
            if in_layer:
                updated = _connect_nodes(vectors, layer_links, nodes, beam, degree)
                neighbours = _decode_node_ids(layer_links[updated])
                layer[updated, : layer_links.shape[1]] = np.where(
                    neighbours < 0, updated[:, None], neighbours
                )
        start = stop
    layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
    return np.concatenate([layer.ravel() for layer in layers])


def search_graph(
    vectors: np.ndarray,
    graph: np.ndarray,
    degree: int,
    queries: np.ndarray,
    breadth: int,
) -> np.ndarray:
    """Return the `breadth` nearest nodes found per query, padded with -1 if the graph has fewer nodes."""
    nearest = np.zeros((len(queries), 1), np.int64)
    stop = len(graph)
    for size, width in reversed(layer_shapes(len(vectors), degree)):
        layer = graph[stop - size * width : stop].reshape(size, width)
        stop = stop - size * width
        nearest = _decode_node_ids(
            _search_layer(
                vectors, layer, queries, nearest, _UPPER_LAYER_EF if stop else breadth
            )
        )
    return nearest
