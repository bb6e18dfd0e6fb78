"""A flat, robust-pruned neighbour graph over one shard of unit vectors (Subramanya et al., 2019).

The adjacency array has one row of neighbour ids per node, padded with the node's own id.
"""

from collections.abc import Iterator

import numpy as np

# Prune a candidate if it is this many times closer to a selected neighbour than to the node.
_ALPHA = 1.2
_BATCH_SIZE = 256


def find_medoid(vectors: np.ndarray) -> int:
    """Return the node closest to the centroid, used as the entry point for every search."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the graph in growing batches: search for candidates, prune, and add reverse edges."""
    num_nodes = len(vectors)
    entry_point = find_medoid(vectors)
    graph = np.repeat(np.arange(num_nodes)[:, None], degree, axis=1)
    order = np.random.default_rng(num_nodes).permutation(num_nodes)
    num_inserted = 0
    while num_inserted < num_nodes:
        batch = order[
            num_inserted : num_inserted + min(max(num_inserted, 4), _BATCH_SIZE)
        ]
        visited = greedy_search(vectors, graph, entry_point, vectors[batch], beam_width)
        # The search cannot reach nodes in the same batch, so add the nearest ones as candidates.
        batch_neighbours = batch[
            np.argsort(-vectors[batch] @ vectors[batch].T, axis=1)[:, :4]
        ]
        candidates = np.hstack([visited, batch_neighbours, graph[batch]])
        graph[batch] = robust_prune(vectors, batch, candidates, degree)
        _add_reverse_edges(vectors, graph, batch)
        num_inserted += len(batch)
    return graph


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and prune those it occludes."""
    rows = np.arange(len(nodes))
    points = vectors[candidates]
    distances = _distances(points, vectors[nodes])
    distances[candidates == nodes[:, None]] = np.inf
    scaled_pairwise = np.maximum(1 - points @ points.transpose(0, 2, 1), 0) * _ALPHA**2
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        selected = candidates[rows, nearest]
        has_candidate = np.isfinite(distances[rows, nearest])
        if not has_candidate.any():
            break
        neighbours[has_candidate, slot] = selected[has_candidate]
        distances[
            (scaled_pairwise[rows, nearest] <= distances)
            | (candidates == selected[:, None])
        ] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nodes visited by a best-first search for each query."""
    rows = np.arange(len(queries))
    degree = graph.shape[1]
    candidates = np.full((len(queries), beam_width * degree), entry_point)
    distances = np.full(candidates.shape, np.inf, np.float32)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, entry_point] = True
    visited = np.full((len(queries), beam_width), entry_point)
    for step in range(1, beam_width):
        neighbours = graph[visited[:, step - 1]]
        slots = slice((step - 1) * degree, step * degree)
        neighbour_distances = _distances(vectors[neighbours], queries)
        candidates[:, slots] = neighbours
        distances[:, slots] = np.where(
            seen[rows[:, None], neighbours], np.inf, neighbour_distances
        )
        seen[rows[:, None], neighbours] = True
        nearest = distances[:, : slots.stop].argmin(axis=1)
        visited[:, step] = candidates[rows, nearest]
        distances[rows, nearest] = np.inf
    return visited


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> Iterator[np.ndarray]:
    """For each query, yield the nodes found with a cosine similarity of at least ``min_cosine``.

    A greedy search from the medoid seeds a breadth-first search, which follows edges in both
    directions while it keeps finding nodes in range, so the number of results is not capped. In a
    self-search (``queries is vectors``), each query's own node is also used as a seed.
    """
    adjacency = np.eye(len(vectors), dtype=bool)
    adjacency[np.arange(len(vectors))[:, None], graph] = True
    adjacency |= adjacency.T
    entry_point = find_medoid(vectors)
    for start in range(0, len(queries), _BATCH_SIZE):
        paths = greedy_search(
            vectors,
            graph,
            entry_point,
            queries[start : start + _BATCH_SIZE],
            beam_width,
        )
        for query_index, path in enumerate(paths, start):
            seen, matches = np.zeros(len(vectors), bool), []
            frontier = np.unique(
                np.append(path, query_index) if queries is vectors else path
            )
            while len(frontier):
                seen[frontier] = True
                matches.append(
                    frontier[vectors[frontier] @ queries[query_index] >= min_cosine]
                )
                frontier = np.flatnonzero(adjacency[matches[-1]].any(axis=0) & ~seen)
            yield np.concatenate(matches)


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    """Add reverse edges to the new nodes, shortest first, and prune nodes over the degree limit."""
    degree = graph.shape[1]
    sources = np.repeat(batch, degree)
    targets = graph[batch].ravel()
    order = np.lexsort(
        (_distances(vectors[graph[batch]], vectors[batch]).ravel(), targets)
    )
    order = order[sources[order] != targets[order]]
    nodes, group_starts, group_ids = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    ranks = np.arange(len(order)) - group_starts[group_ids]
    reverse_edges = np.repeat(nodes[:, None], degree // 2, axis=1)
    within_limit = ranks < reverse_edges.shape[1]
    reverse_edges[group_ids[within_limit], ranks[within_limit]] = sources[order][
        within_limit
    ]
    candidates = np.hstack([graph[nodes], reverse_edges])
    is_padding = candidates == nodes[:, None]
    packed = np.take_along_axis(
        candidates, np.argsort(is_padding, axis=1, kind="stable"), axis=1
    )
    graph[nodes] = packed[:, :degree]
    overflow_rows = np.flatnonzero((~is_padding).sum(axis=1) > degree)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        chunk = overflow_rows[start : start + _BATCH_SIZE]
        graph[nodes[chunk]] = robust_prune(
            vectors, nodes[chunk], candidates[chunk], degree
        )


def _distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the cosine distance (half the squared L2) from each query to each of its points."""
    return np.maximum(1 - (points @ queries[:, :, None])[:, :, 0], 0)
