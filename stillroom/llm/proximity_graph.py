"""A single-layer proximity graph with robust pruning over one shard of unit vectors (Vamana; Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with the point count as a sentinel. Distances
are squared Euclidean. Insertion and search are batched (Manohar et al., 2024), and each step is vectorised.
"""

import numpy as np

from stillroom.llm.arrays import counts_to_offsets, concat_ranges

_BATCH = 256


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest total distance to all others."""
    return int((points @ points.mean(0)).argmax())


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Insert points in batches that double up to ``_BATCH``: find candidates, prune them, and add reverse edges."""
    num_points = len(points)
    entry_point = find_medoid(points)
    graph = np.full((num_points, degree), num_points)
    insertion_order = np.delete(np.arange(num_points), entry_point)
    num_inserted = 0
    while num_inserted < len(insertion_order):
        batch = insertion_order[
            num_inserted : num_inserted + min(num_inserted + 1, _BATCH)
        ]
        candidates = greedy_search(points, graph, entry_point, points[batch], beam)
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        sources, columns = np.nonzero(graph[batch] < num_points)
        reverse_edges = edges_to_adjacency(
            graph[batch][sources, columns], batch[sources], num_points
        )[:, :degree]
        affected_nodes = np.flatnonzero(reverse_edges[:, 0] < num_points)
        graph[affected_nodes] = robust_prune(
            points,
            affected_nodes,
            np.hstack([graph[affected_nodes], reverse_edges[affected_nodes]]),
            degree,
            alpha,
        )
        num_inserted += len(batch)
    return graph


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_points: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists."""
    degrees = np.bincount(sources, minlength=num_points)
    graph = np.full((num_points, max(degrees.max(), 1)), num_points)
    order = np.argsort(sources, kind="stable")
    graph[sources[order], concat_ranges(0, degrees)] = targets[order]
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than to the node.
    """
    distances = _distances(points, candidates, points[nodes])
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points.take(candidates, 0, mode="clip")
    keep_mask = (
        alpha**2 * (2 - 2 * (vectors @ vectors.transpose(0, 2, 1)))
        > distances[:, None, :]
    )
    eligible = candidates < len(points)
    rows = np.arange(len(nodes))
    neighbours = np.full((len(nodes), degree), len(points))
    for slot in range(degree):
        nearest = eligible.argmax(1)
        neighbours[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], len(points)
        )
        eligible &= keep_mask[rows, nearest]
        eligible[rows, nearest] = False
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Find ``beam`` approximate nearest neighbours per query by repeatedly expanding the closest unexpanded node."""
    num_points = len(points)
    active = np.arange(len(queries))
    candidates = np.full((len(queries), beam), num_points)
    distances = np.full((len(queries), beam), np.inf, points.dtype)
    visited, expanded = np.zeros((2, len(queries), num_points + 1), bool)
    frontier = np.full((len(queries), 1), entry_point)
    while len(active):
        rows = active[:, None]
        frontier = np.where(visited[rows, frontier], num_points, frontier)
        visited[rows, frontier] = True
        merged_distances = np.hstack(
            [distances[active], _distances(points, frontier, queries[active])]
        )
        nearest = np.argpartition(merged_distances, beam, axis=1)[:, :beam]
        candidates[active] = np.take_along_axis(
            np.hstack([candidates[active], frontier]), nearest, 1
        )
        distances[active] = np.take_along_axis(merged_distances, nearest, 1)
        unexpanded_distances = np.where(
            expanded[rows, candidates[active]], np.inf, distances[active]
        )
        has_unexpanded = np.isfinite(unexpanded_distances.min(1))
        active = active[has_unexpanded]
        next_nodes = candidates[active, unexpanded_distances.argmin(1)[has_unexpanded]]
        expanded[active, next_nodes] = True
        frontier = graph[next_nodes]
    return candidates


def expand_range(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, point) index pairs reachable from each query's seeds while staying within ``max_distance``.

    Edges are traversed in both directions, since pruning can leave a point in a dense cluster with no incoming edges.
    """
    num_points = len(points)
    adjacency = np.zeros((num_points + 1, num_points + 1), bool)
    adjacency[np.arange(num_points)[:, None], graph] = True
    adjacency = (adjacency | adjacency.T)[:num_points, :num_points]
    degrees = adjacency.sum(1)
    neighbours = np.nonzero(adjacency)[1]
    offsets = counts_to_offsets(degrees)
    match_mask = np.zeros((len(queries), num_points), bool)
    for batch_start in range(0, len(queries), _BATCH // 4):
        batch_seeds = seeds[batch_start : batch_start + _BATCH // 4]
        visited, reached = np.zeros((2, len(batch_seeds), num_points + 1), bool)
        reached[np.arange(len(batch_seeds))[:, None], batch_seeds] = visited[
            :, num_points
        ] = True
        while len((frontier := np.nonzero(reached & ~visited))[0]):
            visited |= reached
            in_range = (
                2
                - 2
                * paired_dot_products(
                    queries, batch_start + frontier[0], points, frontier[1]
                )
                <= max_distance
            )
            rows = frontier[0][in_range]
            nodes = frontier[1][in_range]
            match_mask[batch_start + rows, nodes] = True
            reached[
                np.repeat(rows, degrees[nodes]),
                neighbours[concat_ranges(offsets[nodes], degrees[nodes])],
            ] = True
    return np.nonzero(match_mask)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to limit memory use."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, (1 << 17) // left.shape[1])
    for batch_start in range(0, len(products), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def _distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    products = (points.take(nodes, 0, mode="clip") @ queries[:, :, None])[:, :, 0]
    return np.where(nodes < len(points), 2 - 2 * products, np.inf)
