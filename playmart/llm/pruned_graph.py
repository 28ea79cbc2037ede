"""Batched construction and search of a navigable graph over one shard of vectors.

Based on Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search on a
single node" (2019). Adjacency lists are rows of node ids, padded with the node count as a sentinel.
"""

import numpy as np

ENTRY_POINTS = 32

_POINT_BATCH_SIZE = 256


def select_entry_points(points: np.ndarray) -> np.ndarray:
    """Select the medoid and evenly spaced nodes, so searches do not get stuck in a dense cluster."""
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    return np.union1d(
        [medoid], np.linspace(0, len(points) - 1, ENTRY_POINTS - 1).astype(int)
    )


def build_edges(
    points: np.ndarray, degree: int, beam_width: int, relax: float
) -> np.ndarray:
    """Build up to ``degree`` diverse out-edges per point, in two passes over the points.

    The nodes expanded by a greedy search for each point are pruned to select its neighbours, then
    reverse edges are added. Adjacency lists may exceed ``degree`` by 50% before being pruned again.
    """
    num_nodes = len(points)
    rng = np.random.default_rng(0)
    edges = np.full((num_nodes, degree + degree // 2), num_nodes, np.int32)
    edges[:, : degree // 4] = rng.integers(num_nodes, size=(num_nodes, degree // 4))
    entry_points = select_entry_points(points)
    for pass_relax in (1.0, relax):
        for nodes in _split_batches(rng.permutation(num_nodes)):
            _, expanded = beam_search(
                points, edges, entry_points, points[nodes], beam_width
            )
            neighbours = prune(
                points, nodes, np.hstack([expanded, edges[nodes]]), degree, pass_relax
            )
            edges[nodes] = num_nodes
            edges[nodes, :degree] = neighbours
            _add_reverse_edges(points, edges, nodes, neighbours, pass_relax)
    batches = _split_batches(np.arange(num_nodes))
    return np.vstack(
        [prune(points, nodes, edges[nodes], degree, relax) for nodes in batches]
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and the nodes expanded for each query.

    Each beam entry packs the squared distance, node id and an "expanded" bit into a sortable int64.
    """
    num_nodes = len(points)
    sentinel = np.iinfo(np.int32).max << 32 | num_nodes << 1 | 1
    beams = np.full((len(queries), beam_width), sentinel)
    seen = np.zeros((len(queries), num_nodes + 1), bool)
    seen[:, num_nodes] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], candidates])
        query_idx = active[row]
        node_ids = candidates[row, column]
        seen[query_idx, node_ids] = True
        sq_dist = _squared_norms(points.take(node_ids, 0) - queries.take(query_idx, 0))
        new_entries = np.full(candidates.shape, sentinel)
        new_entries[row, column] = (
            sq_dist.view(np.int32).astype(np.int64) << 32 | node_ids << 1
        )
        beams[active] = merged = np.sort(np.hstack([beams[active], new_entries]))[
            :, :beam_width
        ]

        nearest_unexpanded = (merged & 1).argmin(axis=1)
        has_unexpanded = merged[np.arange(len(active)), nearest_unexpanded] & 1 == 0
        active = active[has_unexpanded]
        nearest_unexpanded = nearest_unexpanded[has_unexpanded]
        beams[active, nearest_unexpanded] |= 1
        expanded.append(np.full(len(queries), num_nodes))
        expanded[-1][active] = _unpack_node_ids(beams[active, nearest_unexpanded])
        candidates = edges[expanded[-1][active]]
    return _unpack_node_ids(beams), np.stack(expanded, axis=1)


def prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relax: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping occluded candidates.

    A candidate is occluded if it is at least ``relax`` times closer to a selected neighbour than to
    the node. A strict pass (factor 1) runs first, so nearby candidates cannot displace long edges.
    """
    num_nodes = len(points)
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates)
    is_available = (candidates < num_nodes) & (candidates != nodes[:, None])
    is_available[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    deltas = points.take(candidates, 0, mode="clip") - points[nodes, None]
    node_sq_dist = _squared_norms(deltas)
    min_neighbour_sq_dist = np.full(node_sq_dist.shape, np.inf, np.float32)
    neighbours = np.full((len(nodes), degree), num_nodes, np.int32)
    out_degrees = np.zeros(len(nodes), int)
    for factor in sorted({1.0, relax}):
        while True:
            is_eligible = (
                is_available
                & (factor**2 * min_neighbour_sq_dist > node_sq_dist)
                & (out_degrees < degree)[:, None]
            )
            nearest = np.where(is_eligible, node_sq_dist, np.inf).argmin(axis=1)
            active = np.flatnonzero(is_eligible[rows, nearest])
            if not len(active):
                break
            dot_products = (deltas @ deltas[rows, nearest, :, None])[:, :, 0]
            neighbour_sq_dist = (
                node_sq_dist + node_sq_dist[rows, nearest, None] - 2 * dot_products
            )
            min_neighbour_sq_dist[active] = np.minimum(
                min_neighbour_sq_dist, neighbour_sq_dist
            )[active]
            neighbours[active, out_degrees[active]] = candidates[
                active, nearest[active]
            ]
            is_available[active, nearest[active]] = False
            out_degrees[active] += 1
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    relax: float,
) -> None:
    """Add the reverse of each selected edge, pruning an adjacency list whenever it is full."""
    num_nodes = len(points)
    degree = neighbours.shape[1]
    row, column = np.nonzero(neighbours < num_nodes)
    sources = neighbours[row, column]
    targets = nodes[row]
    is_missing = (edges[sources] != targets[:, None]).all(axis=1)
    sources = sources[is_missing]
    targets = targets[is_missing]
    while len(sources):
        unique_sources, first_idx = np.unique(sources, return_index=True)
        for full_nodes in _split_batches(
            unique_sources[edges[unique_sources, -1] < num_nodes]
        ):
            edges[full_nodes, :degree] = prune(
                points, full_nodes, edges[full_nodes], degree, relax
            )
            edges[full_nodes, degree:] = num_nodes
        edges[unique_sources, (edges[unique_sources] < num_nodes).sum(axis=1)] = (
            targets[first_idx]
        )
        sources = np.delete(sources, first_idx)
        targets = np.delete(targets, first_idx)


def _split_batches(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[i : i + _POINT_BATCH_SIZE]
        for i in range(0, len(nodes), _POINT_BATCH_SIZE)
    ]


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFF_FFFF) >> 1


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
