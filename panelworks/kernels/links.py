"""Connected components of the core points in a block or tile, for several density settings at once.

The radii are sorted in ascending order and indexed by *level*. Each core size has its own graph with
one node per point. An edge appears at the first level at which both endpoints are core points within
the radius of each other (their mutual reachability, Campello et al. 2013). For each core size and
then each level, a point's ``components`` holds a node it is known to be connected to, or -1 if the
point is not core at that level.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from panelworks.kernels.arrays import column, lists, matrix, table
from panelworks.kernels.distances import (
    pairwise_squared_distances,
    iter_tile_distance_chunks,
)


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestor := parent[parent], parent):
        parent = ancestor
    return parent


def _union_edges(root: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the given edges and return the smallest node in each node's component."""
    root = root.copy()
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        root = _find_roots(root)
    return root


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    endpoints = np.stack([column(edges, "a"), column(edges, "b")])
    nodes = np.unique(endpoints)
    return nodes, np.searchsorted(nodes, endpoints)


def components(edges: pa.Table) -> pa.Table:
    """Label each node of a small graph with the smallest node in its connected component."""
    nodes, endpoints = _index_nodes(edges)
    return pa.table(
        {
            "node": nodes,
            "component": nodes[_union_edges(np.arange(len(nodes)), endpoints)],
        }
    )


def connected_components_by_level(edges: pa.Table, n_levels: int) -> pa.Table:
    """Compute connected components at each level, using the edges up to that ``level``."""
    nodes, endpoints = _index_nodes(edges)
    roots = _roots_by_level(len(nodes), endpoints, column(edges, "level"), n_levels)
    return pa.table({"node": nodes, "components": lists(nodes[roots])})


def _roots_by_level(
    n_nodes: int, endpoints: np.ndarray, levels: np.ndarray, n_levels: int
):
    roots = [np.arange(n_nodes)]
    for level in range(n_levels):
        roots.append(_union_edges(roots[-1], endpoints[:, levels == level]))
    return np.column_stack(roots[1:])


def with_spanning_forest(block: pa.Table, radii: np.ndarray) -> pa.Table:
    """Add the ``edges`` and ``components`` of the block's minimum spanning forests.

    ``core_from`` holds the first level at which a point is core, for each core size. Each point has
    one edge per core size, stored as its two endpoints and its level. A root's level is ``n_levels``.
    """
    block = block.sort_by("point")
    n_levels = len(radii)
    core_levels = matrix(block, "core_from").T.astype(np.min_scalar_type(n_levels + 1))
    distance_levels = _distances_to_levels(
        pairwise_squared_distances(matrix(block, "vector")), radii
    )
    nodes = (
        column(block, "point") * len(core_levels) + np.arange(len(core_levels))[:, None]
    )
    parents, levels = _prim_spanning_forests(distance_levels, core_levels, n_levels)
    labels = []
    for node_ids, parent, level, core_level in zip(nodes, parents, levels, core_levels):
        roots = _roots_by_level(
            len(node_ids), np.stack([np.arange(len(node_ids)), parent]), level, n_levels
        )
        labels.append(
            np.where(np.arange(n_levels) >= core_level[:, None], node_ids[roots], -1)
        )
    edges = np.stack([nodes, np.take_along_axis(nodes, parents, axis=1), levels]).T
    block = block.append_column("components", lists(np.hstack(labels)))
    return block.append_column("edges", lists(edges.reshape(len(block), -1)))


def _prim_spanning_forests(
    distance_levels: np.ndarray, core_levels: np.ndarray, n_levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's parent and edge level per core size. Roots get level ``n_levels``."""
    size_idx = np.arange(len(core_levels))
    current = np.zeros(len(core_levels), np.int64)
    parents = np.zeros(core_levels.shape, np.int64)
    levels = np.full_like(core_levels, n_levels)
    visited_penalty = np.zeros_like(core_levels)
    for _ in range(len(distance_levels)):
        visited_penalty[size_idx, current] = n_levels + 1
        reachability = np.maximum(
            np.maximum(distance_levels[current], core_levels),
            core_levels[size_idx, current, None],
        )
        is_better = np.maximum(reachability, visited_penalty) < levels
        np.copyto(levels, reachability, where=is_better)
        np.copyto(parents, current[:, None], where=is_better)
        current = np.maximum(levels, visited_penalty).argmin(axis=1)
    return parents, levels


def _majority_components(block: pa.Table) -> np.ndarray:
    """Return the most common component per core size and level, or -1 if no point is core."""
    majorities = []
    for labels in matrix(block, "components").T:
        unique_labels, counts = np.unique(labels[labels >= 0], return_counts=True)
        majorities.append(unique_labels[counts.argmax()] if len(unique_labels) else -1)
    return np.array(majorities)


def _max_non_majority_radius(
    points: pa.Table, majorities: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the largest radius at which each point is core but outside ``majorities``, or -inf."""
    labels = matrix(points, "components")
    is_non_majority = (labels != majorities) & (labels >= 0) & (majorities >= 0)
    by_level = (
        np.ascontiguousarray(is_non_majority.T)
        .reshape(-1, len(radii), len(labels))
        .any(axis=0)
    )
    return np.where(by_level, radii[:, None], -np.inf).max(axis=0)


def with_non_majority_radius(block: pa.Table, radii: np.ndarray) -> pa.Table:
    """Add ``strays_to``: the largest radius at which a point is outside its block's majority component."""
    non_majority_radius = _max_non_majority_radius(
        block, _majority_components(block), radii
    )
    return block.append_column("strays_to", pa.array(non_majority_radius))


def make_search_radius_fn(
    references: pa.Table, radii: np.ndarray, slack: float
) -> Callable[[pa.Table], np.ndarray]:
    """Build a function giving the radius each query must search in a block for connecting edges.

    If two points are not yet connected, there are two cases. Either one is outside its own block's
    majority component, and it queries every block within its radius; or the majority components of
    the two blocks are not connected, and the point in the earlier block queries the later block.
    """
    reference_block = references["block"][0].as_py()
    majorities = _majority_components(references)

    def get_search_radius(queries: pa.Table) -> np.ndarray:
        query_block = column(queries, "block")
        radius = column(queries, "strays_to")
        if (query_block < reference_block).any():
            non_majority_radius = _max_non_majority_radius(queries, majorities, radii)
            radius = np.where(
                query_block < reference_block,
                np.maximum(radius, non_majority_radius),
                radius,
            )
        return np.where(query_block == reference_block, -np.inf, radius + slack)

    return get_search_radius


def find_edges_within_radius(
    queries: pa.Table, references: pa.Table, radii: np.ndarray
) -> pa.Table:
    """Run ``find_connecting_edges`` on only the points with a match within a query's ``reach``."""
    query_masks = []
    reference_mask = np.zeros(references.num_rows, dtype=bool)
    for chunk, sq_distances in iter_tile_distance_chunks(queries, references):
        in_radius = sq_distances <= column(chunk, "reach")[:, None] ** 2
        query_masks.append(in_radius.any(axis=1))
        reference_mask |= in_radius.any(axis=0)
    return find_connecting_edges(
        queries.filter(np.concatenate(query_masks)),
        references.filter(reference_mask),
        radii,
    )


def find_connecting_edges(
    queries: pa.Table, references: pa.Table, radii: np.ndarray
) -> pa.Table:
    """Return edges between known components that preserve the connectivity of the tile's point pairs.

    Each query point takes its lowest-level edge, then prunes every edge to a reference point that is
    already connected to the chosen endpoint at that edge's level. This repeats on the few edges left.
    """
    n_levels = len(radii)
    edges = [np.empty((0, 3), np.int64)]
    if queries.num_rows and references.num_rows:
        ref_labels_by_size = _components_by_size(references, n_levels)
        merge_levels_by_size = [
            _pairwise_merge_levels(labels) for labels in ref_labels_by_size
        ]
    for chunk, sq_distances in iter_tile_distance_chunks(queries, references):
        distance_levels = _distances_to_levels(sq_distances, radii)
        for query_labels, ref_labels, merge_levels in zip(
            _components_by_size(chunk, n_levels),
            ref_labels_by_size,
            merge_levels_by_size,
        ):
            core_levels = (query_labels < 0).sum(
                axis=1, keepdims=True, dtype=distance_levels.dtype
            )
            levels = np.maximum(
                np.maximum(distance_levels, core_levels), merge_levels.diagonal().copy()
            )
            while len(rows := np.flatnonzero(levels.min(axis=1) < n_levels)):
                query_labels = query_labels[rows]
                levels = levels[rows]
                best = levels.argmin(axis=1)
                level = levels.min(axis=1)
                endpoints = (
                    query_labels[np.arange(len(rows)), level],
                    ref_labels[best, level],
                )
                edges.append(
                    np.column_stack([*endpoints, level])[np.not_equal(*endpoints)]
                )
                levels[levels >= merge_levels[best]] = n_levels
    return table("a b level", [tuple(np.unique(np.concatenate(edges), axis=0).T)])


def _distances_to_levels(sq_distances: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Convert squared distances to levels by counting the radii each distance exceeds."""
    levels = np.zeros(sq_distances.shape, np.min_scalar_type(len(radii) + 1))
    for radius in radii:
        levels += (sq_distances > radius**2).view(np.uint8)
    return levels


def _components_by_size(points: pa.Table, n_levels: int) -> np.ndarray:
    return (
        matrix(points, "components")
        .reshape(points.num_rows, -1, n_levels)
        .swapaxes(0, 1)
    )


def _pairwise_merge_levels(labels: np.ndarray) -> np.ndarray:
    """Return the first level at which each pair shares a component. The diagonal is the first core level."""
    levels = np.zeros(
        (len(labels), len(labels)), np.min_scalar_type(labels.shape[1] + 1)
    )
    for level_labels in labels.T:
        codes = np.unique(level_labels, return_inverse=True)[1].astype(np.int32)
        levels += (codes[:, None] != np.where(level_labels < 0, -1, codes)).view(
            np.uint8
        )
    return levels
