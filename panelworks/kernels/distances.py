"""Distance computation and nearest-neighbor search within one tile.

A tile pairs one block of reference points with a subset of the query points routed to that block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from panelworks.kernels.arrays import column, matrix, table

# Number of distances computed per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 200_000

# Search radii are inflated by this factor to allow for rounding error.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9

# Allows for products that underflow in single precision.
_UNDERFLOW_TOLERANCE = 1e-30


def _make_squared_distance_fn(
    targets: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes squared distances to all targets with one matrix product."""
    center = targets.mean(axis=0)
    b = targets - center
    factors = np.vstack([-2 * b.T, np.ones(len(b)), (b * b).sum(axis=1)])

    def compute_squared_distances(points: np.ndarray) -> np.ndarray:
        a = points - center
        sq_norms = (a * a).sum(axis=1, keepdims=True)
        sq_dists = np.hstack([a, sq_norms, np.ones_like(sq_norms)]) @ factors
        # Recompute pairs much closer to each other than to the center, where precision is lost.
        rows, columns = np.divmod(
            np.flatnonzero(sq_dists <= 1e-4 * sq_norms), len(targets)
        )
        sq_dists[rows, columns] = ((points[rows] - targets[columns]) ** 2).sum(axis=1)
        return sq_dists

    return compute_squared_distances


def pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances within one block. Identical points give exactly 0."""
    return _make_squared_distance_fn(points)(points)


def iter_squared_distance_chunks(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each chunk of points, with its squared distances to all targets."""
    distance_fn = _make_squared_distance_fn(targets)
    chunk_size = max(1, _CHUNK_CELLS // len(targets))
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, distance_fn(points[chunk])


def iter_tile_distance_chunks(
    queries: pa.Table, references: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield chunks of query rows with their squared distances; nothing if either table is empty."""
    if queries.num_rows and references.num_rows:
        points = matrix(queries, "vector")
        targets = matrix(references, "vector")
        for chunk, sq_dists in iter_squared_distance_chunks(points, targets):
            yield queries[chunk], sq_dists


def may_have_neighbor(
    points: np.ndarray, targets: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for points guaranteed to have no target within their radius.

    This is a fast single-precision prefilter. Rounding errors can only cause false positives.
    """
    center = targets.mean(axis=0)
    chunk_size = max(1, _CHUNK_CELLS // len(targets))
    scale = np.abs(targets - center).max() or 1.0
    safety_factor = 1 - (targets.shape[1] + 8) * 2.0**-22
    b = (targets - center) / scale
    lower_bounds = np.empty(len(points))
    factors = np.vstack(
        [-2 * b.T, safety_factor * (b * b).sum(axis=1)], dtype=np.float32
    )
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(points), chunk_size):
            a = (points[start : start + chunk_size] - center) / scale
            target_terms = (
                np.hstack([a, np.ones((len(a), 1))], dtype=np.float32) @ factors
            )
            lower_bounds[start : start + chunk_size] = safety_factor * np.einsum(
                "ij,ij->i", a, a
            ) + target_terms.min(axis=1)
        return ~np.isfinite(lower_bounds) | (
            lower_bounds <= (radius / scale) ** 2 + _UNDERFLOW_TOLERANCE
        )


def with_local_knn_radius(block: pa.Table, k: int) -> pa.Table:
    """Add ``reach``: the radius containing ``k`` points of the block, or infinity if it has fewer."""
    radius = np.full(block.num_rows, np.inf)
    if block.num_rows >= k:
        kth_sq_dists = [
            np.partition(sq_dists, k - 1)[:, k - 1]
            for _, sq_dists in iter_tile_distance_chunks(block, block)
        ]
        radius = np.sqrt(np.concatenate(kth_sq_dists)) * RADIUS_TOLERANCE_FACTOR
    return block.append_column("reach", pa.array(radius))


def find_nearest_neighbors(queries: pa.Table, references: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest reference points within each query's search radius (``reach``)."""
    references = references.sort_by("point")
    ids = column(references, "point")
    weights = column(references, "weight")
    targets = matrix(references, "vector")
    k = min(k, references.num_rows)
    empty_ids, empty_floats = ids[:0], np.empty(0)
    results = [(empty_ids, empty_floats, empty_ids, empty_ids, empty_floats)]
    for chunk, sq_dists in iter_tile_distance_chunks(
        queries.sort_by("point"), references
    ):
        radius = column(chunk, "reach")
        candidate_rows = np.flatnonzero(sq_dists.min(axis=1) <= radius**2)
        rows = np.repeat(candidate_rows, k)
        neighbors = np.argpartition(sq_dists[candidate_rows], k - 1)[:, :k].ravel()
        distance = np.linalg.norm(
            matrix(chunk, "vector")[rows] - targets[neighbors], axis=1
        )
        within_radius = distance <= radius[rows]
        rows = rows[within_radius]
        neighbors = neighbors[within_radius]
        query_cols = column(chunk, "point")[rows], column(chunk, "stretch")[rows]
        results.append(
            (*query_cols, ids[neighbors], weights[neighbors], distance[within_radius])
        )
    return table("point stretch neighbour weight distance", results)
