"""Nearest-centroid search for a block of integer points, pruned by the block's bounding box."""

from typing import NamedTuple, Self

import numpy as np


class Zone(NamedTuple):
    """Points in the bounding box ``low`` to ``high``, ``packed`` as offsets from ``low``."""

    low: np.ndarray
    high: np.ndarray
    packed: bytes

    @classmethod
    def around(cls, points: np.ndarray) -> Self:
        low, high = points.min(axis=0), points.max(axis=0)
        return cls(low, high, (points - low).astype(_offset_dtype(low, high)).tobytes())

    def points(self) -> np.ndarray:
        offsets = np.frombuffer(self.packed, _offset_dtype(self.low, self.high))
        return offsets.astype(np.int64).reshape(-1, len(self.low)) + self.low

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the indices of centroids that may be nearest, or tied, somewhere in the box.

        The anchor is the centroid with the smallest maximum distance to the box. Another centroid
        is pruned if its minimum distance to the box exceeds that bound, or if even the corner most
        favourable to it is closer to the anchor (Kanungo et al. 2002).
        """
        low, high, centroids = _to_exact_dtype(self.low, self.high, centroids)
        min_sq_dists = _squared_norms(
            np.maximum(np.maximum(low - centroids, centroids - high), 0)
        )
        max_sq_dists = _squared_norms(np.maximum(centroids - low, high - centroids))
        in_range = np.flatnonzero(min_sq_dists <= max_sq_dists.min())
        anchor = centroids[max_sq_dists.argmin()]
        corners = np.where(centroids[in_range] > anchor, high, low)
        return in_range[
            _squared_norms(corners - centroids[in_range])
            <= _squared_norms(corners - anchor)
        ]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it.

        Ties go to the lowest index. Distances are Python integers if they might overflow 64 bits.
        """
        candidates = self.candidates(centroids)
        points, candidate_centroids = _to_exact_dtype(
            self.points(), centroids[candidates]
        )
        partial_dists = (
            _squared_norms(candidate_centroids) - 2 * points @ candidate_centroids.T
        )
        distances = partial_dists.min(axis=1) + _squared_norms(points)
        dtype = object if distances.dtype == object else np.int64
        return candidates[partial_dists.argmin(axis=1)], distances.astype(dtype)


def _offset_dtype(low: np.ndarray, high: np.ndarray) -> np.dtype:
    return np.min_scalar_type((high - low).max()).newbyteorder("<")


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=-1)


def _to_exact_dtype(*vectors: np.ndarray) -> list[np.ndarray]:
    """Cast to float64 if it represents squared distances exactly, otherwise to Python integers."""
    max_abs = max(int(np.abs(x).max()) for x in vectors)
    fits_float64 = vectors[0].shape[-1] * (2 * max_abs) ** 2 < 2**53
    return [x.astype(np.float64 if fits_float64 else object) for x in vectors]
