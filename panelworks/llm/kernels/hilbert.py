"""Hilbert curve indexing for spatial ordering of points (Skilling 2004)."""

from typing import NamedTuple

import numpy as np

# The index must fit in a signed 64-bit integer, which allows 3 bits per axis at 20 axes.
_INDEX_BITS = 62
_MAX_AXES = 20
_MAX_BITS = 10


class HilbertCurve(NamedTuple):
    """A Hilbert curve over the selected ``axes``, with one row of bin ``edges`` per axis."""

    axes: np.ndarray
    edges: np.ndarray

    def index(self, points: np.ndarray) -> np.ndarray:
        cells = [
            np.searchsorted(bin_edges, points[:, axis])
            for axis, bin_edges in zip(*self)
        ]
        return hilbert_index(np.array(cells), bits=self.edges.shape[1].bit_length())


def fit_hilbert_curve(sample: np.ndarray) -> HilbertCurve:
    """Fit a curve to the sample's highest-variance axes, using quantiles as bin edges."""
    axes = np.argsort(-sample.std(axis=0), kind="stable")[:_MAX_AXES]
    n_bins = 1 << min(_INDEX_BITS // len(axes), _MAX_BITS)
    return HilbertCurve(
        axes, np.quantile(sample[:, axes], np.arange(1, n_bins) / n_bins, axis=0).T
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``. Entries must be below ``2**bits``."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in x:
            is_set = -(axis >> bit & 1)
            swap_mask = (x[0] ^ axis) & low_mask & ~is_set
            x[0] ^= swap_mask | low_mask & is_set
            axis ^= swap_mask
    x = np.bitwise_xor.accumulate(x)
    last_axis = x[-1].copy()
    for bit in range(1, bits):
        x ^= -(last_axis >> bit & 1) & (1 << bit) - 1
    weights = 1 << np.arange(len(x))[::-1]
    return sum(weights @ (x >> bit & 1) << len(x) * bit for bit in range(bits))
