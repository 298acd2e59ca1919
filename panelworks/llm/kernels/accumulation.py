"""Pairwise L1 distances between sparse rows, using row-wise accumulation (Gustavson 1978).

A row stores only the terms it contains. All other terms implicitly take the row's baseline value,
which is a lower bound on its stored values.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelworks.llm.kernels import ragged


class SparseRows(NamedTuple):
    """CSR layout: row ``i`` has its ``terms`` and ``values`` at ``offsets[i]:offsets[i + 1]``."""

    baselines: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def compute_distance_corrections(
    rows: SparseRows, peers: SparseRows, n_terms: int
) -> Iterator[np.ndarray]:
    """For each row, yield its L1 distance to every peer minus the distance between the baselines.

    Each stored term is first counted as if it were absent from the other side. The peers' posting
    lists for the row's terms are then scanned to subtract the overcount for shared terms.
    """
    term_order = np.argsort(peers.terms, kind="stable")
    posting_peers = ragged.parent_indices(peers.offsets)[term_order]
    posting_values = peers.values[term_order]
    posting_counts = np.bincount(peers.terms, minlength=n_terms)
    posting_offsets = ragged.lengths_to_offsets(posting_counts)

    disjoint_corrections = (
        _distance_to_baseline(rows, peers.baselines)
        + _distance_to_baseline(peers, rows.baselines).T
    )
    for row, accumulator in enumerate(disjoint_corrections):
        row_slice = slice(*rows.offsets[row : row + 2])
        lengths = posting_counts[rows.terms[row_slice]]
        postings = ragged.concat_ranges(posting_offsets[rows.terms[row_slice]], lengths)
        peer_indices = posting_peers[postings]
        max_baselines = np.maximum(rows.baselines[row], peers.baselines)
        overlap = (
            np.minimum(
                np.repeat(rows.values[row_slice], lengths), posting_values[postings]
            )
            - max_baselines[peer_indices]
        )
        np.add.at(accumulator, peer_indices, -2 * overlap.clip(0))
        yield accumulator


def _distance_to_baseline(rows: SparseRows, baselines: np.ndarray) -> np.ndarray:
    """Return how much each row's stored terms add to its distance from each baseline-only row."""
    corrections = np.empty((len(rows.baselines), len(baselines)), np.int64)
    for row, row_baseline in enumerate(rows.baselines):
        values = np.sort(rows.values[slice(*rows.offsets[row : row + 2])])
        prefix_sums = ragged.lengths_to_offsets(values)
        n_below = np.searchsorted(values, baselines)
        distances = (
            prefix_sums[-1]
            - 2 * prefix_sums[n_below]
            + (2 * n_below - len(values)) * baselines
        )
        corrections[row] = distances - len(values) * np.abs(row_baseline - baselines)
    return corrections
