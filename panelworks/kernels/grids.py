"""Bootstrap sample statistics for one tree, aggregated on the grid of feature bins.

No split separates rows in the same cell, so these sums determine the splits at every depth, and
their size is independent of the number of training rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelworks.kernels.parcels import SampledRows
from panelworks.kernels.splits import SplitRule

CELL_SUMS_SCHEMA = "tree_no int, cells binary, figures binary"

_TREES_PER_BATCH = 20
_INT64_MAX = np.iinfo(np.int64).max


def compute_cell_sums(rule: SplitRule, batch: SampledRows) -> Iterator[pa.RecordBatch]:
    """Yield one row per tree: its sampled ``cells``, with their sums and min and max labels."""
    cell_ids = np.ravel_multi_index(rule.codes(batch.values), rule.grid)
    labels = rule.grid_labels(batch.labels)
    group_ids = np.unique(cell_ids, return_inverse=True)[1]
    unit_sums = rule.sums(labels, np.ones_like(labels))

    def aggregate_groups(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        row_labels = labels[rows][..., None]
        is_sampled = counts > 0
        sums = np.einsum("shr,hrt->srt", unit_sums[:, rows], counts.astype(np.int64))
        min_input = np.where(is_sampled, row_labels, _INT64_MAX)
        max_input = np.where(is_sampled, row_labels, -_INT64_MAX)
        return np.array([*sums, min_input.min(axis=0), max_input.max(axis=0)])

    for first_tree in range(0, batch.running.shape[1], _TREES_PER_BATCH):
        cum_counts = batch.running[:, first_tree : first_tree + _TREES_PER_BATCH].copy()
        groups = batch._replace(running=cum_counts).heaps(group_ids)
        cells, chunks = zip(
            *[
                (cell_ids[rows[0]], aggregate_groups(rows, counts))
                for rows, counts in groups
            ]
        )
        cells = np.concatenate(cells)
        for tree_offset in range(cum_counts.shape[1]):
            stats = np.hstack([chunk[..., tree_offset] for chunk in chunks])
            has_draws = stats[-1] > -_INT64_MAX
            row = np.int32([first_tree + tree_offset]), [cells[has_draws].tobytes()]
            stats = [stats[:, has_draws].tobytes()]
            yield pa.record_batch([*row, stats], ["tree_no", "cells", "figures"])


class GridSums:
    """Accumulator that merges the ``compute_cell_sums`` rows for one tree."""

    def __init__(self, rule: SplitRule):
        n_cells = math.prod(rule.grid)
        self.rule = rule
        self.sums = np.zeros((rule.n_sums, n_cells), np.int64)
        self.lowest = np.full(n_cells, _INT64_MAX)
        self.highest = np.full(n_cells, -_INT64_MAX)

    def add(self, row: dict) -> None:
        cells = np.frombuffer(row["cells"], np.int64)
        stats = np.frombuffer(row["figures"], np.int64).reshape(
            len(self.sums) + 2, len(cells)
        )
        for total, partial_sum in zip(self.sums, stats):
            np.add.at(total, cells, partial_sum)
        np.minimum.at(self.lowest, cells, stats[-2])
        np.maximum.at(self.highest, cells, stats[-1])

    def filled(self) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return representative feature values, sums and min/max labels for non-empty cells."""
        cells = np.flatnonzero(self.rule.n_draws(self.sums))
        values = self.rule.values_in(np.unravel_index(cells, self.rule.grid))
        return (
            values,
            self.sums.take(cells, axis=1),
            (self.lowest[cells], self.highest[cells]),
        )
