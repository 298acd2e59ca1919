"""Bootstrap sample statistics for all trees of a shallow forest, aggregated by feature-bin cell.

These sums determine the splits at every depth, so the training data is scanned only once. Their
size is bounded by the grid, regardless of how many rows a task processes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelworks.kernels.nodes import TreeRouter
from panelworks.kernels.parcels import SampledRows
from panelworks.kernels.splits import SplitRule

BAG_SUMS_SCHEMA = "sample_no long, first_tree long, keys binary, draws binary, totals binary, mixed binary"

# Number of trees whose sums are serialized into one row.
TREES_PER_BUNDLE = 10

_NO_LABEL = np.iinfo(np.int64).min

# A tree index, followed by a bin range or a list of categories for each axis of a ``BagGrid``.
Box = tuple[int, *tuple[slice | np.ndarray, ...]]


def bytes_per_tree(rule: SplitRule) -> int:
    """Return the maximum bytes per tree in ``BagSums``, assuming fewer than 2^32 draws."""
    return math.prod(rule.grid) * (4 * len(rule.class_weights) or 13)


class BagSums:
    """Accumulator of statistics by key and tree. A key is a cell plus, for a classifier, a class.

    ``draws`` holds the sample counts. For a regressor, ``totals`` holds the sums of the grid labels
    and ``mixed`` flags whether those labels differ. Only observed ``keys`` use memory.
    """

    def __init__(self, rule: SplitRule, n_trees: int, n_slots: int):
        self.rule = rule
        self.shape = (*rule.grid, len(rule.class_weights) or 1)
        self.keys, self._places = np.empty(0, np.int64), np.full(
            math.prod(self.shape), -1
        )
        self.draws = np.zeros((len(self._places), n_trees), np.min_scalar_type(n_slots))
        self.totals = np.zeros(
            (len(self._places), 0 if rule.class_weights else n_trees), np.int64
        )
        self.mixed = np.zeros(self.totals.shape, dtype=bool)

    @property
    def n_bytes(self) -> int:
        """Memory used by the keys observed so far, in bytes."""
        return sum(
            array[: len(self.keys)].nbytes
            for array in (self.draws, self.totals, self.mixed)
        )

    def count(self, batch: SampledRows) -> None:
        """Accumulate a batch of sampled rows."""
        rule = self.rule
        labels = self.rule.grid_labels(batch.labels)
        classes = labels if rule.class_weights else np.zeros_like(labels)
        key_idx = self._place(
            np.ravel_multi_index((*rule.codes(batch.values), classes), self.shape)
        )
        for rows, counts in batch.heaps(key_idx):
            starts = np.flatnonzero(np.diff(key_idx[rows[0]], prepend=-1))
            idx = key_idx[rows[0, starts]]
            draws = _reduce_by_key(
                np.add, counts.sum(axis=0, dtype=self.draws.dtype), starts
            )
            if not rule.class_weights:
                totals = np.einsum("hr,hrt->rt", labels[rows], counts.astype(np.int64))
                totals = _reduce_by_key(np.add, totals, starts)
                if (maybe_pure := ~self.mixed[idx].all(axis=1)).any():
                    sizes = np.diff(starts, append=rows.shape[1])
                    groups = np.flatnonzero(maybe_pure.repeat(sizes))
                    sizes = sizes[maybe_pure]
                    max_label = _max_sampled_label(
                        labels[rows[:, groups]], counts.take(groups, axis=1)
                    )
                    max_label = _reduce_by_key(
                        np.maximum, max_label, sizes.cumsum() - sizes
                    )
                    n_draws = draws[maybe_pure].astype(np.int64)
                    self._compare(
                        idx[maybe_pure],
                        n_draws,
                        max_label,
                        max_label * n_draws != totals[maybe_pure],
                    )
                self.totals[idx] += totals
            self.draws[idx] += draws

    def bundles(self, sample_no: int) -> Iterator[pa.RecordBatch]:
        """Serialize the sums as ``BAG_SUMS_SCHEMA`` rows. Yields nothing if there are no keys."""
        for first_tree in range(
            0, self.draws.shape[1] if len(self.keys) else 0, TREES_PER_BUNDLE
        ):
            bundle_slice = np.s_[
                : len(self.keys), first_tree : first_tree + TREES_PER_BUNDLE
            ]
            arrays = {
                "keys": self.keys.astype(np.int32),
                "draws": self.draws[bundle_slice].astype(
                    np.min_scalar_type(self.draws[bundle_slice].max())
                ),
                "totals": self.totals[bundle_slice],
                "mixed": np.packbits(self.mixed[bundle_slice]),
            }
            serialized = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {"sample_no": [sample_no], "first_tree": [first_tree]} | serialized
            )

    def add(self, bundle: dict) -> None:
        """Merge another task's partial sums for the same trees."""
        idx = self._place(np.frombuffer(bundle["keys"], np.int32))
        shape = len(idx), self.draws.shape[1]
        itemsize = len(bundle["draws"]) // math.prod(shape)
        draws = np.frombuffer(bundle["draws"], f"u{itemsize}").reshape(shape)
        if not self.rule.class_weights:
            totals = np.frombuffer(bundle["totals"], np.int64).reshape(shape)
            mixed = np.unpackbits(
                np.frombuffer(bundle["mixed"], np.uint8), count=draws.size
            )
            label = totals // np.maximum(draws, 1).astype(np.int64)
            self._compare(idx, draws, label, mixed.view(bool).reshape(shape))
            self.totals[idx] += totals
        self.draws[idx] += draws

    def _compare(
        self, idx: np.ndarray, draws: np.ndarray, label: np.ndarray, mixed: np.ndarray
    ):
        """Update the mixed flags before adding new draws, which share ``label`` unless ``mixed``."""
        label_differs = label * self.draws[idx].astype(np.int64) != self.totals[idx]
        self.mixed[idx] |= mixed | (label_differs & (draws > 0))

    def _place(self, keys: np.ndarray) -> np.ndarray:
        is_present = np.bincount(keys, minlength=len(self._places)) > 0
        new_keys = np.flatnonzero(is_present & (self._places < 0))
        self._places[new_keys] = len(self.keys) + np.arange(len(new_keys))
        self.keys = np.append(self.keys, new_keys)
        return self._places[keys]


class BagGrid:
    """Dense form of ``BagSums`` with one axis per feature, longest last for fast box sums."""

    def __init__(self, sums: BagSums):
        rule, n_keys = sums.rule, len(sums.keys)
        self.edges = rule.edges
        self.features = np.argsort(rule.grid, kind="stable").tolist()
        self.is_category = rule.is_category
        *codes, sum_idx = np.unravel_index(sums.keys, sums.shape)
        cell_coords = [codes[feature] for feature in self.features]
        shape = sums.draws.shape[1], *sorted(rule.grid)
        dtype = sums.draws.dtype if rule.class_weights else np.int64
        self.sums = np.zeros((rule.n_sums, *shape), dtype)
        self.mixed = np.zeros(shape, dtype=bool)
        self.sums[sum_idx, :, *cell_coords] = sums.draws[:n_keys]
        if not rule.class_weights:
            self.sums[1][:, *cell_coords] = sums.totals[:n_keys].T
            self.mixed[:, *cell_coords] = sums.mixed[:n_keys].T

    def boxes(self, router: TreeRouter) -> list[Box]:
        """Return the box that each node covers. Nodes must be numbered in breadth-first order."""
        n_trees, *sizes = self.mixed.shape
        boxes = [(tree, *[slice(0, size) for size in sizes]) for tree in range(n_trees)]
        for node in np.flatnonzero(router.left_no != np.arange(len(router.left_no))):
            box, feature = boxes[node], router.feature[node]
            axis = 1 + self.features.index(feature)
            split_bin = self.edges[feature].searchsorted(
                router.threshold[node], "right"
            )
            if self.is_category[feature]:
                categories = np.arange(sizes[axis - 1])[box[axis]]
                child_bins = (
                    slice(split_bin, split_bin + 1),
                    categories[categories != split_bin],
                )
            else:
                child_bins = slice(box[axis].start, split_bin), slice(
                    split_bin, box[axis].stop
                )
            boxes += [(*box[:axis], bins, *box[axis + 1 :]) for bins in child_bins]
        return boxes

    def write_margins(self, box: Box, margins: np.ndarray) -> None:
        """Write a box's marginal sums into ``margins``, indexed by feature, bin and statistic."""
        partial_sums = _select_box_cells(self.sums, box)
        for feature, bins in zip(self.features, box[1:]):
            margins[feature, bins] = np.einsum(
                partial_sums, range(partial_sums.ndim), [1, 0]
            )
            partial_sums = partial_sums.sum(axis=1, dtype=partial_sums.dtype)

    def is_mixed(self, box: Box) -> bool:
        """Return whether a regressor's draws in a box have more than one distinct label."""
        if _select_box_cells(self.mixed[None], box).any():
            return True
        draws, totals = _select_box_cells(self.sums, box)
        labels = totals[draws > 0] // draws[draws > 0]
        return labels.min() < labels.max()


def _select_box_cells(grids: np.ndarray, box: Box) -> np.ndarray:
    """Select the cells inside a box from each of the stacked grids."""
    tree, *axis_bins = box
    cells = grids[
        :,
        tree,
        *[bins if isinstance(bins, slice) else slice(None) for bins in axis_bins],
    ]
    for axis, bins in enumerate(axis_bins, 1):
        if not isinstance(bins, slice):
            cells = cells.take(bins, axis)
    return cells


def _max_sampled_label(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the maximum sampled label per group and tree. Compares ranks, which fit in a byte."""
    ranks = labels.argsort(axis=0).argsort(axis=0).astype(np.uint8) + 1
    max_rank = ((counts > 0) * ranks[..., None]).max(axis=0)
    sorted_labels = np.column_stack(
        [np.full(len(max_rank), _NO_LABEL), np.sort(labels.T)]
    )
    return sorted_labels.take(
        max_rank + sorted_labels.shape[1] * np.arange(len(max_rank))[:, None]
    )


def _reduce_by_key(
    ufunc: np.ufunc, group_values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run of consecutive groups with the same key to one row."""
    return (
        group_values
        if len(starts) == len(group_values)
        else ufunc.reduceat(group_values, starts)
    )
