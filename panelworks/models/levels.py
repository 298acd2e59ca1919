"""Find the best splits for one level, across all trees of one or more forests at once.

The training rows stay in the layout's partitions. Each task determines which trees sampled its
rows, routes them through the levels trained so far, and emits partial sums keyed by tree node.
There are two ways to aggregate those. ``tallied_cuts`` is for shallow, binned forests, whose nodes
and bins fit in an array in every task; rows in the same bins are routed together.
``find_splits_by_sorting`` handles any number of nodes and distinct values.
``make_histogram_split_finder`` needs no pass over the data, and is for trees whose bootstrap
samples are already aggregated by grid cell.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from panelworks.kernels.arrays import column, group_equal_rows, lists, matrix
from panelworks.kernels.bag_sums import BagGrid, BagSums
from panelworks.kernels.bags import BootstrapSampler
from panelworks.kernels.nodes import TreeRouter
from panelworks.kernels.parcels import SampledRows, unpack_row_block
from panelworks.kernels.splits import NO_SPLIT_GAIN, BestSplits, SplitRule
from panelworks.models.layout import TrainingLayout, TrainingSample, get_slot_ranges
from panelworks.operators.ordering import WindowOps, apply_ordered_windows

# Number of node histograms, counted across all tasks, that are merged as one group.
_BINS_PER_CHUNK = 1024

_SAMPLED_ROW_SCHEMA = "node long, vector array<double>, label long, times long"
_HISTOGRAM_CHUNK_SCHEMA = (
    "front_no long, first long, filled binary, cells binary, labels binary"
)
_SPLIT_SCHEMA = (
    "node long, feature long, gain double, below double, above double, "
    "left array<long>, total array<long>"
)


class Frontier(NamedTuple):
    """A partially trained forest. ``open_no`` indexes the open nodes from 0 and is -1 elsewhere."""

    sample: TrainingSample
    router: TreeRouter
    open_no: np.ndarray


def tallied_cuts(
    layout: TrainingLayout, fronts: Sequence[Frontier]
) -> list[BestSplits]:
    """Find each forest's best splits from one histogram per task, open node and feature."""
    rules = [front.sample.rule for front in fronts]
    sampler = layout.lottery
    n_bins = max(len(edges) for rule in rules for edges in rule.edges) + 1
    nodes_per_chunk = max(_BINS_PER_CHUNK // layout.n_parcels, 1)
    n_trees = layout.spec.n_trees
    replicate_nos = [x.sample.replicate_no for x in fronts]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = [
            _SplitHistogram(x.sample.rule, x.open_no.max() + 1, n_bins) for x in fronts
        ]
        for block in (row for batch in batches for row in batch.to_pylist()):
            for front_no, rows in unpack_row_block(
                block, sampler, n_trees, replicate_nos
            ):
                histograms[front_no].count(fronts[front_no], rows)
        for front_no, histogram in enumerate(histograms):
            for first_node in range(0, len(histogram.cells), nodes_per_chunk):
                nodes = slice(first_node, first_node + nodes_per_chunk)
                if (histogram.lowest[nodes] <= histogram.highest[nodes]).any():
                    chunk = [[front_no], [first_node], *histogram.packed(nodes)]
                    yield pa.record_batch(
                        chunk, ["front_no", "first", "filled", "cells", "labels"]
                    )

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            label_bounds = np.frombuffer(chunk["labels"], np.int64).reshape(2, -1)
            merged = merged or _SplitHistogram(
                rules[chunk["front_no"]], label_bounds.shape[1], n_bins
            )
            merged.add(chunk["filled"], chunk["cells"], label_bounds)
        *scalar_columns, left, total = merged.cuts(chunk["first"])
        columns = [
            np.full(len(left), chunk["front_no"]),
            *scalar_columns,
            lists(left),
            lists(total),
        ]
        yield pa.record_batch(columns, ["front_no", *BestSplits._fields])

    splits = (
        layout.parcels()
        .mapInArrow(build_histograms, _HISTOGRAM_CHUNK_SCHEMA)
        .groupBy("front_no", "first")
        .applyInArrow(find_splits, f"front_no long, {_SPLIT_SCHEMA}")
        .toArrow()
    )
    return [
        _parse_splits(splits.filter(pc.field("front_no") == i))
        for i in range(len(fronts))
    ]


def make_histogram_split_finder(sums: BagSums) -> Callable[[Frontier], BestSplits]:
    """Return a function that finds the best splits for one level from pre-aggregated sums.

    Each node covers a box of the grid, and its histograms are the marginal sums of that box.
    """
    rule, grid = sums.rule, BagGrid(sums)

    def find_splits(front: Frontier) -> BestSplits:
        histogram = _SplitHistogram(rule, front.open_no.max() + 1, max(rule.grid))
        for node, box in zip(front.open_no, grid.boxes(front.router)):
            if node >= 0:
                grid.write_margins(box, histogram.cells[node])
                if not rule.class_weights:
                    histogram.lowest[node], histogram.highest[node] = 0, grid.is_mixed(
                        box
                    )
        histogram.note_classes()
        return histogram.cuts(0)

    return find_splits


def find_splits_by_sorting(
    layout: TrainingLayout, trees: range, front: Frontier
) -> BestSplits:
    """Find one forest's best splits from running sums over the distinct codes per node and feature."""
    rule = front.sample.rule
    sum_cols = [f"sum_{i}" for i in range(rule.n_sums)]
    label, weight = col("label"), col("times")
    increments = [
        when(label == code, weight).otherwise(0) for code in range(rule.n_sums)
    ]
    increments = increments if rule.class_weights else [weight, weight * label]
    value_stats_df = (
        drawn_rows(layout, trees, front, as_codes=True)
        .select("*", posexplode("vector").alias("feature", "below"))
        .groupBy("node", "feature", "below")
        .agg(
            *[
                F.sum(increment).alias(name)
                for name, increment in zip(sum_cols, increments)
            ],
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
    )

    def add_window_columns(df: DataFrame, windows: WindowOps) -> DataFrame:
        df = windows.look_around(
            df, lambda w: {"above": lead("below").over(w)}, after=1
        )
        for name in sum_cols:
            df = windows.accumulate(df, col(name), f"running_{name}", f"total_{name}")
        return df

    is_category = lit(list(rule.is_category))[col("feature")]
    left = [when(is_category, col(x)).otherwise(col(f"running_{x}")) for x in sum_cols]
    total = [col(f"total_{name}") for name in sum_cols]
    right = [total_sum - left_sum for total_sum, left_sum in zip(total, left)]
    loss = when(rule.n_draws(right) > 0, -rule.gain(left, right)).otherwise(
        -NO_SPLIT_GAIN
    )
    above = coalesce("above", "below").alias("above")
    sums = array(*left).alias("left"), array(*total).alias("total")
    best_splits_df = (
        apply_ordered_windows(
            value_stats_df, ["node", "feature"], ["below"], add_window_columns
        )
        .groupBy("node", "feature")
        .agg(
            F.min(struct(loss.alias("loss"), "below", above, *sums)).alias("cut"),
            (F.min("lowest") < F.max("highest")).alias("is_mixed"),
        )
    )
    gain = when(col("is_mixed"), -col("cut.loss")).otherwise(NO_SPLIT_GAIN)
    return _parse_splits(
        best_splits_df.select("node", "feature", gain.alias("gain"), "cut.*").toArrow()
    )


def drawn_rows(
    layout: TrainingLayout, trees: range, front: Frontier, as_codes: bool = False
) -> DataFrame:
    """Return each open ``node``'s sampled rows: ``vector``, encoded ``label`` and count (``times``)."""
    assign_rows = partial(_assign_rows_to_nodes, layout.lottery, trees, front, as_codes)
    return layout.rows.mapInArrow(assign_rows, _SAMPLED_ROW_SCHEMA)


def _assign_rows_to_nodes(
    lottery: BootstrapSampler,
    trees: range,
    front: Frontier,
    as_codes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    replicate_no, rule, _ = front.sample
    for batch in batches:
        slot_ranges = lottery.resample(get_slot_ranges(batch), replicate_no)
        is_sampled = slot_ranges[:, 0] < slot_ranges[:, 1]
        values = matrix(batch, "vector")[is_sampled]
        labels = column(batch, "label")[is_sampled]
        vectors = rule.codes(values).T.astype(float) if as_codes else values
        labels = rule.grid_labels(labels)
        for _, (tree, row, counts) in lottery.bags([slot_ranges[is_sampled]], trees):
            node = front.open_no.take(front.router.leaves(tree, values, row))
            open_idx = slice(None) if node.min() >= 0 else np.flatnonzero(node >= 0)
            node = node[open_idx]
            row = row[open_idx]
            counts = counts[open_idx]
            columns = [node, lists(vectors.take(row, axis=0)), labels[row], counts]
            yield pa.record_batch(columns, ["node", "vector", "label", "times"])


class _SplitHistogram:
    """Sums by node, feature and bin, plus two labels per node that differ if the node is impure."""

    def __init__(self, rule: SplitRule, n_nodes: int, n_bins: int):
        shape = len(rule.is_category), n_bins, rule.n_sums
        # An extra sentinel node at the end absorbs the rows routed to nodes with index -1.
        self.rule = rule
        self._all_cells = np.zeros((n_nodes + 1, *shape), np.int64)
        self.cells = self._all_cells[:-1]
        self.lowest = np.full(n_nodes, np.iinfo(np.int64).max)
        self.highest = -self.lowest

    def count(self, front: Frontier, sampled_rows: SampledRows) -> None:
        rule, (_, n_features, n_bins, n_sums) = self.rule, self.cells.shape
        codes = rule.codes(sampled_rows.values)
        labels = rule.grid_labels(sampled_rows.labels)
        sum_idx = labels if rule.class_weights else np.zeros_like(labels)
        # An unknown category shares a bin with a known one, but is routed differently.
        unknown_masks = [
            sampled_rows.values[:, x] != codes[x]
            for x in np.flatnonzero(rule.is_category)
        ]
        first_rows, group_ids = group_equal_rows([*codes, sum_idx, *unknown_masks])
        distinct, route_ids = front.router.alike(sampled_rows.values[first_rows])
        routed = front.router.through_all(sampled_rows.running.shape[1], distinct)
        nodes = np.vstack(
            [front.open_no.take(leaves.T).astype(np.int32) for _, leaves in routed]
        )
        bins = np.arange(n_features)[:, None] * n_bins + codes[:, first_rows]
        offsets = bins * n_sums + sum_idx[first_rows]

        for rows, counts in sampled_rows.heaps(group_ids):
            groups = group_ids[rows[0]]
            node = nodes.take(route_ids[groups], axis=0).astype(np.int64)
            increments = [counts.sum(axis=0, dtype=np.uint32).astype(np.int64)]
            if not rule.class_weights:
                increments.append(
                    np.einsum("hr,hrt->rt", labels[rows], counts.astype(np.int64))
                )
                self._compare_labels(node, labels[rows], counts)
            self.spread(node, offsets[:, groups, None], increments)
        self.note_classes()

    def spread(
        self, node: np.ndarray, offsets: np.ndarray, increments: Sequence[np.ndarray]
    ) -> None:
        """Scatter-add increments to consecutive sums of each ``node``, starting at each feature's offset."""
        flat_cells = self._all_cells.ravel()
        starts = node * self._all_cells[0].size
        for offset in offsets:
            indices = (starts + offset).ravel()
            for shift, increment in enumerate(increments):
                np.add.at(
                    flat_cells, indices + shift if shift else indices, increment.ravel()
                )

    def note_classes(self) -> None:
        if self.rule.class_weights:
            self._note(*np.nonzero(self.cells[:, 0].any(axis=1)))

    def _compare_labels(
        self, node: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> None:
        """Update label bounds from groups of rows, for the nodes not yet known to be impure."""
        maybe_pure = np.flatnonzero(
            np.append(self.lowest >= self.highest, False).take(node)
        )
        if len(maybe_pure):
            group, tree = np.divmod(maybe_pure, node.shape[1])
            row_in_group, pair = np.nonzero(counts[:, group, tree])
            self._note(node[group, tree][pair], labels[row_in_group, group[pair]])

    def _note(self, node: np.ndarray, labels: np.ndarray) -> None:
        np.minimum.at(self.lowest, node, labels)
        np.maximum.at(self.highest, node, labels)

    def packed(self, nodes: slice) -> list[list[bytes]]:
        """Serialize a slice of nodes as one row: a bitmap of nonzero cells, their sums, and label bounds."""
        label_bounds = np.array([self.lowest[nodes], self.highest[nodes]])
        cells = self.cells[nodes].ravel()
        is_nonzero = cells != 0
        return [
            [x.tobytes()]
            for x in (np.packbits(is_nonzero), cells[is_nonzero], label_bounds)
        ]

    def add(self, bitmap: bytes, cells: bytes, label_bounds: np.ndarray) -> None:
        indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        self.cells.ravel()[indices] += np.frombuffer(cells, np.int64)
        self.lowest = np.minimum(self.lowest, label_bounds[0])
        self.highest = np.maximum(self.highest, label_bounds[1])

    def cuts(self, first_node: int) -> BestSplits:
        feature_splits = []
        for feature, cells in enumerate(self.cells.swapaxes(0, 1)):
            node, code = np.nonzero(self.rule.n_draws(np.moveaxis(cells, 2, 0)))
            feature_splits.append(
                self.rule.best_cuts(feature, node, code, cells[node, code].T.copy())
            )
        splits = BestSplits.joined(feature_splits)
        gains = np.where(
            (self.lowest < self.highest)[splits.node], splits.gain, NO_SPLIT_GAIN
        )
        return splits._replace(node=first_node + splits.node, gain=gains)


def _parse_splits(table: pa.Table) -> BestSplits:
    *scalar_fields, left, total = BestSplits._fields
    return BestSplits(
        *[column(table, name) for name in scalar_fields],
        matrix(table, left),
        matrix(table, total),
    )
