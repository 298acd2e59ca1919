"""The nodes of many decision trees, stored in one array and grown one level at a time.

A node's children are adjacent, starting at index ``left_no``. A row goes to the right child if its
``feature`` value is above the ``threshold`` or, for a categorical feature, differs from it. A node's
candidate features are determined by its random seed (``lot``), which is derived from its path, so the
result does not depend on when or where the node is split.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from panelworks.kernels.arrays import group_equal_rows
from panelworks.kernels.splits import NO_SPLIT_GAIN, BestSplits, SplitRule

LEAF = -1

_STEPS_PER_PASS = 6

# Number of (tree, row) pairs routed per chunk.
_CHUNK_PAIRS = 32_000


class TreeRouter(NamedTuple):
    """The arrays needed to route rows through a set of trees. Each leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    floor: np.ndarray | None
    left_no: np.ndarray
    height: int

    @classmethod
    def of(cls, nodes, is_category: Sequence[bool]) -> Self:
        """Build a router from a structured array or a table of nodes."""
        fields = "feature", "threshold", "left_no", "depth"
        feature, threshold, left_child, depth = (
            np.asarray(nodes[field]) for field in fields
        )
        is_leaf = feature == LEAF
        feature = feature.clip(0).astype(np.int64)
        is_categorical_split = np.array(is_category)[feature] & ~is_leaf
        return cls(
            feature,
            np.where(is_leaf, np.inf, threshold),
            (
                np.where(is_categorical_split, threshold, -np.inf)
                if is_categorical_split.any()
                else None
            ),
            np.where(is_leaf, np.arange(len(feature)), left_child),
            int(depth.max() - depth.min()),
        )

    def leaves(
        self, node: np.ndarray, values: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each ``row`` of ``values`` reaches, starting from its ``node``."""
        leaf_ids = np.empty(len(node), np.int64)
        active = slice(None)
        row_offsets = row * values.shape[1]
        values = values.ravel()
        for height in range(self.height, -1, -_STEPS_PER_PASS):
            if height < self.height:
                non_leaf = np.flatnonzero(self.left_no.take(node) != node)
                active = non_leaf if isinstance(active, slice) else active[non_leaf]
                node = node[non_leaf]
                row_offsets = row_offsets[non_leaf]
            for _ in range(min(height, _STEPS_PER_PASS)):
                value = values.take(row_offsets + self.feature.take(node))
                goes_right = value > self.threshold.take(node)
                if self.floor is not None:
                    goes_right |= value < self.floor.take(node)
                node = self.left_no.take(node) + goes_right
            leaf_ids[active] = node
        return leaf_ids

    def through_all(
        self, n_trees: int, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of rows, along with the leaf each row reaches in every tree."""
        chunk_size = max(_CHUNK_PAIRS // n_trees, 1)
        for chunk in np.split(values, range(chunk_size, len(values), chunk_size)):
            tree, row = np.indices((n_trees, len(chunk))).reshape(2, -1)
            yield chunk, self.leaves(tree, chunk, row).reshape(n_trees, -1)

    def alike(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group rows that no split separates. Return one row per group and each row's group ID."""
        first_rows, group_ids = group_equal_rows(
            map(np.searchsorted, self.stops(values.shape[1]), values.T)
        )
        return values[first_rows], group_ids

    def stops(self, n_features: int) -> list[np.ndarray]:
        """Return each feature's sorted split points, above which a row may be routed differently."""
        features, split_points = self.feature, self.threshold
        if self.floor is not None:
            is_categorical_split = self.floor > -np.inf
            features = np.append(features, features[is_categorical_split])
            split_points = np.append(
                split_points, np.nextafter(self.floor[is_categorical_split], -np.inf)
            )
        return [
            np.unique(split_points[features == feature])
            for feature in range(n_features)
        ]


class TreeBuilder:
    """Grows trees level by level from their ``roots``. The deepest level is the ``frontier``."""

    def __init__(self, rule: SplitRule, roots: np.ndarray):
        self.rule, self.levels = rule, [roots.copy()]

    @property
    def frontier(self) -> np.ndarray:
        return self.levels[-1]

    def nodes(self) -> np.ndarray:
        return np.concatenate(self.levels)

    def split(self, splits: BestSplits) -> None:
        """Split each frontier node using the best of the ``splits`` on its sampled features.

        If none of a node's sampled features has a valid split, fall back to the next one that does.
        """
        level = self.frontier
        n_features = len(self.rule.is_category)
        level["sums"][splits.node] = splits.total
        candidates = np.full((len(level), n_features), -1)
        candidates[splits.node, splits.feature] = np.arange(len(splits.node))
        hashes = _splitmix64(
            level["lot"][:, None] + np.arange(n_features + 2, dtype=np.uint64)
        )
        candidates = np.take_along_axis(
            candidates, hashes[:, 2:].argsort(axis=1), axis=1
        )
        gains = np.append(splits.gain, NO_SPLIT_GAIN)[candidates]
        is_fallback = np.arange(n_features) >= self.rule.features_per_split
        gains[is_fallback & ((gains > NO_SPLIT_GAIN).cumsum(axis=1) > 1)] = (
            NO_SPLIT_GAIN
        )

        can_split = level["depth"] < self.rule.max_depth
        parents = np.flatnonzero(can_split & (gains.max(axis=1) > NO_SPLIT_GAIN))
        best = candidates[parents, gains[parents].argmax(axis=1)]
        chosen = BestSplits(*[column[best] for column in splits])
        level["feature"][parents], level["gain"][parents] = chosen.feature, chosen.gain
        level["threshold"][parents] = self.rule.thresholds(chosen)
        level["left_no"][parents] = sum(map(len, self.levels)) + 2 * np.arange(
            len(parents)
        )

        children = _allocate_nodes(2 * len(parents), self.rule)
        children["tree_no"] = level["tree_no"][parents].repeat(2)
        children["depth"] = level["depth"][parents].repeat(2) + 1
        children["lot"] = hashes[parents, :2].ravel()
        children["sums"][0::2], children["sums"][1::2] = (
            chosen.left,
            chosen.total - chosen.left,
        )
        self.levels.append(children)


def create_root_nodes(rule: SplitRule, tree_ids: range, seed: int) -> np.ndarray:
    """Create the root nodes for the given trees of a forest."""
    roots = _allocate_nodes(len(tree_ids), rule)
    roots["tree_no"] = tree_ids
    roots["lot"] = _splitmix64(
        _splitmix64(np.full(len(tree_ids), seed, np.uint64))
        + np.array(tree_ids, np.uint64)
    )
    return roots


def grow_subtrees(
    builder: TreeBuilder,
    node: np.ndarray,
    values: np.ndarray,
    sums: np.ndarray,
    label_bounds: Sequence,
) -> None:
    """Grow the full subtrees below nodes whose sampled rows are all in memory.

    Each row aggregates one or more samples. ``sums`` holds their label statistics, and
    ``label_bounds`` their minimum and maximum quantized label.
    """
    rule, rows = builder.rule, np.arange(len(node))
    codes, (min_labels, max_labels) = rule.codes(values), label_bounds
    orders = codes.argsort(axis=1)
    ranks = orders.argsort(axis=1)
    while True:
        level = builder.frontier
        child_offset = sum(map(len, builder.levels))
        reference_label = np.empty(len(level), np.int64)
        is_impure = np.zeros(len(level), dtype=bool)
        reference_label[node] = min_labels[rows]
        for labels in (min_labels, max_labels):
            is_impure[node[labels[rows] != reference_label[node]]] = True
        is_active = (is_impure & (level["depth"] < rule.max_depth))[node]
        node = node[is_active]
        rows = rows[is_active]
        splits = []
        if not len(rows):
            return
        for feature, (code, order, rank) in enumerate(zip(codes, orders, ranks)):
            sort_keys = np.sort(node << 32 | rank[rows])
            sorted_rows = order[sort_keys & 0xFFFFFFFF]
            splits.append(
                rule.best_cuts(
                    feature,
                    sort_keys >> 32,
                    code[sorted_rows],
                    sums.take(sorted_rows, axis=1),
                )
            )
        builder.split(BestSplits.joined(splits))

        is_active = level["feature"][node] != LEAF
        node, rows = node[is_active], rows[is_active]
        feature = level["feature"][node]
        threshold = level["threshold"][node]
        value = values[rows, feature]
        is_categorical_split = np.array(rule.is_category)[feature]
        goes_right = np.where(
            is_categorical_split, value != threshold, value > threshold
        )
        node = level["left_no"][node] - child_offset + goes_right


def _allocate_nodes(count: int, rule: SplitRule) -> np.ndarray:
    node_fields = [
        ("tree_no", "i4"),
        ("depth", "i4"),
        ("lot", "u8"),
        ("sums", "i8", rule.n_sums),
    ]
    split_fields = [
        ("feature", "i8"),
        ("threshold", "f8"),
        ("left_no", "i8"),
        ("gain", "f8"),
    ]
    nodes = np.zeros(count, node_fields + split_fields)
    nodes["feature"] = LEAF
    return nodes


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood 2014)."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)
