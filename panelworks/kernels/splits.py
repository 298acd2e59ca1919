"""Find the best split of each tree node on a feature, from the label statistics of its samples.

These statistics (*sums*) are per-class counts or, for regression, the count and the target total.
They are integers, so the result does not depend on summation order or on which task adds them.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

NO_SPLIT_GAIN = -math.inf


class BestSplits(NamedTuple):
    """The split with the highest ``gain`` for each given pair of ``node`` and ``feature``.

    The split lies between the codes ``below`` and ``above``. ``left`` holds the left child's sums and
    ``total`` the node's. The gain is ``NO_SPLIT_GAIN`` if there is no valid split.
    """

    node: np.ndarray
    feature: np.ndarray
    gain: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left: np.ndarray
    total: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


class SplitRule(NamedTuple):
    """A forest's settings for scoring splits and choosing their thresholds.

    Attributes:
        class_weights: The sample weight of each class; empty for regression.
        target_unit: The fixed-point step used to sum regression targets as integers.
        is_category: For each feature, whether it is categorical and split one-vs-rest.
        edges: Each feature's ascending bin edges, or None to consider every midpoint.
        features_per_split: The number of candidate features, sampled separately for each node.
        max_depth: The depth at which nodes are no longer split.
    """

    class_weights: tuple[float, ...]
    target_unit: float
    is_category: tuple[bool, ...]
    edges: tuple[np.ndarray, ...] | None
    features_per_split: int
    max_depth: float

    @property
    def n_sums(self) -> int:
        return len(self.class_weights) or 2

    @property
    def grid(self) -> tuple[int, ...]:
        """The number of bins for each feature."""
        return tuple(len(edges) + 1 for edges in self.edges)

    def values_in(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return rows of representative feature values for the given bins."""
        features = zip(codes, self.edges, self.is_category)
        values = [
            x if is_category else np.append(edges, np.inf)[x]
            for x, edges, is_category in features
        ]
        return np.column_stack(values).astype(float)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Encode each feature as bin indices, or as its raw values if binning is disabled."""
        if self.edges is None:
            return np.ascontiguousarray(values.T)
        return np.array([np.searchsorted(*pair) for pair in zip(self.edges, values.T)])

    def grid_labels(self, labels: np.ndarray) -> np.ndarray:
        return np.rint(labels / self.target_unit).astype(np.int64)

    def sums(self, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sums, one statistic per row, for ``grid_labels`` sampled ``counts`` times each."""
        if self.class_weights:
            return (labels == np.arange(self.n_sums)[:, None]) * counts
        return np.array([counts, counts * labels])

    def n_draws(self, sums: Sequence):
        return sum(sums) if self.class_weights else sums[0]

    def outcome(self, sums: Sequence) -> tuple:
        """Return the total sample weight and either the class proportions or the fixed-point mean target."""
        if not self.class_weights:
            return 1.0 * sums[0], [sums[1] / sums[0]]
        weights = [count * weight for count, weight in zip(sums, self.class_weights)]
        total = sum(weights[1:], weights[0])
        return total, [weight / total for weight in weights]

    def gain(self, left: Sequence, right: Sequence):
        """Compute the decrease in Gini impurity or squared error from arrays or Spark columns of sums."""
        (w_left, left_means), (w_right, right_means) = self.outcome(left), self.outcome(
            right
        )
        diffs = [x - y for x, y in zip(left_means, right_means)]
        return sum(diff * diff for diff in diffs) * (
            w_left * w_right / (w_left + w_right)
        )

    def thresholds(self, splits: BestSplits) -> np.ndarray:
        """Convert splits to thresholds on the original feature values."""
        thresholds = midpoints(splits.below, splits.above)
        for feature, edges in enumerate(self.edges or ()):
            mask = (splits.feature == feature) & (not self.is_category[feature])
            thresholds[mask] = edges[
                (splits.below[mask] + splits.above[mask] - 1).astype(np.int64) // 2
            ]
        return np.where(
            np.array(self.is_category)[splits.feature], splits.below, thresholds
        )

    def best_cuts(
        self, feature: int, node: np.ndarray, code: np.ndarray, sums: np.ndarray
    ) -> BestSplits:
        """Find each node's best split from sums sorted by node and code. Ties go to the lowest code."""
        run_ends = np.flatnonzero(
            np.append((node[1:] != node[:-1]) | (code[1:] != code[:-1]), True)
        )
        node = node[run_ends]
        code = code[run_ends]
        cumulative = sums.cumsum(axis=1).take(run_ends, axis=1)
        node_ends = np.flatnonzero(np.append(node[1:] != node[:-1], True))
        sizes = np.diff(node_ends, prepend=-1)
        total = np.diff(cumulative[:, node_ends], prepend=0)
        if self.is_category[feature]:
            left = np.diff(cumulative, prepend=0)
        else:
            left = cumulative - np.repeat(
                cumulative[:, node_ends] - total, sizes, axis=1
            )
        with np.errstate(invalid="ignore"):
            gains = np.fmax(
                self.gain(left, np.repeat(total, sizes, axis=1) - left), NO_SPLIT_GAIN
            )
        node_starts = node_ends - sizes + 1
        max_indices = np.flatnonzero(
            gains == np.repeat(np.maximum.reduceat(gains, node_starts), sizes)
        )
        best = max_indices[np.searchsorted(max_indices, node_starts)]
        code_bounds = code[best].astype(float), code[
            np.minimum(best + 1, node_ends)
        ].astype(float)
        features = np.full(len(best), feature)
        return BestSplits(
            node[best], features, gains[best], *code_bounds, left[:, best].T, total.T
        )


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of each pair, or the lower value if no float lies between them."""
    with np.errstate(invalid="ignore"):
        middle = lower / 2 + upper / 2
    return np.where((lower <= middle) & (middle < upper), middle, lower)


def bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints that divide a sample into at most ``max_bins`` bins of roughly equal frequency."""
    values, counts = np.unique(sample, return_counts=True)
    edge_idx = np.arange(len(values) - 1)
    if len(values) > max_bins:
        target_ranks = np.arange(1, max_bins) * len(sample) / max_bins
        edge_idx = np.unique(
            np.searchsorted(counts.cumsum(), target_ranks).clip(max=len(values) - 2)
        )
    return midpoints(values[edge_idx], values[edge_idx + 1])


def all_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Like ``bin_edges``, but shift edges that collide on a frequent value to the following values."""
    values, counts = np.unique(sample, return_counts=True)
    if len(values) <= max_bins:
        return bin_edges(sample, max_bins)
    steps = np.arange(1, max_bins)
    midranks = (counts.cumsum() - counts / 2)[1:]
    nearest = np.searchsorted(midranks, steps * len(sample) / max_bins, "right")
    edge_idx = np.maximum.accumulate(nearest - steps) + steps
    edge_idx = edge_idx[edge_idx < len(values) - 1]
    return midpoints(values[edge_idx], values[edge_idx + 1])


def fixed_point_step(max_value: float, n_terms: int) -> float:
    """Return a power-of-two step at which a sum of ``n_terms`` values up to ``max_value`` fits in 62 bits."""
    return math.ldexp(
        1.0, max(math.frexp(max_value)[1] + n_terms.bit_length() - 62, -1000)
    )
