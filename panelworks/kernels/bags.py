"""Exact-size bootstrap sampling that each task can compute independently for its own rows.

The n training rows occupy slots 0 to n - 1, with duplicate rows adjacent, and a sample consists of
n uniform draws of a slot. The draws are split recursively between the two halves of the slot range,
with a separate seed for each segment. A task only visits the segments that contain its rows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Replicate number of the original training data, without resampling.
ORIGINAL_SAMPLE_NO = 0

# Number of (tree, row) pairs processed per chunk.
_CHUNK_PAIRS = 32_000

_TREE, _REPLICATE = range(2)


class BagCounts(NamedTuple):
    """Sparse sample counts: how many ``times`` a ``tree`` drew a ``row``, omitting zeros."""

    tree: np.ndarray
    row: np.ndarray
    times: np.ndarray


class BootstrapSampler(NamedTuple):
    """Bootstrap sampler over ``n_slots`` slots. Each row is a half-open span of slots.

    Segments of at most ``run_slots`` slots are sampled directly instead of being split further.
    """

    n_slots: int
    seed: int
    run_slots: int = 4096

    def resample(self, spans: np.ndarray, replicate_no: int) -> np.ndarray:
        """Map row spans in the training data to their spans in a bootstrap replicate."""
        if replicate_no == ORIGINAL_SAMPLE_NO:
            return spans
        bounds, inverse = np.unique(spans, return_inverse=True)
        return self.moved(bounds, replicate_no)[inverse.reshape(spans.shape)]

    def moved(self, bounds: np.ndarray, replicate_no: int) -> np.ndarray:
        """Like ``resample``, but for span boundaries sorted in ascending order."""
        if replicate_no == ORIGINAL_SAMPLE_NO:
            return bounds
        return self._draws_before(bounds, _REPLICATE, replicate_no)

    def times_drawn(self, start: int, end: int, n_trees: int) -> np.ndarray:
        """Return draw counts for slots ``[start, end)``, with one row per slot and column per tree."""
        counts = np.empty((end - start, n_trees), np.uint8)
        for segment_start, segment_counts in self._runs(start, end, n_trees):
            overlap = segment_counts.T[
                max(start - segment_start, 0) : end - segment_start
            ]
            counts[max(segment_start - start, 0) :][: len(overlap)] = overlap
        return counts

    def bags(
        self, span_arrays: Sequence[np.ndarray], trees: range
    ) -> Iterator[tuple[int, BagCounts]]:
        """Yield the index of each span array with its sample counts, a few trees at a time.

        ``BagCounts.tree`` is an index into ``trees``.
        """
        bounds = np.unique(np.concatenate(span_arrays))
        bound_indices = [
            np.searchsorted(bounds, spans).T.copy() for spans in span_arrays
        ]
        chunk_size = max(_CHUNK_PAIRS // max(1, *map(len, span_arrays)), 1)
        for offset in range(0, len(trees) if len(bounds) else 0, chunk_size):
            cum_counts = np.array(
                [
                    self._draws_before(bounds, _TREE, x)
                    for x in trees[offset:][:chunk_size]
                ]
            )
            for array_idx, (starts, ends) in enumerate(bound_indices):
                counts = (
                    cum_counts.take(ends, axis=1) - cum_counts.take(starts, axis=1)
                ).ravel()
                nonzero = np.flatnonzero(counts > 0)
                if len(nonzero):
                    tree = nonzero // len(starts)
                    yield array_idx, BagCounts(
                        offset + tree, nonzero - tree * len(starts), counts[nonzero]
                    )

    def _runs(
        self, start: int, end: int, n_trees: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first slot and (tree, slot) counts of each leaf segment overlapping the range."""
        stack = [(0, self.n_slots, [self.n_slots] * n_trees, 1)]
        while stack:
            segment_start, n_slots, n_draws, segment_id = stack.pop()
            if max(segment_start, start) >= min(segment_start + n_slots, end):
                continue
            rngs = [self._chance(_TREE, tree, segment_id) for tree in range(n_trees)]
            if n_slots <= self.run_slots:
                counts = np.empty((n_trees, n_slots), np.uint8)
                for tree_counts, rng, n in zip(counts, rngs, n_draws):
                    tree_counts[:] = np.bincount(
                        rng.integers(0, n_slots, n), minlength=n_slots
                    )
                yield segment_start, counts
            else:
                middle = n_slots // 2
                left_draws = [
                    rng.binomial(n, middle / n_slots) for rng, n in zip(rngs, n_draws)
                ]
                right_draws = [n - n_left for n, n_left in zip(n_draws, left_draws)]
                stack.append(
                    (
                        segment_start + middle,
                        n_slots - middle,
                        right_draws,
                        2 * segment_id + 1,
                    )
                )
                stack.append((segment_start, middle, left_draws, 2 * segment_id))

    def _chance(self, *segment_key: int) -> np.random.Generator:
        """Return a segment's RNG. Seeding with a uint32 array is equivalent to a list, but faster."""
        entropy = [self.seed, *segment_key]
        fits_uint32 = 0 <= min(entropy) and max(entropy) < 2**32
        return np.random.default_rng(
            np.array(entropy, np.uint32) if fits_uint32 else entropy
        )

    def _draws_before(self, bounds: np.ndarray, *sample_key: int) -> np.ndarray:
        """Count the sample's draws that fall before each of the ascending ``bounds``."""

        def count_draws(
            bounds: np.ndarray, n_slots: int, n_draws: int, segment_id: int
        ) -> np.ndarray:
            if not len(bounds):
                return bounds
            rng = self._chance(*sample_key, segment_id)
            if n_slots <= self.run_slots:
                draws = rng.integers(1, n_slots + 1, n_draws)
                return np.bincount(draws, minlength=n_slots + 1).cumsum()[bounds]
            middle = n_slots // 2
            split_idx = bounds.searchsorted(middle)
            n_left = rng.binomial(n_draws, middle / n_slots)
            left = count_draws(bounds[:split_idx], middle, n_left, 2 * segment_id)
            right = count_draws(
                bounds[split_idx:] - middle,
                n_slots - middle,
                n_draws - n_left,
                2 * segment_id + 1,
            )
            return np.concatenate([left, n_left + right])

        return count_draws(bounds, self.n_slots, self.n_slots, segment_id=1)
