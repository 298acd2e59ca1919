"""Shingle sets, bottom-k sketches, and near-duplicate linking within a tile of documents."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.words import combine_hashes, split_words


class SimilarityConfig(NamedTuple):
    """Shingle size, Jaccard threshold and sketch size for linking near-duplicate documents.

    ``miss`` bounds the sketch filter's false negative rate for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss: float = 1e-8

    @property
    def min_shared(self) -> int:
        """The minimum overlap required among the ``sketch_size`` smallest hashes of a union."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        tail_prob = 0.0
        for k in range(size):
            tail_prob += (
                math.comb(size, k) * threshold**k * (1 - threshold) ** (size - k)
            )
            if tail_prob > self.miss:
                return max(k, 1)
        return size


class WeightedSet(NamedTuple):
    """A set of ``size`` shingles: its smallest hashes and sorted keys weighted by shingle count."""

    size: int
    bottom: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(shingles: np.ndarray) -> "WeightedSet":
        return WeightedSet(
            len(shingles), shingles, shingles, np.ones(len(shingles), np.int32)
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` is one shingle."""
    words = split_words(texts)
    hashes = np.pad(words.hashes(), (0, width))
    n_remaining = words.room()
    shingles = np.zeros(len(n_remaining), np.uint64)
    for i in range(width):
        shingles = combine_hashes(
            shingles, hashes[i : i + len(n_remaining)] * (n_remaining > i)
        )
    counts = np.where(
        words.counts < width, np.minimum(words.counts, 1), words.counts - width + 1
    )
    sorted_hashes = (
        np.sort(shingles[start : start + n]) for start, n in zip(words.offsets, counts)
    )
    return [values[ragged.run_start_mask(values)] for values in sorted_hashes]


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> dict:
    """Return the size, content digest and bottom-k sketch of each text's shingle set."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sketches = [values[: similarity.sketch_size] for values in sets]
    offsets = ragged.lengths_to_offsets(
        np.array([len(bottom_k) for bottom_k in sketches])
    )
    return {
        "n_shingles": [len(values) for values in sets],
        "digest": [xxhash.xxh3_128_digest(values) for values in sets],
        "sketch": ragged.as_lists(np.concatenate(sketches).view(np.int64), offsets),
    }


def find_spanning_links(
    sets: list[WeightedSet],
    component: np.ndarray,
    n_probes: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return enough row pairs to connect each of the first ``n_probes`` rows to all similar rows.

    Rows in the same ``component`` are already connected and are not compared.
    """
    k = similarity.sketch_size
    set_sizes = np.array([shingle_set.size for shingle_set in sets])
    sketches = np.zeros((len(sets), k), np.uint64)
    for row, shingle_set in enumerate(sets):
        sketches[row, : shingle_set.size] = shingle_set.bottom[:k]
    min_percent = similarity.min_percent
    min_shared = similarity.min_shared

    component, links = component.copy(), []
    for row in range(n_probes):
        candidates = row + np.flatnonzero(component[row:] != component[row])
        smaller, larger = (
            f(set_sizes[candidates], set_sizes[row]) for f in (np.minimum, np.maximum)
        )
        candidates = candidates[100 * smaller >= min_percent * larger]
        if not len(candidates):
            continue
        shared, sampled = _union_sketch_counts(sketches[row], sketches[candidates])
        may_match = np.where(
            sampled == k, shared >= min_shared, 100 * shared >= min_percent * sampled
        )
        for other in candidates[may_match]:
            if component[other] != component[row] and _meets_jaccard_threshold(
                sets[row], sets[other], min_percent
            ):
                component[component == component[other]] = component[row]
                links.append((row, other))
    return np.array(links, np.int64).reshape(-1, 2)


def _union_sketch_counts(
    probe: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared and total hash counts in the bottom-k of each probe-candidate union."""
    merged = np.sort(
        np.hstack([np.broadcast_to(probe, candidates.shape), candidates]), axis=1
    )
    is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0)))
    is_valid = merged > 0
    rank = np.cumsum(is_valid & ~is_duplicate, axis=1)
    return (is_valid & is_duplicate & (rank <= len(probe))).sum(axis=1), np.minimum(
        rank[:, -1], len(probe)
    )


def _meets_jaccard_threshold(
    left: WeightedSet, right: WeightedSet, min_percent: int
) -> bool:
    is_shared = (
        left.keys.take(left.keys.searchsorted(right.keys), mode="clip") == right.keys
    )
    n_shared = int(right.weights @ is_shared)
    return 100 * n_shared >= min_percent * (left.size + right.size - n_shared)
