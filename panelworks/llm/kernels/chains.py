"""Seed selection, collinear chaining and alignment for finding passages shared by two texts.

A match is a run of identical words: ``(start, source_start, length)``.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.words import combine_hashes, window_hashes

Match = tuple[int, int, int]

# Seed states: well inside known passages, near their boundary, or containing an uncovered word.
COVERED, RIM, OPEN = range(3)


class Matching(NamedTuple):
    """Parameters that define a duplicate passage.

    A passage has at least ``min_words`` words and at most ``max_edit_percent`` edits per hundred
    words, however they are distributed. One seed is selected from every ``window`` consecutive
    k-mers of ``seed_words`` words. Chains are penalized ``gap_cost`` per skipped word in each text.
    Beyond the outermost seeds, at least half of the words must match, including the boundary word,
    so that a shorter duplicate is not padded to the minimum length with unrelated context.
    """

    min_words: int = 40
    seed_words: int = 8
    window: int = 11
    max_edit_percent: int = 20
    gap_cost: float = 0.1

    def intact_runs(self, width: int) -> int:
        """Return the minimum number of unedited ``width``-word k-mers in a valid passage.

        Each edit can break up to ``width`` k-mers.
        """
        lengths = range(self.min_words, self.min_words + 100)
        return min(
            n - width + 1 - width * (n * self.max_edit_percent // 100) for n in lengths
        )

    def dense(self) -> "Matching":
        """Return a copy with a seed at every word, short enough that one survives allowed edits."""
        widths = (k for k in range(1, self.seed_words + 1) if self.intact_runs(k) > 0)
        return self._replace(seed_words=max(widths, default=1), window=1)

    def min_seeds(self) -> int:
        """Return the number of shared seeds required before two texts are aligned."""
        return 2 if self.window > 1 else max(self.intact_runs(self.seed_words), 1)


class Passage(NamedTuple):
    first_word: int
    end_word: int
    source_first_word: int
    source_end_word: int
    n_edits: int


def select_minimizers(
    hashes: np.ndarray, offsets: np.ndarray, config: Matching
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, k-mer hashes and context hashes of the window minimizers.

    A context hash covers the ``min_words`` words starting at the position, or is 0 if fewer remain.
    """
    kmers = window_hashes(hashes, config.seed_words)
    remaining = count_remaining_words(offsets)
    positions = np.arange(len(kmers))
    min_hashes = kmers
    width = 1
    while width < config.window:
        step = min(width, config.window - width)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        positions = np.where(right_is_smaller, positions[step:], positions[:-step])
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width = width + step
    positions = positions[
        remaining[: len(positions)] >= config.seed_words + config.window - 1
    ]
    positions = positions[ragged.run_start_mask(positions)]
    contexts = (
        window_hashes(hashes, config.min_words)[positions].view(np.int64) >> 32 | 1
    )
    return (
        positions,
        kmers[positions].view(np.int64),
        contexts * (remaining[positions] >= config.min_words),
    )


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Return the number of words from each position to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def classify_seeds(
    positions: np.ndarray,
    covered: np.ndarray,
    offsets: np.ndarray,
    width: int,
    margin: int,
) -> np.ndarray:
    """Classify the seed at each position as ``COVERED``, ``RIM`` or ``OPEN``.

    A ``RIM`` seed is fully covered but starts within ``margin`` words of an uncovered word.
    """
    states = np.full(len(positions), OPEN, np.int8)
    covered_indices = np.flatnonzero(covered[positions])
    positions, uncovered_cumsum = positions[covered_indices], np.zeros(
        len(covered) + 1, np.int32
    )
    np.cumsum(~covered, dtype=np.int32, out=uncovered_cumsum[1:])
    rows = np.searchsorted(offsets, positions, "right") - 1

    def has_uncovered(lookbehind: int, lookahead: int) -> np.ndarray:
        start = np.maximum(positions - lookbehind, offsets[rows])
        return (
            uncovered_cumsum[np.minimum(positions + lookahead, offsets[rows + 1])]
            > uncovered_cumsum[start]
        )

    states[covered_indices] = np.select(
        [has_uncovered(0, width), has_uncovered(margin, margin + 1)],
        [OPEN, RIM],
        COVERED,
    )
    return states


def build_seed_pairs(
    doc_ids: np.ndarray, starts: np.ndarray, kmers: np.ndarray, config: Matching
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and combined hash of each non-overlapping seed pair within ``min_words``.

    Seeds must be grouped by document and sorted by position. The hash excludes the distance
    between the two seeds, so it tolerates insertions and deletions between them.
    """
    global_starts = (np.cumsum(ragged.run_start_mask(doc_ids)) << 32) + starts
    first_partner = np.searchsorted(global_starts, global_starts + config.seed_words)
    counts = (
        np.searchsorted(global_starts, global_starts + config.min_words, "right")
        - first_partner
    )
    left = np.repeat(np.arange(len(global_starts)), counts)
    right = ragged.concat_ranges(first_partner, counts)
    kmers = kmers.view(np.uint64)
    return left, right, combine_hashes(kmers[left], kmers[right]).view(np.int64)


def merge_seeds(pair_id, start, source_start, length) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent seeds that share a text pair and a diagonal.

    Returns the merged matches and the pair id of each.
    """
    order = np.lexsort((start, source_start - start, pair_id))
    pair_id, start, source_start, length = (
        x[order] for x in (pair_id, start, source_start, length)
    )
    group_offset = np.cumsum(ragged.run_start_mask(pair_id, source_start - start)) << 32
    max_end = np.maximum.accumulate(group_offset + start + length)
    is_first = np.concatenate([[True], (group_offset + start)[1:] > max_end[:-1]])
    ends = (max_end - group_offset)[np.roll(is_first, -1)]
    return (
        np.stack(
            [start[is_first], source_start[is_first], ends - start[is_first]], axis=1
        ),
        pair_id[is_first],
    )


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self.nodes = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], entry)
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        best = self.nodes[0]
        while index:
            best = max(best, self.nodes[index])
            index -= index & -index
        return best


def score_chains(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor (-1 if none).

    A chain's score is its matched word count minus gap penalties. A gap penalty decomposes into one
    term per endpoint, so a sweep over the text finds each best predecessor with one tree query.
    """
    source_ends = sorted({y + length for _, y, length in matches})
    pending_by_end = sorted(
        range(len(matches)), key=lambda i: -(matches[i][0] + matches[i][2])
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for i in sorted(range(len(matches)), key=matches.__getitem__):
        x, y, length = matches[i]
        while (
            pending_by_end
            and matches[pending_by_end[-1]][0] + matches[pending_by_end[-1]][2] <= x
        ):
            j = pending_by_end.pop()
            x_end, y_end = (start + matches[j][2] for start in matches[j][:2])
            entry = (scores[j] + gap_cost * (x_end + y_end), j)
            tree.offer(bisect_left(source_ends, y_end), entry)
        best_score, predecessor = tree.best_before(bisect_right(source_ends, y))
        prefix_score = best_score - gap_cost * (x + y)
        scores[i], predecessors[i] = (
            (length + prefix_score, predecessor) if prefix_score > 0 else (length, -1)
        )
    return scores, predecessors


def select_best_chains(
    matches: Sequence[Match], config: Matching, min_matched_words: int
) -> Iterator[list[Match]]:
    """Yield disjoint chains, highest score first.

    Each chain must match at least ``min_matched_words`` words, including at least ``config.window``
    that no previously yielded chain covers.
    """
    scores, predecessors = score_chains(matches, config.gap_cost)
    visited = {-1}
    covered = bytearray(max(x + length for x, _, length in matches))
    for current in sorted(range(len(matches)), key=lambda i: (-scores[i], matches[i])):
        chain = []
        while current not in visited:
            visited.add(current)
            chain.append(matches[current])
            current = predecessors[current]
        n_new_words = sum(covered.count(0, x, x + length) for x, _, length in chain)
        if (
            n_new_words >= config.window
            and sum(match[2] for match in chain) >= min_matched_words
        ):
            for x, _, length in chain:
                covered[x : x + length] = b"\x01" * length
            yield chain[::-1]


def align_chain(
    text: list, source: list, chain: Sequence[Match], config: Matching
) -> list[Passage]:
    """Align a chain's gaps by edit distance and extend it into passages.

    A chain that yields no valid passage is split at its costliest gap and retried. The edit budget
    applies to the passage as a whole, however the edits are distributed.
    """
    max_edits = config.max_edit_percent * len(text) // 100
    gap_edits = [
        edit_distance(text[x + length : next_x], source[y + length : next_y], max_edits)
        for (x, y, length), (next_x, next_y, _) in pairwise(chain)
    ]
    split_points = [
        0,
        *(i + 1 for i, edits in enumerate(gap_edits) if edits is None),
        len(chain),
    ]
    passages = []
    pending = list(pairwise(split_points))
    while pending:
        start, end = pending.pop()
        (x, y, _), (last_x, last_y, length) = chain[start], chain[end - 1]
        candidate = Passage(
            x, last_x + length, y, last_y + length, sum(gap_edits[start : end - 1])
        )
        if passage := _extend_iteratively(text, source, candidate, config):
            passages.append(passage)
        elif end - start > 1:
            split = max(range(start, end - 1), key=gap_edits.__getitem__) + 1
            pending += [(start, split), (split, end)]
    return sorted(passages)


def edit_distance(a: list, b: list, max_edits: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``max_edits``.

    Uses the bit-parallel algorithm of Myers (1999), which encodes each column of the distance
    matrix as two bit vectors holding its positive and negative vertical deltas.
    """
    if abs(len(a) - len(b)) > max_edits:
        return None
    if not a or not b:
        return len(a) + len(b)
    match_masks = dict.fromkeys(b, 0)
    for i, word in enumerate(a):
        if word in match_masks:
            match_masks[word] |= 1 << i
    all_ones = (1 << len(a)) - 1
    vert_pos, vert_neg = all_ones, 0
    for word in b:
        match_or_neg = match_masks[word] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = diag_zero & horiz_pos & all_ones
    distance = len(b) + vert_pos.bit_count() - vert_neg.bit_count()
    return distance if distance <= max_edits else None


def _extend_iteratively(
    text: list, source: list, candidate: Passage, config: Matching
) -> Passage | None:
    """Extend ``candidate`` in steps of ``min_words`` until neither side grows over half a step."""
    while passage := _extend_passage(text, source, candidate, config):
        growth = max(
            candidate.first_word - passage.first_word,
            passage.end_word - candidate.end_word,
        )
        if 2 * growth <= config.min_words:
            break
        candidate = passage
    return passage


def _extend_passage(
    text: list, source: list, candidate: Passage, config: Matching
) -> Passage | None:
    """Return the valid extension of ``candidate`` that maximizes matching words minus edits."""
    start, end, source_start, source_end, n_edits = candidate
    margin = config.min_words
    spans = [(text, start, end), (source, source_start, source_end)]
    left_extensions = _candidate_extensions(
        *[words[max(pos - margin, 0) : pos][::-1] for words, pos, _ in spans]
    )
    right_extensions = _candidate_extensions(
        *[words[pos : pos + margin] for words, _, pos in spans]
    )
    best, best_score = None, -np.inf
    for left, right in product(left_extensions, right_extensions):
        x = start - left[0]
        x_end = end + right[0]
        edits = n_edits + left[2] + right[2]
        score = x_end - x - 2 * edits
        scaled_budget = config.max_edit_percent * (x_end - x)
        if (
            score > best_score
            and x_end - x >= config.min_words
            and 100 * edits <= scaled_budget
        ):
            best = Passage(
                x, x_end, source_start - left[1], source_end + right[1], edits
            )
            best_score = score
    return best


def _candidate_extensions(a: list, b: list) -> list[tuple[int, int, int]]:
    """Return ``(a_length, b_length, edits)`` for the longest aligned prefixes at each edit count.

    The prefixes must end in the same word and differ by at most ``a_length / 2`` edits.
    """
    extensions = [(0, 0, 0)]
    max_length = max_similar_prefix_length(a, b)
    for edits, wavefront in (
        _iter_wavefronts(a[:max_length], b, max_length // 2) if max_length else ()
    ):
        ends = [
            (x, x + d)
            for d, x in wavefront.items()
            if x and x + d and a[x - 1] == b[x + d - 1]
        ]
        x, y = max(ends, default=(0, 0))
        if x > extensions[-1][0] and 2 * edits <= x:
            extensions.append((x, y, edits))
        if x == max_length:
            break
    return extensions


def max_similar_prefix_length(a: list, b: list) -> int:
    """Return an upper bound on the length of a prefix of ``a`` similar to a prefix of ``b``.

    A prefix of n words is similar if it is within n / 2 edits. It needs one edit per word outside
    its longest common subsequence (LCS) with the first n words of ``b``. LCS lengths are computed
    bit-parallel, as counts of the cleared bits in a single integer (Hyyrö 2004).
    """
    match_masks = {}
    for i, word in enumerate(b):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    unmatched_bits, max_length = -1, 0
    for length, word in enumerate(a, 1):
        if word in match_masks:
            matched_bits = unmatched_bits & match_masks[word]
            unmatched_bits = (unmatched_bits + matched_bits) | (
                unmatched_bits - matched_bits
            )
            if 2 * (unmatched_bits & (1 << length) - 1).bit_count() <= length:
                max_length = length
    return max_length


def _iter_wavefronts(
    a: list, b: list, max_edits: int
) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield each diagonal's furthest offset in ``a`` for 0 to ``max_edits`` edits (Ukkonen 1985)."""
    starts = {0: 0}
    for edits in range(max_edits + 1):
        wavefront = {}
        for diagonal, pos in starts.items():
            stop = min(len(a), len(b) - diagonal)
            pos = min(pos, stop)
            while pos < stop and a[pos] == b[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos
        yield edits, wavefront
        starts = {
            d: max(
                wavefront.get(d, -2) + 1,
                wavefront.get(d + 1, -2) + 1,
                wavefront.get(d - 1, -2),
            )
            for d in range(-min(edits + 1, len(a)), min(edits + 1, len(b)) + 1)
        }
