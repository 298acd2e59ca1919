"""Positional inverted index for a document shard, with phrase search by postings intersection."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.words import ALNUM_WORD_PATTERN, split_words

# Reserved term that stores a shard's document end offsets. Safe because words are never empty.
DIRECTORY_TERM = ""
_PADDING = -1
_CANDIDATES_PER_BATCH = 1 << 19


def build_postings(doc_ids: pa.Array, texts: pa.Array) -> dict:
    """Build a directory row, followed by one row per term with its sorted shard positions."""
    words = split_words(texts, ALNUM_WORD_PATTERN)
    sorted_entries = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    positions = np.concatenate([words.offsets[1:], sorted_entries]).astype(np.int32)
    lengths = np.concatenate([[len(texts)], np.bincount(words.codes)])
    id_offsets = np.minimum(np.arange(len(lengths) + 1), 1) * len(texts)
    return {
        "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), words.vocabulary]),
        "places": ragged.as_binary(positions, ragged.lengths_to_offsets(lengths)),
        "doc_ids": ragged.as_lists(doc_ids, id_offsets),
        "doc_lengths": ragged.as_lists(words.counts, id_offsets),
    }


class Phrases(NamedTuple):
    """Distinct phrases as padded rows of indices into ``terms``, and the items containing each."""

    terms: pa.StringArray
    codes: np.ndarray
    item_ids: pa.ListArray


def extract_phrases(item_ids: pa.Array, texts: pa.Array, window: int) -> Phrases:
    """Extract the distinct n-grams of ``window`` words. A shorter text yields a single phrase."""
    words = split_words(texts, ALNUM_WORD_PATTERN)
    n_remaining, rows = words.room(), words.rows
    starts = np.flatnonzero((n_remaining >= window) | ragged.run_start_mask(rows))
    codes = np.pad(words.codes, (0, window))[starts[:, None] + np.arange(window)]
    codes[np.arange(window) >= n_remaining[starts, None]] = _PADDING
    codes, phrase_ids = np.unique(codes, axis=0, return_inverse=True)
    phrase_row_pairs = np.unique(phrase_ids.ravel() << 32 | rows[starts])
    offsets = np.searchsorted(phrase_row_pairs >> 32, np.arange(len(codes) + 1))
    items_by_phrase = ragged.as_lists(
        item_ids.take(phrase_row_pairs & 0xFFFFFFFF), offsets
    )
    return Phrases(words.vocabulary, codes, items_by_phrase)


class _Postings(NamedTuple):
    """Postings lists of the query terms, as one sorted array of ``term << 32 | position``."""

    entries: np.ndarray

    def next_place(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``positions``; out of range if none."""
        base = terms.astype(np.int64) << 32
        return self.entries[np.searchsorted(self.entries, base + positions)] - base

    def previous_place(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before ``positions``; large and negative if none."""
        base = terms.astype(np.int64) << 32
        return self.entries[np.searchsorted(self.entries, base + positions) - 1] - base


def search_phrases(shard: pa.Table, phrases: Phrases, slop: int) -> dict:
    """Return the spans that match each item's phrases, merging overlapping spans."""
    directory = shard.filter(pc.equal(shard["term"], DIRECTORY_TERM))
    doc_offsets = np.concatenate(
        [[0], ragged.from_binary(directory["places"], np.int32)[0]]
    )
    term_rows = pc.index_in(phrases.terms, shard["term"].cast(pa.string()))
    positions, offsets = ragged.from_binary(shard["places"].take(term_rows), np.int32)
    entries = np.concatenate(
        [[-(1 << 62)], ragged.parent_indices(offsets) << 32 | positions, [1 << 62]]
    )
    postings = _Postings(entries)

    term_counts = np.append(np.diff(offsets), len(positions) + 1)[phrases.codes]
    rarest_first = np.argsort(term_counts, axis=1, kind="stable")
    n_candidates = term_counts.min(axis=1)
    span_batches = [np.empty((3, 0), np.int64)]
    for batch in ragged.batch_by_weight(n_candidates, _CANDIDATES_PER_BATCH):
        batch_ids = np.arange(batch.start, batch.stop)
        rarest = phrases.codes[batch_ids, rarest_first[batch, 0]]
        anchors = positions[
            ragged.concat_ranges(offsets[rarest], n_candidates[batch])
        ].astype(np.int64)
        candidates = np.repeat(batch_ids, n_candidates[batch]), anchors
        candidates = _intersect_postings(
            postings, phrases.codes, rarest_first, *candidates, slop
        )
        span_batches.append(
            _find_minimal_spans(postings, phrases.codes, rarest_first, *candidates)
        )
    phrase_ids, starts, ends = np.concatenate(span_batches, axis=1)

    n_extra = ends - starts - (phrases.codes != _PADDING).sum(axis=1)[phrase_ids]
    slots = np.searchsorted(doc_offsets, starts, "right") - 1
    is_valid = (n_extra <= slop) & (
        slots == np.searchsorted(doc_offsets, ends - 1, "right") - 1
    )
    items = phrases.item_ids.take(phrase_ids[is_valid])
    hits = np.flatnonzero(is_valid)[pc.list_parent_indices(items).to_numpy()]
    item_keys = pc.rank(items.values, tiebreaker="dense").to_numpy()
    first_hits, merged_ends = _merge(
        (slots[hits], item_keys, n_extra[hits] == 0), starts[hits], ends[hits]
    )
    spans = hits[first_hits]
    return {
        "slot": slots[spans],
        "doc_id": directory["doc_ids"][0].values.take(slots[spans]),
        "item_id": items.values.take(first_hits),
        "first_word": starts[spans] - doc_offsets[slots[spans]],
        "end_word": merged_ends - doc_offsets[slots[spans]],
        "exact": n_extra[spans] == 0,
    }


def _intersect_postings(postings, codes, rarest_first, phrase_ids, anchors, slop):
    """Keep anchors (rarest-term positions) with every other term within ``slop`` of its offset."""
    for rank in range(1, codes.shape[1]):
        term_idx = rarest_first[phrase_ids, rank]
        terms = codes[phrase_ids, term_idx]
        expected = anchors + term_idx - rarest_first[phrase_ids, 0]
        in_range = (terms == _PADDING) | (
            postings.next_place(terms, expected - slop) <= expected + slop
        )
        phrase_ids = phrase_ids[in_range]
        anchors = anchors[in_range]
    return phrase_ids, anchors


def _find_minimal_spans(
    postings, codes, rarest_first, phrase_ids, anchors
) -> np.ndarray:
    """Find the shortest in-order match around each anchor, dropping spans that contain another."""
    anchor_idx = rarest_first[phrase_ids, 0]
    first = anchors.copy()
    last = anchors.copy()
    for right, left in zip(range(codes.shape[1]), reversed(range(codes.shape[1]))):
        active = (
            (right > anchor_idx)
            & (codes[phrase_ids, right] != _PADDING)
            & (last < 1 << 31)
        )
        last[active] = postings.next_place(
            codes[phrase_ids[active], right], last[active] + 1
        )
        active = (left < anchor_idx) & (first >= 0)
        first[active] = postings.previous_place(
            codes[phrase_ids[active], left], first[active]
        )
    spans = np.stack([phrase_ids, first, last + 1])
    spans = spans[:, ragged.run_start_mask(*spans)]
    is_earliest_end = ragged.run_start_mask(spans[0], spans[1])
    is_latest_start = ragged.run_start_mask(spans[0, ::-1], spans[2, ::-1])[::-1]
    return spans[:, is_earliest_end & is_latest_start]


def _merge(keys, starts, ends) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key; return each run's first span index and end."""
    order = np.lexsort((starts, *keys))
    group_base = np.cumsum(ragged.run_start_mask(*[key[order] for key in keys])) << 32
    max_end = np.maximum.accumulate(group_base + ends[order])
    is_run_start = np.ones(len(order), dtype=bool)
    is_run_start[1:] = (group_base + starts[order])[1:] > max_end[:-1]
    return order[is_run_start], (max_end - group_base)[np.roll(is_run_start, -1)]
