"""SentencePiece segmentation by Viterbi search, vectorized across words of the same length.

For a unigram model, the best path maximizes the sum of piece scores. For a BPE model, a path equals
the BPE output if and only if no merge would apply across any of its piece boundaries (Berglund and
van der Merwe 2023), so the same search finds it once such boundaries are disallowed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.kernels import ragged

ABSENT = -1
_HASH_BASE = 0x9E3779B97F4A7C15
_LATTICE_CELLS = 1 << 18
_LONG_RUN, _WINDOW = 512, 64


def piece_key(text: str) -> int:
    """Return a string's polynomial hash, matching the substring hashes in ``_best_paths``."""
    key = 0
    for character in text:
        key = (key * _HASH_BASE + ord(character) + 1) % 2**64
    return key


def pair_keys(first, second):
    return first << 32 | second


class Lookup(NamedTuple):
    """A lookup table backed by sorted keys and binary search."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(entries: dict[int, int]) -> "Lookup":
        keys, values = zip(*sorted(entries.items()), (2**64 - 1, ABSENT))
        return Lookup(np.array(keys, np.uint64), np.array(values, np.int64))

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        query_keys = query_keys.view(np.uint64)
        indices = np.searchsorted(self.keys, query_keys)
        return np.where(self.keys[indices] == query_keys, self.values[indices], ABSENT)


class BpeMerges(NamedTuple):
    """Each piece's merge rank (``turn``) and two children. A single character is its own child."""

    results: Lookup
    turn: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether running BPE on two adjacent pieces' characters yields the same pieces.

        Undoes the merges at the boundary in reverse order, checking each time whether the adjacent
        children would have merged earlier. Rank ties go to the leftmost merge.
        """
        pairs, inverse = np.unique(pair_keys(first, second), return_inverse=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        is_valid = self.results.find(pairs) == ABSENT
        pending = np.arange(len(pairs))
        while True:
            max_rank = np.maximum(self.turn[first], self.turn[second])
            active = is_valid[pending] & (max_rank > -np.inf)
            if not active.any():
                return is_valid[inverse]
            pending, first, second, max_rank = (
                values[active] for values in (pending, first, second, max_rank)
            )
            undo_right = self.turn[second] == max_rank
            first = np.where(undo_right, first, self.right[first])
            second = np.where(undo_right, self.left[second], second)
            merged = self.results.find(pair_keys(first, second))
            is_earlier = (self.turn[merged] < max_rank) | undo_right & (
                self.turn[merged] == max_rank
            )
            is_valid[pending[(merged != ABSENT) & is_earlier]] = False


class PieceModel(NamedTuple):
    """A vocabulary with spaces as word boundary markers. ``merges`` is None for a unigram model."""

    pieces: Lookup
    scores: np.ndarray
    longest: int
    neighbours: Lookup
    merges: BpeMerges | None
    unknown: int
    byte_ids: np.ndarray | None
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    dummy_prefix: bool
    squeeze_spaces: bool


def encode(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each text as piece ids, segmenting each distinct word only once."""
    content, offsets = ragged.from_binary(_normalize(texts, model))
    is_space = content == ord(" ")
    split_mask = np.zeros(len(content) + 1, dtype=bool)
    split_mask[1:-1] = is_space[1:] & ~is_space[:-1]
    ids = _encode_deduplicated_parts(
        content, offsets, split_mask, lambda words: _encode_words(words, model)
    )
    return (
        ids
        if model.byte_ids is not None
        else _collapse_unknown_runs(ids, model.unknown)
    )


def decode(ids: pa.ListArray, model: PieceModel) -> pa.StringArray:
    """Decode each list of ids to text, treating null or out-of-range ids as unknown."""
    flat_ids = ids.flatten().fill_null(ABSENT).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.scores)), flat_ids, model.unknown
    )
    surfaces = ragged.as_binary(model.surfaces, model.surface_offsets)
    content, byte_offsets = ragged.from_binary(surfaces.take(flat_ids))
    offsets = ragged.lengths_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    )
    raw_texts = ragged.as_binary(content, byte_offsets[offsets]).to_pylist()
    # The dummy prefix space only appears in a normal piece, never in an unknown or byte piece.
    first_non_empty = (
        np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], "right") - 1
    )
    literal_ids = [model.unknown, *([] if model.byte_ids is None else model.byte_ids)]
    starts_with_literal = np.isin(
        np.append(flat_ids, model.unknown)[first_non_empty], literal_ids
    )
    texts = [
        text.removeprefix(b" ") if model.dummy_prefix and not is_literal else text
        for text, is_literal in zip(raw_texts, starts_with_literal)
    ]
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _normalize(texts: pa.Array, model: PieceModel) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    if model.squeeze_spaces:
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
    if model.dummy_prefix:
        texts = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
    return pc.replace_substring(texts, "\N{LOWER ONE EIGHTH BLOCK}", " ")


def _encode_deduplicated_parts(
    values, offsets, split_mask, encode_parts
) -> pa.ListArray:
    """Split each list at ``split_mask``, encode the distinct parts, and reassemble the ids."""
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    parts = ragged.as_binary(values, bounds).dictionary_encode()
    ids = encode_parts(parts.dictionary).take(parts.indices)
    return ragged.as_lists(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
    )


def _encode_words(words: pa.BinaryArray, model: PieceModel) -> pa.ListArray:
    """Encode words, splitting between characters that no piece spans, as in unspaced scripts."""
    text = ragged.from_binary(words)[0].tobytes().decode()
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = ragged.lengths_to_offsets(
        pc.utf8_length(words.view(pa.string())).to_numpy()
    )
    pairs = pair_keys(characters[:-1].astype(np.int64), characters[1:])
    split_mask = np.zeros(len(characters) + 1, dtype=bool)
    split_mask[1:-1] = model.neighbours.find(pairs) == ABSENT
    return _encode_deduplicated_parts(
        characters, offsets, split_mask, lambda runs: _encode_runs(runs, model)
    )


def _encode_runs(runs: pa.BinaryArray, model: PieceModel) -> pa.ListArray:
    characters, offsets = ragged.from_binary(runs, np.uint32)
    order = pc.sort_indices(runs).to_numpy().astype(np.int64)
    lengths = np.diff(offsets)[order]
    piece_ending_at = np.full(len(characters), ABSENT, np.int32)
    for length in np.unique(lengths):
        starts = offsets[order[lengths == length]]
        positions = starts + np.arange(length)[:, None]
        if model.merges and length > _LONG_RUN:
            for run in positions.T:
                piece_ending_at[run] = _stitch_window_paths(characters[run], model)
        else:
            piece_ending_at[positions] = _paths_in_batches(characters[positions], model)

    id_counts = (piece_ending_at != ABSENT).astype(np.int64)
    is_fallback = (piece_ending_at == model.unknown) & (model.byte_ids is not None)
    id_counts[is_fallback] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], characters[is_fallback], "right"
    )
    ids = np.repeat(piece_ending_at, id_counts)
    if is_fallback.any():
        utf8_bytes = characters[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    return ragged.as_lists(ids, ragged.lengths_to_offsets(id_counts)[offsets])


def _paths_in_batches(characters: np.ndarray, model: PieceModel) -> np.ndarray:
    batch_size = max(_LATTICE_CELLS // len(characters), 1)
    batches = np.split(
        characters, range(batch_size, characters.shape[1], batch_size), axis=1
    )
    return np.hstack([_best_paths(batch, model) for batch in batches])


def _stitch_window_paths(characters: np.ndarray, model: PieceModel) -> np.ndarray:
    """Compute the BPE path of a very long word by stitching a batch of overlapping windows.

    Two paths can be spliced at a shared piece because all their boundaries remain valid. A window
    with no shared piece, as in periodic text, is searched again from an earlier piece boundary.
    """
    last_start = len(characters) - _WINDOW
    starts = np.append(np.arange(0, last_start, _WINDOW // 2), last_start)
    windows = _paths_in_batches(
        characters[starts + np.arange(_WINDOW)[:, None]], model
    ).T
    path, cache = np.full(len(characters), ABSENT), {}
    for start, window in zip(starts, windows):
        end = start + _WINDOW
        while start and not ((window == path[start:end]) & (window != ABSENT)).any():
            start -= 1
            while start and path[start - 1] == ABSENT:
                start -= 1
            if (key := characters[start:end].tobytes()) not in cache:
                cache[key] = _best_paths(characters[start:end, None], model)[:, 0]
            window = cache[key]
        splice_idx = (
            ((window == path[start:end]) & (window != ABSENT)).argmax() if start else 0
        )
        path[start + splice_idx : end] = window[splice_idx:]
    return path


def _best_paths(characters: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the best-path piece that ends at each character, given one word per column."""
    length, n_words = characters.shape
    cols = np.arange(n_words)
    best_score = np.zeros((length + 1, n_words))
    last_piece = np.full((length + 1, n_words), model.unknown)
    backpointer = np.zeros((length + 1, n_words), np.int64)
    keys = np.zeros((model.longest + 1, n_words), np.uint64)
    for end in range(1, length + 1):
        # Row r of the candidate arrays corresponds to the suffix of r + 1 characters.
        max_len = min(end, model.longest)
        keys[1 : max_len + 1] = keys[:max_len] * np.uint64(_HASH_BASE) + (
            characters[end - 1] + 1
        )
        pieces = model.pieces.find(keys[1 : max_len + 1])
        pieces[0, pieces[0] == ABSENT] = model.unknown
        allowed = pieces != ABSENT
        if model.merges:
            prev_pieces = last_piece[end - max_len : end][::-1]
            allowed[allowed] = model.merges.stay_apart(
                prev_pieces[allowed], pieces[allowed]
            )
        totals = np.where(
            allowed,
            best_score[end - max_len : end][::-1] + model.scores[pieces],
            -np.inf,
        )
        row = max_len - 1 - totals[::-1].argmax(axis=0)
        best_score[end], last_piece[end], backpointer[end] = (
            totals[row, cols],
            pieces[row, cols],
            end - row - 1,
        )

    path = np.full((length + 1, n_words), ABSENT)
    pos = np.full(n_words, length)
    while pos.any():
        path[pos, cols], pos = last_piece[pos, cols], backpointer[pos, cols]
    return path[1:]


def _collapse_unknown_runs(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse each run of consecutive unknown ids into a single id."""
    flat_ids = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = (flat_ids != unknown_id) | ragged.run_start_mask(
        flat_ids, ragged.parent_indices(offsets)
    )
    return ragged.as_lists(
        flat_ids[keep_mask], ragged.lengths_to_offsets(keep_mask)[offsets]
    )
