"""Length-limited canonical Huffman codes and block-decodable bit streams.

A stream is the concatenation of the ids' codes, most significant bit first, zero-padded to a
multiple of 32 bits. A checkpoint is the bit offset at which a block of ids starts.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
MAX_CODE_BITS = 24

_LENGTH_BITS = 5


class CorruptStreamError(ValueError):
    """Raised when a bit stream does not match the metadata recorded by its writer."""


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg 1990). Among equally frequent ids, a larger id
    never gets a longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of up to {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalHuffmanCode:
    """A Huffman code with the given ``lengths``, assigned in order of length and then id."""

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the stream and a checkpoint every ``block_ids`` ids."""
        widths = self.lengths.take(ids)
        if not widths.all():
            raise ValueError(f"the id {ids[widths.argmin()]} has no code")
        starts = np.cumsum(widths, dtype=np.uint64) - widths
        n_words = -(-int(starts[-1] + widths[-1]) // 32)
        # A code starts in one 32-bit word and may spill into the next. Codes do not overlap, so
        # summing those that start in the same word packs them into a single 64-bit value.
        shifted_codes = self._left_aligned.take(ids) >> (starts & 31)
        word_starts = np.arange(0, int(starts[-1]) + 1, 32, dtype=np.uint64)
        word_pairs = np.add.reduceat(
            shifted_codes, np.searchsorted(starts, word_starts)
        )
        words = np.pad(word_pairs >> 32, (0, 1)) | np.pad(
            word_pairs & 0xFFFFFFFF, (1, 0)
        )
        return words[:n_words].astype(">u4").tobytes(), starts[
            :: self.block_ids
        ].astype(np.int64)

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return the ids in ``[start, end)``, decoding only their blocks in one vectorized pass."""
        first_block = start // self.block_ids
        end_block = -(-end // self.block_ids)
        words = np.pad(np.frombuffer(stream, ">u4").astype(np.uint64), (0, 1))
        word_pairs = words[:-1] << 32 | words[1:]
        lookup_shift = 64 - int(self.lengths.max())
        bit_pos = checkpoints[first_block:end_block].astype(np.int64)
        entries = np.empty((self.block_ids, len(bit_pos)), np.int32)
        for entry in entries:
            lookahead = word_pairs.take(bit_pos >> 5, mode="clip") << (
                bit_pos & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> lookup_shift).view(np.int64), out=entry, mode="clip"
            )
            bit_pos += entry & (1 << _LENGTH_BITS) - 1
        next_checkpoints = checkpoints[first_block + 1 : end_block + 1]
        if not np.array_equal(bit_pos[: len(next_checkpoints)], next_checkpoints):
            raise CorruptStreamError("a block does not end at the next checkpoint")
        n_skipped = first_block * self.block_ids
        return entries.T.ravel()[start - n_skipped : end - n_skipped] >> _LENGTH_BITS

    @cached_property
    def _in_code_order(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        spans = np.uint64(1) << 64 - self.lengths[ids].astype(np.uint64)
        codes[ids] = np.cumsum(spans) - spans
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to its first id and code length."""
        ids = self._in_code_order
        max_length = int(self.lengths.max())
        widths = self.lengths[ids].astype(np.int64)
        entries = np.repeat(ids << _LENGTH_BITS | widths, 1 << max_length - widths)
        return np.pad(entries, (0, (1 << max_length) - len(entries))).astype(np.int32)
