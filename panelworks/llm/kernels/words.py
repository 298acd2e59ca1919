"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelworks.llm.kernels import ragged

# Every pattern uses only ASCII delimiters, so each byte can be classified independently.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ALPHA_WORD_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Bytes of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 * 1024 * 1024
ROW_BYTES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string, binary or list column with about ``limit`` elements each."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return ragged.batch_by_weight(
        sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES, limit
    )


def build_byte_mask(pattern: str) -> bytes:
    """Build a 256-entry lookup table: 1 if the byte matches the character class, else 0."""
    matches = re.compile(pattern.encode()).match
    return bytes(bool(matches(bytes([byte]))) for byte in range(256))


_WORD_BYTE_MASKS = {
    pattern: build_byte_mask(pattern)
    for pattern in (WHITESPACE_TOKEN_PATTERN, ALNUM_WORD_PATTERN, ALPHA_WORD_PATTERN)
}


def translate(content: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return ragged.parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def room(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum a per-vocabulary-entry value over the words of each text."""
        return ragged.sums(np.asarray(vocab_values)[self.codes], self.offsets)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, vocabulary index and frequency of each distinct (text, word) pair."""
        pairs, term_counts = np.unique(self.rows << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, term_counts


def word_bounds(
    content: np.ndarray, offsets: np.ndarray, pattern: str = WHITESPACE_TOKEN_PATTERN
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, and a mask of the bytes inside words."""
    in_word = translate(content, _WORD_BYTE_MASKS[pattern]).view(bool)
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        in_word,
    )


def split_words(
    texts: pa.Array, pattern: str = WHITESPACE_TOKEN_PATTERN, lower: bool = True
) -> TokenizedTexts:
    """Tokenize each text into matches of ``pattern``, first lowercasing ASCII if ``lower``."""
    content, offsets = ragged.from_binary(texts)
    if lower:
        content = translate(content, bytes(range(256)).lower())
    starts, ends, in_word = word_bounds(content, offsets, pattern)
    tokens = ragged.as_binary(
        content[in_word], ragged.lengths_to_offsets(ends - starts)
    )
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` elements at each position, zero-padding the end."""
    windows = np.pad(hashes, (0, width - 1))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine_hashes(windows[:-step], windows[step:])
        current_width = current_width + step
    return windows
