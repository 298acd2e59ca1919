"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level tokenizer never merges a visible character with the whitespace after it, or a letter
with a period or comma. Texts can be split at those boundaries without changing their token ids, and
most of the resulting words are cache hits. An uncached word of plain letters needs no
pre-tokenization, so it goes directly to the library's BPE merge step.
"""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelworks.llm.kernels import ragged

# Per-worker cache limits. Exceeding either one evicts the least frequently used words.
MEMO_WORDS = 1_000_000
WORD_CACHE_BYTES = 16 * 1024 * 1024

_WORDS_PER_SEQUENCE = 64
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level models map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_INVISIBLE_BYTES] = 256 + np.arange(len(_INVISIBLE_BYTES))


class WholeTextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._ask(texts.to_pylist())

    def _ask(self, inputs: list, **options) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        offsets = ragged.lengths_to_offsets([len(encoding) for encoding in encodings])
        return (
            np.fromiter(chain.from_iterable(x.ids for x in encodings), np.int32),
            offsets,
        )


class CachedWordEncoder(WholeTextEncoder):
    """Encoder that produces the same token ids as ``WholeTextEncoder`` using a per-word cache."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
        self.words = pa.array([], pa.binary())
        self.times_met = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = ragged.from_binary(texts)
        split_points = _cuts(content, offsets)
        words = ragged.as_binary(content, split_points).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids, word_offsets = _take_lists(
            *_take_lists(self.ids, self.offsets, cache_indices),
            words.indices.to_numpy(),
        )
        if len(self.words) > MEMO_WORDS or self.words.nbytes > WORD_CACHE_BYTES:
            self._forget_rare_words()
        return ids, word_offsets[np.searchsorted(split_points, offsets)]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        self.times_met[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).view(pa.string())
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN).to_numpy(
            False
        )
        for mask, encode_fn in (
            (is_plain, self._merge),
            (~is_plain, self._split_and_merge),
        ):
            cache_indices[misses[mask]] = len(self.words) + np.arange(
                np.count_nonzero(mask)
            )
            self._learn(words.take(misses[mask]), encode_fn(new_words.filter(mask)))
        return cache_indices

    def _merge(self, words: pa.Array) -> np.ndarray:
        content, offsets = ragged.from_binary(words)
        symbols = np.insert(_BYTE_SYMBOLS[content], offsets[1:], ord(" "))
        tokens_per_word = map(
            self.tokenizer.model.tokenize, symbols.tobytes().decode("utf-16-le").split()
        )
        return np.array(
            [token.id for tokens in tokens_per_word for token in tokens], np.int32
        )

    def _split_and_merge(self, words: pa.Array) -> np.ndarray:
        word_list = words.to_numpy(False).tolist()
        step = _WORDS_PER_SEQUENCE
        sequences = [
            word_list[start : start + step] for start in range(0, len(word_list), step)
        ]
        return self._ask(sequences, is_pretokenized=True)[0]

    def _learn(self, words: pa.Array, ids: np.ndarray) -> None:
        word_ends = ragged.from_binary(words)[1][1:]
        id_ends = np.searchsorted(
            ragged.lengths_to_offsets(self.token_bytes[ids]), word_ends
        )
        self.offsets = np.append(self.offsets, len(self.ids) + id_ends)
        self.ids = np.append(self.ids, ids)
        self.words = pa.concat_arrays([self.words, words])
        self.times_met = np.pad(self.times_met, (0, len(words)))

    def _forget_rare_words(self) -> None:
        most_frequent = np.argsort(-self.times_met, kind="stable")[: MEMO_WORDS // 2]
        sizes = pc.binary_length(self.words).to_numpy()[most_frequent]
        retained = most_frequent[np.cumsum(sizes) <= WORD_CACHE_BYTES // 2]
        self.ids, self.offsets = _take_lists(self.ids, self.offsets, retained)
        self.words, self.times_met = (
            self.words.take(retained),
            self.times_met[retained] // 2,
        )


def load_encoder(definition: str, special_tokens_as_text: bool) -> WholeTextEncoder:
    """Build an encoder from a tokenizer's JSON definition, with truncation and padding disabled."""
    # Spark already runs one task per core, so avoid oversubscribing the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_tokens_as_text
    can_cache_words = _supports_word_splitting(json.loads(definition))
    return (
        CachedWordEncoder(tokenizer) if can_cache_words else WholeTextEncoder(tokenizer)
    )


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    bpe_options = [
        model.get(x)
        for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    spans_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or re.search(r"[\s.,]|^\w+$", token["content"])
        for token in definition["added_tokens"]
    ]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            [
                definition["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *bpe_options,
                *spans_boundary,
            ]
        )
    )


def _cuts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: text boundaries and positions that no token can span."""
    spaces = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    prev1, prev2, prev3 = (content.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    may_be_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[spaces[(prev1 > ord(" ")) & ~may_be_space]] = True
    punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    prev_lower = content.take(punctuation - 1, mode="clip") | 0x20
    is_boundary[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    lengths = np.diff(offsets)[indices]
    return values.take(
        ragged.concat_ranges(offsets[indices], lengths)
    ), ragged.lengths_to_offsets(lengths)
