"""Surface-level text statistics: character class counts and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.words import (
    WHITESPACE_TOKEN_PATTERN,
    TokenizedTexts,
    build_byte_mask,
    translate,
)

# Characters are classified by their first UTF-8 byte; the first matching pattern takes precedence.
CHARACTER_CLASSES = {
    "lower": r"[a-z]",
    "upper": r"[A-Z]",
    "digit": r"[0-9]",
    "space": r"[\x20\x09-\x0D]",
    "stop": r"[.,]",
    "mark": r"[!?]",
    "symbol": r"[#*$%&|<>]",
    "punctuation": r"[\x21-\x7E\xC2\xE2]",
    "control": r"[\x00-\x7F]",
    "accented": r"[\xC3-\xCD\xE1]",
    "alphabet": r"[\xCE-\xE0]",
    "ideograph": r"[\xE3-\xEF]",
    "pictograph": r"[\xF0-\xF4]",
}
_CLASS_OF_BYTE = bytes(
    np.argmax(
        [*[list(build_byte_mask(x)) for x in CHARACTER_CLASSES.values()], [1] * 256], 0
    ).tolist()
)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, with one row per text."""
    content, offsets = ragged.from_binary(texts)
    classes = translate(content, _CLASS_OF_BYTE)
    n_classes = len(CHARACTER_CLASSES)
    rows = [
        np.bincount(x, minlength=n_classes)[:n_classes]
        for x in np.split(classes, offsets[1:-1])
    ]
    return np.array(rows)


def sum_class_counts(class_counts: np.ndarray, *names: str) -> np.ndarray:
    return class_counts[:, [list(CHARACTER_CLASSES).index(name) for name in names]].sum(
        axis=1
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = pc.list_parent_indices(lines).to_numpy()
    has_word = np.asarray(
        pc.match_substring_regex(encoded.dictionary, WHITESPACE_TOKEN_PATTERN)
    )[codes]
    sorted_keys = np.sort(rows[has_word] << 32 | codes[has_word])
    return np.bincount(
        sorted_keys[~ragged.run_start_mask(sorted_keys)] >> 32, minlength=len(texts)
    )


def repeated_words(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(words.room() >= ngram_size)
    group_ids = words.rows[starts]
    for offset in range(ngram_size):
        encoded = pa.array(
            group_ids << 32 | words.codes[starts + offset]
        ).dictionary_encode()
        group_ids = encoded.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(words.codes), dtype=bool)
    covered[starts[:, None] + np.arange(ngram_size)] = True
    return ragged.sums(covered, words.offsets)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's distance (0 to 1) from the reference distribution; 1 for all-zero rows."""
    totals = counts.sum(axis=1)
    probs = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)
