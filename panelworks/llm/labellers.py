"""Heuristic labelling functions. Each votes a text flawed (1) or clean (-1), or abstains (0).

They overlap by design: the label model estimates their accuracies from where they disagree.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.kernels import signals
from panelworks.llm.kernels.words import TokenizedTexts, split_words

# Most common function words in English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by are this at from or an not have you we i
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les en un du une que est pour qui dans par sur au pas avec ne il
    el y los las se del por con no una su para al lo
    di e che per non è o do da em um uma os não het een van op te dat
""".split()

# Direct insults, and derogatory words that indicate abuse only when several occur.
INSULTS = """
    idiot idiots moron morons imbecile cretin loser losers scum scumbag jerk dumbass asshole bastard
    bitch halfwit dimwit nitwit lowlife
""".split()
DEROGATORY_WORDS = """
    stupid dumb pathetic worthless useless disgusting despicable brainless ugly filthy vile trash
    garbage clown fool freak creep
""".split()

# Bytes of text per feature extraction slice. Intermediate arrays use about 20x as much memory,
# which the worker does not release.
MAX_MEASURED_BYTES = 512 * 1024

# Even in a short text, a word can occur this many times by chance.
_CHANCE_REPEATS = 3

_PLAIN_WORD_PATTERN = r"^\pP?\pL[\pL\pM'’-]*\pP?[\"')”]?$"
_PUNCTUATION = "!\"#$%&'()*,.:;<>?[]|"


class SurfaceFeatures(NamedTuple):
    """The distinct (text, word) pairs and per-text feature values for a slice of texts."""

    n_words: np.ndarray
    rows: np.ndarray
    entries: np.ndarray
    vocabulary: pa.StringArray
    measures: dict[str, np.ndarray]


def normalize_vocabulary(words: TokenizedTexts) -> pa.StringArray:
    """Lowercase the vocabulary and strip leading and trailing punctuation from each word."""
    return pc.ascii_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)


def measure(texts: pa.Array, abusive_words: Sequence[str] = ()) -> SurfaceFeatures:
    """Compute the labellers' features. ``abusive_words`` extends the built-in English lexicon."""
    words = split_words(texts, lower=False)
    class_counts = signals.count_character_classes(texts)
    per_word, per_character = (
        1 / np.maximum(n, 1) for n in (words.counts, class_counts.sum(axis=1))
    )
    normalized_vocab, (rows, word_ids, term_counts) = (
        normalize_vocabulary(words),
        words.tally(),
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, rows, term_counts)

    def count_matches(
        vocab_mask: pa.Array, weights: np.ndarray | int = term_counts
    ) -> np.ndarray:
        return np.bincount(rows, np.asarray(vocab_mask)[word_ids] * weights, len(texts))

    def in_lexicon(
        lexicon: Sequence[str], vocabulary: pa.Array = normalized_vocab
    ) -> pa.Array:
        return pc.is_in(vocabulary, pa.array(lexicon, pa.string()))

    is_abusive = in_lexicon([*INSULTS, *DEROGATORY_WORDS, *abusive_words])
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    features = {
        "function_words": count_matches(in_lexicon(FUNCTION_WORDS, words.vocabulary))
        * per_word,
        "plain_words": count_matches(
            pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        )
        * per_word,
        "commonest_word": (max_term_counts - _CHANCE_REPEATS).clip(0) * per_word,
        "variety": np.bincount(rows, minlength=len(texts)) * per_word**0.8,
        "repeated_words": signals.repeated_words(words) * per_word,
        "repeated_lines": signals.count_duplicate_lines(texts) / n_lines,
        "symbols": signals.sum_class_counts(class_counts, "symbol", "control")
        * per_character,
        "capitals": signals.sum_class_counts(class_counts, "upper") * per_character,
        "exclamations": signals.sum_class_counts(class_counts, "mark") * per_word,
        "digits": signals.sum_class_counts(class_counts, "digit") * per_character,
        "insults": count_matches(in_lexicon(INSULTS)),
        "abusive_kinds": count_matches(is_abusive, 1),
        "abusive_share": (count_matches(is_abusive) - 1).clip(0) * per_word,
    }
    return SurfaceFeatures(words.counts, rows, word_ids, normalized_vocab, features)


class Labeller(NamedTuple):
    """Votes by thresholding one feature; abstains on texts with fewer than ``min_words`` words."""

    measure: str
    flawed: tuple[float, float]
    sound: tuple[float, float] = (math.nan, math.nan)
    min_words: int = 1

    def vote(self, features: SurfaceFeatures) -> np.ndarray:
        values = features.measures[self.measure]
        is_flawed, is_clean = (
            (low <= values) & (values <= high)
            for low, high in (self.flawed, self.sound)
        )
        return (is_flawed.astype(np.int8) - is_clean) * (
            features.n_words >= self.min_words
        )


# Only evidence of prose casts a clean vote: lacking one kind of junk does not rule out the others.
JUNK_LABELLERS = (
    Labeller("function_words", flawed=(0, 0.02), sound=(0.1, 0.7), min_words=30),
    Labeller("plain_words", flawed=(0, 0.6), sound=(0.85, 1)),
    Labeller("commonest_word", flawed=(0.25, 1), min_words=20),
    Labeller("variety", flawed=(0, 0.8), min_words=20),
    Labeller("repeated_words", flawed=(0.5, 1), min_words=10),
    Labeller("repeated_words", flawed=(0.7, 1), min_words=10),
    Labeller("repeated_words", flawed=(0.85, 1), min_words=10),
    Labeller("repeated_lines", flawed=(0.4, 1), min_words=10),
    Labeller("symbols", flawed=(0.04, 1), min_words=2),
    Labeller("symbols", flawed=(0.15, 1), min_words=2),
    Labeller("capitals", flawed=(0.35, 1), min_words=8),
    Labeller("exclamations", flawed=(0.5, math.inf), min_words=4),
    Labeller("digits", flawed=(0.3, 1), min_words=20),
)

ABUSE_LABELLERS = (
    Labeller("insults", flawed=(2, math.inf)),
    Labeller("abusive_kinds", flawed=(3, math.inf), sound=(0, 1)),
    Labeller("abusive_share", flawed=(0.004, 1), sound=(0, 0.002)),
    Labeller("abusive_share", flawed=(0.01, 1), sound=(0, 0.001)),
)
