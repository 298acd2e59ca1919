"""Secret detection by regex patterns and randomness scoring, using only Spark SQL functions."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from panelworks.llm.expressions import let, running
from panelworks.llm.frames import text_or_empty, with_struct_fields

# The model alphabet runs from "+" to "z", which covers every character a candidate can contain.
FIRST_CODE = ord("+")
N_CODES = ord("z") - ord("+") + 1
RANDOM_KIND = "random"
REDACTION_MASK = "[SECRET]"


class SecretPattern(NamedTuple):
    """A regex whose ``group`` ends the match and is a secret if at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


# Matches of these patterns are secrets regardless of their randomness score.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", group=0, min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", group=0, min_length=16),
)

# Any other long token is a secret only if the model scores it as random.
RANDOM_CANDIDATE_PATTERN = SecretPattern(
    RANDOM_KIND, r"[A-Za-z0-9+/_-]{16,}={0,2}", group=0, min_length=16
)

SECRET_PATTERNS = (*KNOWN_PATTERNS, RANDOM_CANDIDATE_PATTERN)


@dataclass(frozen=True)
class RandomnessModel:
    """``log2 P(b | a, random) - log2 P(b | a, non-random)`` for every character bigram ``(a, b)``."""

    log_ratios: np.ndarray

    def evidence(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string in bits; positive if it looks random."""
        ratios_csv = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios.ravel())
        lookup = split(lit(ratios_csv), ",").cast("array<double>")
        return aggregate(
            _bigram_indices(value), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.02
) -> RandomnessModel:
    """Fit a first-order Markov chain to each class of the ``(value, is_random)`` samples.

    Each chain is interpolated with the uniform distribution at weight ``smoothing``, which limits
    the influence of a single unseen bigram. Samples with a null are ignored; with no samples,
    every score is 0.
    """
    bigrams = samples.filter(col("is_random").isNotNull()).select(
        col("is_random").cast("int"),
        explode(_bigram_indices(col("value"))).alias("step"),
    )
    counts = np.zeros((2, N_CODES * N_CODES))
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, bigram] = count
    counts = counts.reshape(2, N_CODES, N_CODES) + 1 / N_CODES
    transition_probs = (1 - smoothing) * counts / counts.sum(
        axis=2, keepdims=True
    ) + smoothing / N_CODES
    return RandomnessModel(np.log2(transition_probs[1] / transition_probs[0]))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 12.0,
    min_bits_per_char: float = 0.4,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end, bits, match_start)`` spans, end exclusive.

    Offsets are in code points. The secret itself begins at ``start``. The full match, which for an
    assignment includes the variable name, begins at ``match_start``.

    Each of the ``KNOWN_PATTERNS`` yields its leftmost non-overlapping matches. Any other long token
    is reported as ``random`` if its score reaches both ``min_bits`` and ``min_bits_per_char`` and
    no known pattern matches exactly the same span. Spans are sorted by start, then by pattern
    order, and spans of different kinds may overlap.

    A null or empty text has no spans. Rows are scanned independently without a shuffle, so
    duplicate rows and null ids pass through. An existing ``secrets`` column is replaced.
    """

    def is_secret(span: Column) -> Column:
        threshold = greatest(lit(min_bits), min_bits_per_char * (span.end - span.start))
        return (span.kind != RANDOM_KIND) | (span.bits >= threshold)

    def score_span(span: Column) -> Column:
        return struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")],
            model.evidence(span.value).alias("bits"),
            span.match_start.alias("match_start"),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous = get(spans, i - 1)
            is_duplicate = previous.start.eqNullSafe(
                span.start
            ) & previous.end.eqNullSafe(span.end)
            return (span.kind != RANDOM_KIND) | ~is_duplicate

        return F.filter(spans, should_keep)

    def scan_text(text: Column) -> Column:
        spans = concat(
            *[
                _find_secret_spans(text, pattern, rank)
                for rank, pattern in enumerate(SECRET_PATTERNS)
            ]
        )
        return F.filter(
            transform(let(sort_array(spans), deduplicate_spans), score_span), is_secret
        )

    return with_struct_fields(
        docs, struct(let(text_or_empty(), scan_text).alias("secrets"))
    )


def redact_secrets(scanned_docs: DataFrame, mask: str = REDACTION_MASK) -> DataFrame:
    """Replace the ``secrets`` in ``text`` with ``mask``, merging overlapping spans into one mask.

    Texts without secrets, including null texts, are left unchanged.
    """
    spans = col("secrets")

    def apply_mask(characters: Column, running_max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_through_span(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(
                span.start >= previous_end,
                concat(substring(previous_end, span.start), lit(mask)),
            )

        tail = substring(element_at(running_max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_through_span), ""), tail)

    redacted = let(
        split(text_or_empty(), ""),
        lambda characters: let(
            running(spans.end, greatest), lambda x: apply_mask(characters, x)
        ),
    )
    return scanned_docs.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    )


def _find_secret_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Find one pattern's spans. End offsets are the cumulative sum of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, running(lengths, lambda acc, x: acc + x), build_span)
        valid_spans = F.filter(spans, lambda x: x.end - x.start >= pattern.min_length)
        return when(size(matches) > 0, valid_spans).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, pattern.pattern, pattern.group)
            if pattern.group
            else match
        )
        return struct(
            (end - length(value)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(pattern.kind).alias("kind"),
            value.alias("value"),
            (end - length(match)).alias("match_start"),
        )

    return let(regexp_extract_all(text, lit(pattern.pattern), 0), locate_matches)


def _bigram_indices(value: Column) -> Column:
    """Return the index of each character bigram, skipping those outside the model alphabet."""

    def encode_character(character: Column) -> Column:
        code = F.ascii(character) - FIRST_CODE
        return when(code.between(0, N_CODES - 1), code)

    def encode_bigrams(codes: Column) -> Column:
        bigrams = transform(codes, lambda x, i: get(codes, i - 1) * N_CODES + x)
        return F.filter(bigrams, lambda bigram: bigram.isNotNull())

    return let(transform(split(value, ""), encode_character), encode_bigrams)
