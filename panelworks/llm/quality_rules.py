"""Quality rules based on the distance between a text's distributions and each language profile."""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
)

from panelworks.llm.frames import (
    with_kernel_columns,
    map_slices,
    materialize,
    text_or_empty,
)
from panelworks.llm.kernels import signals
from panelworks.llm.kernels.words import TokenizedTexts, split_words

MIN_WORDS = 50
UNKNOWN_LANGUAGE = "und"
SHARE_QUANTIZATION_STEPS = 1000


class LanguageProfile(NamedTuple):
    """A language's character class and word distributions. The last word bin is for all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    n_common: int = 24,
    min_words: int = MIN_WORDS,
    min_docs: int = 5,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all of its documents with at least ``min_words`` words.

    Class shares are medians, and documents are weighted equally in the word shares, so neither junk
    nor a few long texts skew them. Every language with at least ``min_docs`` documents gets a
    profile, with no cap on the number of languages. A null ``lang`` is treated as its own language.
    """

    def compute_partial_weights(langs: pa.Array, texts: pa.Array) -> dict:
        words = split_words(texts, lower=False)
        rows, vocab_ids, term_counts = words.tally()
        is_alpha = np.asarray(pc.utf8_is_alpha(words.vocabulary))
        is_eligible = (words.counts >= min_words)[rows] & is_alpha[vocab_ids]
        rows = rows[is_eligible]
        lowercased = pc.utf8_lower(words.vocabulary.take(vocab_ids[is_eligible]))
        shares = term_counts[is_eligible] / words.counts[rows]
        word_columns = {"lang": langs.take(rows), "word": lowercased, "weight": shares}

        rows = np.flatnonzero(words.counts >= max(min_words, 1))
        class_counts = signals.count_character_classes(texts)[rows]
        class_columns = {
            "lang": langs.take(np.repeat(rows, class_counts.shape[1])),
            "class_no": np.tile(np.arange(class_counts.shape[1]), len(rows)),
            "share": np.rint(
                SHARE_QUANTIZATION_STEPS
                * class_counts
                / class_counts.sum(axis=1, keepdims=True)
            ).ravel(),
            "weight": np.ones(class_counts.size),
        }
        combined = pa.concat_tables(
            map(pa.table, (word_columns, class_columns)), promote_options="default"
        )
        summed = combined.group_by(group_keys, use_threads=False).aggregate(
            [("weight", "sum")]
        )
        return {name: summed[name].combine_chunks() for name in summed.column_names}

    group_keys = ["lang", "word", "class_no", "share"]
    schema = "lang string, word string, class_no int, share double, weight_sum double"
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    partial_weights = map_slices(texts, compute_partial_weights, schema)
    weights = materialize(
        partial_weights.groupBy(*group_keys).agg(F.sum("weight_sum").alias("weight")),
        "profiles",
    )

    n_docs = col("weight").cast("long")
    languages = (
        weights.filter(col("class_no").isNotNull())
        .groupBy("lang", "class_no")
        .agg(
            percentile("share", 0.5, n_docs).alias("median"),
            F.sum(n_docs).alias("n_docs"),
        )
        .groupBy("lang", "n_docs")
        .agg(
            sort_array(collect_list(struct("class_no", "median"))).median.alias(
                "medians"
            )
        )
        .filter(col("n_docs") >= min_docs)
    )
    rank_window = Window.partitionBy("lang").orderBy(
        F.round("weight", 6).desc(), "word"
    )
    top_words = (
        weights.filter(col("word").isNotNull())
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n_common)
        .join(languages, "lang", "left_semi")
    )
    top_words_by_lang = defaultdict(list)
    for row in top_words.collect():
        top_words_by_lang[row.lang].append(row)

    def build_profile(lang: str, n_docs: int, medians: list[float]) -> LanguageProfile:
        word_rows = sorted(top_words_by_lang[lang], key=lambda row: row.rank)
        shares = np.array([row.weight / n_docs for row in word_rows])
        word_shares = np.append(shares, max(1 - shares.sum(), 0))
        class_shares = np.array(medians) / max(sum(medians), 1)
        return LanguageProfile(
            lang, class_shares, [row.word for row in word_rows], word_shares
        )

    return [
        build_profile(*row)
        for row in languages.orderBy(desc("n_docs"), "lang").collect()
    ]


def apply_quality_rules(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    max_distance: float = 0.28,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text statistics, distances to the nearest language profile, and a ``kept`` flag.

    Words are split on whitespace and keep their case. ``guard_failed`` flags texts with fewer than
    ``min_words`` words, whose histograms would be too noisy, or with over ``max_repeat_percent`` of
    their words in repeated trigrams. ``class_distance`` and ``word_distance`` are Jensen-Shannon
    distances. ``distance`` adds them in quadrature, after subtracting the sampling noise expected
    in a word histogram of that length. A text is kept if it passes the guards and is within
    ``max_distance``.

    Each text is compared with every profile, so a wrong or null ``lang`` is harmless; ties go to
    the first profile. If ``lang`` names a language too small to have a profile, distances to the
    other profiles are uninformative and only the guards apply. The same holds when there are no
    profiles, in which case the distances are null. A null text is treated as empty and fails, long
    texts are not truncated, and empty input gives empty output. Rows are evaluated independently,
    so duplicate rows and null ids pass through. Input columns with the same names as the added
    columns are replaced.
    """
    profiled_langs = pa.array([profile.lang for profile in profiles], pa.string())

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> dict:
        words = split_words(texts, lower=False)
        class_counts = signals.count_character_classes(texts)
        n_words = words.counts
        n_repeats = signals.repeated_words(words)
        guard_failed = (n_words < min_words) | (
            100 * n_repeats > max_repeat_percent * n_words
        )
        nearest = _find_nearest_profile(words, class_counts, profiles)
        within_threshold = pc.less_equal(
            pa.array(nearest["distance"], pa.float64()), max_distance
        )
        lacks_profile = np.asarray(langs.is_valid()) & ~np.asarray(
            pc.is_in(langs, profiled_langs)
        )
        return nearest | {
            "n_words": n_words,
            "word_chars": words.total(pc.utf8_length(words.vocabulary)),
            "n_symbols": signals.sum_class_counts(class_counts, "symbol"),
            "n_dup_lines": signals.count_duplicate_lines(texts),
            "n_repeat_words": n_repeats,
            "guard_failed": guard_failed,
            "kept": ~guard_failed
            & (np.asarray(within_threshold.fill_null(True)) | lacks_profile),
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "guard_failed boolean, nearest_lang string, class_distance double, word_distance double, "
        "distance double, kept boolean"
    )
    lang = col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)
    return with_kernel_columns(
        docs, evaluate_batch, schema, text_or_empty(), lang.cast("string")
    )


def _find_nearest_profile(
    words: TokenizedTexts, class_counts: np.ndarray, profiles: list[LanguageProfile]
) -> dict:
    distance_columns = ("class_distance", "word_distance", "distance")
    if not profiles:
        return dict.fromkeys(
            ("nearest_lang", *distance_columns), [None] * len(class_counts)
        )
    common_words = pa.array(
        sorted({word for profile in profiles for word in profile.common_words}),
        pa.string(),
    )
    vocab_to_common = (
        pc.index_in(pc.utf8_lower(words.vocabulary), common_words)
        .fill_null(-1)
        .to_numpy()
    )
    common_ids = vocab_to_common[words.codes]
    rows, common_ids = words.rows[common_ids >= 0], common_ids[common_ids >= 0]

    def compute_distances(profile: LanguageProfile) -> tuple[np.ndarray, ...]:
        n_common = len(profile.common_words)
        bins = pc.index_in(common_words, pa.array(profile.common_words, pa.string()))
        counts = np.zeros((len(class_counts), n_common + 1), np.int64)
        np.add.at(counts, (rows, bins.fill_null(n_common).to_numpy()[common_ids]), 1)
        counts[:, -1] += words.counts - counts.sum(axis=1)
        class_distance = signals.jensen_shannon_distance(
            class_counts, profile.class_shares
        )
        word_distance = signals.jensen_shannon_distance(counts, profile.word_shares)
        sampling_bias = n_common / (8 * math.log(2) * np.maximum(words.counts, 1))
        return (
            class_distance,
            word_distance,
            np.sqrt(
                class_distance**2 + np.maximum(word_distance**2 - sampling_bias, 0)
            ),
        )

    best_idx = np.zeros(len(class_counts), np.int64)
    best_distances = np.full((len(distance_columns), len(class_counts)), np.inf)
    for profile_idx, profile in enumerate(profiles):
        distances = np.array(compute_distances(profile))
        is_closer = distances[-1] < best_distances[-1]
        best_idx[is_closer], best_distances[:, is_closer] = (
            profile_idx,
            distances[:, is_closer],
        )
    langs = pa.array([profile.lang for profile in profiles]).take(best_idx)
    return {"nearest_lang": langs} | dict(zip(distance_columns, best_distances))
