"""Tests for the classifier and rule-based quality filters, using synthetic junk and toxic text."""

import numpy as np
import pyarrow as pa
import pytest

from panelworks.llm import jobs, quality_classifier, quality_rules
from panelworks.llm.kernels import logistic
from panelworks.llm.kernels.signals import jensen_shannon_distance
from panelworks.llm.label_model import fit_label_model
from panelworks.llm.labellers import Labeller
from panelworks.llm.lexicon import mine_lexicon
from panelworks.llm.quality_classifier import classify_quality, fit_quality_classifier
from tests.llm.corpus import TextGenerator, by_id, documents

SLURS = ["grunkle", "snarp", "blorf", "wazzock"]


def make_synthetic_docs(spark, seed: int, n_each: int):
    gen = TextGenerator(seed)
    corruptions = {
        "symbols": lambda words: " ".join(f"{word}###" for word in words),
        "shouting": lambda words: " ".join(f"{word}!!" for word in words).upper(),
        "stutter": lambda words: " ".join(words[:1] * len(words)),
        "loop": lambda words: " ".join(words[:15] * (len(words) // 15)),
        "table": lambda words: " | ".join(
            str(len(word) ** 5 + i) for i, word in enumerate(words)
        ),
        "abuse": lambda words: " ".join(
            gen.random.sample(words + 2 * SLURS, len(words) + 8)
        ),
    }
    rows = []
    for lang in ("en", "de") * n_each:
        lengths = (gen.random.randint(60, 400) for _ in range(99))
        rows += [("clean", lang, gen.prose(next(lengths), lang)) for _ in range(12)]
        for kind, corrupt in corruptions.items():
            rows.append((kind, lang, corrupt(gen.words(next(lengths), lang))))
    kinds, langs, texts = zip(*rows)
    return documents(spark, texts, kind=kinds, lang=langs)


def keep_rate_by_kind(df) -> dict[str, float]:
    return dict(
        df.selectExpr("kind", "int(kept) AS kept").groupBy("kind").avg("kept").collect()
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    shape = (50_000, len(accuracies))
    votes = np.where(rng.random(shape) < accuracies, true_labels, -true_labels)
    votes[rng.random(shape) >= 0.7] = 0
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.015)


def test_classifier_with_mined_lexicon_rejects_unseen_junk_and_toxic_text(spark):
    train = make_synthetic_docs(spark, seed=9, n_each=12)
    lexicon = mine_lexicon(
        train, train.selectExpr("doc_id", "int(kind = 'abuse') AS toxic")
    )
    assert sorted(lexicon) == sorted(SLURS)
    classifier = fit_quality_classifier(train, lexicon, max_training_docs=350)
    keep_rates = keep_rate_by_kind(
        classify_quality(make_synthetic_docs(spark, seed=10, n_each=5), classifier)
    )
    assert keep_rates == dict.fromkeys(keep_rates, 0) | {"clean": 1}


def test_weights_are_independent_of_sharding(spark, monkeypatch):
    train = make_synthetic_docs(spark, seed=9, n_each=3)
    baseline = fit_quality_classifier(train, SLURS)
    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 40_000)
    for name, scorer in fit_quality_classifier(train, SLURS).scorers.items():
        assert abs(scorer.weights).max() > 0.5
        np.testing.assert_allclose(
            scorer.weights, baseline.scorers[name].weights, atol=1e-6
        )


def test_fit_stores_hessian_only_for_active_features(spark, monkeypatch):
    train = make_synthetic_docs(spark, seed=9, n_each=1)
    original_summed = quality_classifier._summed
    sizes = []

    def summed_spy(shards, weights):
        sums = original_summed(shards, weights)
        sizes.append(sums.flat().nbytes)
        return sums

    monkeypatch.setattr(quality_classifier, "_summed", summed_spy)
    fit_quality_classifier(train, SLURS)
    assert max(sizes) < 3 * 2**20


def test_large_shard_is_processed_in_batches(spark):
    class BatchSizeCheckingLabeller(Labeller):
        def vote(self, surface):
            assert surface.n_words.sum() < 150_000
            return Labeller.vote(self, surface)

    docs = documents(spark, [TextGenerator(3).prose(2000)] * 150)
    labellers = {"junk": [BatchSizeCheckingLabeller("digits", flawed=(0.3, 1))]}
    scored = classify_quality(docs, fit_quality_classifier(docs, flaws=labellers))
    assert scored.filter("kept").count() == 150


def test_logistic_fit_matches_dense_newton_method(monkeypatch):
    monkeypatch.setattr(logistic, "TOLERANCE", 1e-12)
    rng = np.random.default_rng(5)
    dense = rng.random((200, 30)) * (rng.random((200, 30)) < 0.3)
    labels = rng.random(200)
    labels[150:], train, expected = np.nan, dense[:150], np.zeros(30)
    for _ in range(20):
        predicted = 1 / (1 + np.exp(-train @ expected))
        hessian = train.T * (predicted * (1 - predicted)) @ train + 0.3 * np.eye(30)
        expected -= np.linalg.solve(
            hessian, train.T @ (predicted - labels[:150]) + 0.3 * expected
        )
    features = logistic.SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape)
    weights = logistic.fit(
        lambda w: logistic.compute_shard_sums(features, labels, w, 5), 30, 0.3
    )
    np.testing.assert_allclose(weights, expected, atol=1e-4)


def test_lexicon_includes_all_qualifying_words(spark):
    gen = TextGenerator(17)
    words = [f"slur{i}" for i in range(6000)]
    texts = [" ".join(gen.random.sample(words, len(words))) for _ in range(16)]
    texts += [
        " ".join(f"w{doc_index}x{i}" for i in range(10_000)) for doc_index in range(16)
    ]
    docs = documents(spark, texts)
    lexicon = mine_lexicon(docs, docs.selectExpr("doc_id", "int(doc_id < 16) AS toxic"))
    assert sorted(lexicon) == sorted(words)


def test_duplicates_of_one_toxic_document_yield_empty_lexicon(spark):
    gen = TextGenerator(11)
    docs = documents(spark, [gen.prose(100)] * 30 + [gen.prose(100) for _ in range(30)])
    assert (
        mine_lexicon(docs, docs.selectExpr("doc_id", "int(doc_id < 30) AS toxic")) == []
    )


def test_junk_score_agrees_with_held_out_manual_labels(spark, supplied_dir):
    docs = jobs.read_documents(spark, supplied_dir)
    scored = classify_quality(docs, fit_quality_classifier(docs))
    labelled = scored.join(jobs.read_labels(spark, supplied_dir), "doc_id")
    assert (
        labelled.selectExpr("avg(int((junk_score > 0.5) = (quality = 0)))").first()[0]
        > 0.95
    )


def test_rules_reject_junk_and_identify_language_of_clean_text(spark):
    profiles = quality_rules.fit_language_profiles(
        make_synthetic_docs(spark, seed=9, n_each=12)
    )
    assert {x.lang: x.common_words[0] for x in profiles} == {"en": "the", "de": "der"}
    scored = quality_rules.apply_quality_rules(
        make_synthetic_docs(spark, seed=10, n_each=5), profiles
    )
    keep_rates = keep_rate_by_kind(scored)
    assert keep_rates == dict.fromkeys(keep_rates, 0) | {"clean": 1, "abuse": 1}
    assert scored.filter("kept AND nearest_lang != lang").isEmpty()


def test_fits_profiles_for_many_low_resource_languages(spark):
    # Each synthetic language has its own 20-word vocabulary.
    rng, rows = TextGenerator(12).random, []
    for lang_index in range(230):
        words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20)]
        rows += [
            (f"x{lang_index}", " ".join(rng.choices(words, k=80))) for _ in range(5)
        ]
    langs, texts = zip(*rows)
    docs = documents(spark, texts, lang=langs)
    scored = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_language_profiles(docs)
    ).collect()
    assert [
        row.lang for row in scored if not row.kept or row.nearest_lang != row.lang
    ] == []


@pytest.mark.parametrize("n_docs", [1, 4])
def test_keeps_clean_text_when_language_has_too_few_docs_for_profile(spark, n_docs):
    gen = TextGenerator(13)
    langs = ["en"] * 10 + ["de"] * n_docs
    texts = [gen.prose(200, lang) for lang in langs]
    docs = documents(
        spark, [*texts, "ja " * 99, texts[0].upper()], lang=[*langs, "fr", None]
    )
    scored = by_id(
        quality_rules.apply_quality_rules(
            docs, quality_rules.fit_language_profiles(docs)
        )
    )
    assert [row.kept for row in scored] == [True] * len(texts) + [False, False]


def test_word_distance_matches_reference_with_long_common_words(spark):
    gen = TextGenerator(14)
    words = [gen.words(100) + ["notwithstanding"] * 30 for _ in range(5)]
    docs = documents(spark, [" ".join(doc) for doc in words], lang=["en"] * 5)
    (profile,) = quality_rules.fit_language_profiles(docs)
    assert profile.common_words[0] == "notwithstanding"
    counts = np.array(
        [[doc.count(word) for word in profile.common_words] for doc in words]
    )
    freqs = np.column_stack([counts, 130 - counts.sum(axis=1)]) / 130
    for doc_freqs, row in zip(
        freqs, by_id(quality_rules.apply_quality_rules(docs, [profile]))
    ):
        pairs = zip(doc_freqs, freqs.mean(axis=0))
        divergence = sum(
            x * np.log2(2 * x / (p + q)) / 2 for p, q in pairs for x in (p, q) if x
        )
        assert row.word_distance == pytest.approx(divergence**0.5)


def test_falls_back_to_guard_rules_without_language_profiles(spark):
    docs = documents(spark, [TextGenerator(1).prose(49), TextGenerator(1).prose(50)])
    scored = quality_rules.apply_quality_rules(docs, []).toArrow().sort_by("doc_id")
    assert scored["kept"].to_pylist() == [False, True]
    assert scored["distance"].equals(pa.chunked_array([[None, None]], pa.float64()))


def test_jensen_shannon_distance_matches_hand_computed_values():
    counts = np.array([[3, 3, 0], [0, 0, 5], [1, 0, 0], [0, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, 0.311278**0.5, 1], abs=1e-6)
