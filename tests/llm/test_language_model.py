"""Test forward-backward against state path enumeration, and the trained HMM on held-out text."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelworks.llm import language_model, striped
from panelworks.llm.kernels import markov, ragged
from panelworks.llm.kernels.markov import Hmm
from panelworks.llm.kernels.words import hash_strings
from panelworks.llm.language_model import (
    initial_state_shares,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import TextGenerator, by_id, documents


def enumerate_path_probabilities(symbols, model: Hmm) -> dict[tuple, float]:
    """Return the joint probability of the symbols and each possible state sequence."""
    return {
        states: model.start[states[0]]
        * model.transitions[list(states[:-1]), list(states[1:])].prod()
        * model.emissions[symbols, states].prod()
        for states in product(range(len(model.start)), repeat=len(symbols))
    }


def forward_backward(symbols, model: Hmm) -> tuple[float, Hmm]:
    """Compute a sequence's log10 likelihood and expected counts, one position at a time."""
    alphas, scales, predicted = [], [], model.start
    for symbol in symbols:
        scales.append(predicted @ model.emissions[symbol])
        alphas.append(predicted * model.emissions[symbol] / scales[-1])
        predicted = alphas[-1] @ model.transitions
    counts = Hmm(*map(np.zeros_like, model))
    beta = np.ones_like(model.start)
    for t in range(len(symbols) - 1, 0, -1):
        counts.emissions[symbols[t]] += alphas[t] * beta
        weighted_beta = model.emissions[symbols[t]] * beta / scales[t]
        counts.transitions[:] += (
            np.outer(alphas[t - 1], weighted_beta) * model.transitions
        )
        beta = model.transitions @ weighted_beta
    counts.emissions[symbols[0]] += alphas[0] * beta
    return np.log10(scales).sum(), counts._replace(start=alphas[0] * beta)


@pytest.mark.parametrize("longest", [1, 2, 4, 100])
def test_likelihoods_and_expected_counts_match_path_enumeration(longest, monkeypatch):
    monkeypatch.setattr(markov, "SLICE_SYMBOLS", 10)
    rng = np.random.default_rng(1)
    start, *transitions = rng.dirichlet(np.ones(3), 4)
    model = Hmm(start, np.array(transitions), rng.dirichlet(np.ones(4), 3).T)
    sequences = [rng.integers(4, size=length) for length in (3, 1, 6, 3, 2)]
    ragged_batch = np.concatenate(sequences), ragged.lengths_to_offsets(
        [len(x) for x in sequences]
    )
    expected = Hmm(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        joint_probs = enumerate_path_probabilities(symbols, model)
        likelihoods.append(sum(joint_probs.values()))
        for states, probability in joint_probs.items():
            states = np.array(states)
            posterior = probability / likelihoods[-1]
            expected.start[states[0]] += posterior
            np.add.at(expected.transitions, (states[:-1], states[1:]), posterior)
            np.add.at(expected.emissions, (symbols, states), posterior)
    scores = markov.log10_likelihoods(*ragged_batch, model, longest)
    np.testing.assert_allclose(scores, np.log10(likelihoods))
    counts = markov.expected_counts(*ragged_batch, model, longest)
    np.testing.assert_allclose(np.vstack(counts), np.vstack(expected), rtol=1e-5)


def test_training_matches_reference_baum_welch_on_full_sequences(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(striped, "LANE_BLOCKS", 2)
    generator, n_states = TextGenerator(3), 3
    lengths = [5000, 1000, 1000, 300, 40, 40, 1, 0]
    texts = [
        generator.words(n, lang) + [""] for n, lang in zip(lengths, ["en", "de"] * 4)
    ]
    counts = Counter(word for text in texts for word in text)
    vocab = [word for word, n in counts.items() if n > 1]
    n_rare = len(counts) - len(vocab)
    word_ids = {word: i for i, word in enumerate(vocab)}
    sequences = [[word_ids.get(word, -1) for word in text] for text in texts]

    vocab_counts = np.array([[counts[word]] for word in vocab])
    weights = np.vstack([vocab_counts + 1, [2 * n_rare + 1]])
    prior = weights / weights.sum() * len(weights) / n_states
    initial_counts = vocab_counts * initial_state_shares(
        hash_strings(pa.array(vocab)), n_states, 42
    )

    def normalize_counts(start, transitions, emission_counts) -> Hmm:
        emissions = (emission_counts + prior) / (emission_counts + prior).sum(axis=0)
        return Hmm(
            start / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions,
        )

    emission_counts = np.vstack([initial_counts, [n_rare / n_states] * n_states])
    reference = normalize_counts(
        np.ones(n_states), 0.95 * np.eye(n_states) + 0.05 / n_states, emission_counts
    )
    for _ in range(2):
        start, transitions, emission_counts = map(
            sum, zip(*[forward_backward(x, reference)[1] for x in sequences])
        )
        reference = normalize_counts(start + 1, transitions + 1, emission_counts)
    rare_log_prob = np.log10(2 / (2 * n_rare + 1))
    expected = [
        forward_backward(x, reference)[0] + x.count(-1) * rare_log_prob
        for x in sequences
    ]

    docs = documents(spark, [" ".join(text) for text in texts])
    model = fit_language_model(docs, n_states, iterations=2)
    np.testing.assert_allclose(model.chain.start, reference.start, rtol=1e-4)
    np.testing.assert_allclose(
        model.chain.transitions, reference.transitions, rtol=1e-4
    )
    scores = [row.score for row in by_id(score_documents(docs, model))]
    assert scores == pytest.approx(expected, rel=1e-5)


def test_every_repeated_word_has_emissions_in_large_vocabulary(spark):
    text = " ".join(f"w{i}" for i in range(100_000))
    model = fit_language_model(documents(spark, [text, f"{text} once"]), iterations=1)
    emission_counts = model.emitted.row_type.values_of(model.emitted.rows.toArrow())
    assert len(emission_counts) == 100_001
    np.testing.assert_allclose(emission_counts.sum(axis=1), 2, rtol=1e-3)
    hmm_with_rare = model.chain.hmm(
        np.pad(emission_counts, ((0, 1), (0, 0))), model.vocabulary
    )
    np.testing.assert_allclose(hmm_with_rare.emissions.sum(axis=0), 1, rtol=1e-5)


def test_score_combines_sequence_likelihood_and_rare_word_probabilities(spark):
    model = fit_language_model(
        documents(spark, ["a a b", "A c", None]), n_states=2, iterations=1
    )
    rows = score_documents(
        documents(spark, ["a b new"] * 3, ids=[7, 7, None]), model
    ).collect()
    table = model.emitted.rows.toArrow()
    emission_counts = dict(
        zip(striped.unpack_keys(table), model.emitted.row_type.values_of(table))
    )
    eos_counts, word_counts = (
        emission_counts[key] for key in hash_strings(pa.array(["", "a"]))
    )
    hmm = model.chain.hmm(
        np.array([np.zeros(2), eos_counts, word_counts]), model.vocabulary
    )
    # Within the rare-word class, "b" and "c" each have weight 2 and an unseen word has weight 1.
    expected = (
        sum(enumerate_path_probabilities([2, 0, 0, 1], hmm).values()) * 2 / 5 * 1 / 5
    )
    actual = [(row.n_tokens, row.n_known, 10**row.score) for row in rows]
    assert actual == [pytest.approx((4, 3, expected))] * 3


def test_model_scores_contiguous_languages_higher_than_interleaved(spark):
    generator = TextGenerator(8)
    train = [" ".join(generator.words(400, lang)) for lang in ("en", "de") * 60]
    english = generator.words(300, "en")
    german = generator.words(300, "de")
    mixed = [word for pair in zip(english, german) for word in pair]
    held_out = documents(spark, [" ".join(english + german), " ".join(mixed)])
    contiguous, interleaved = by_id(
        score_documents(held_out, fit_language_model(documents(spark, train)))
    )
    assert contiguous.unigram_score == pytest.approx(interleaved.unigram_score)
    assert contiguous.score > max(contiguous.unigram_score, interleaved.score) + 100
