"""Estimate the accuracy of heuristic labellers without ground truth (Dawid and Skene 1979)."""

from typing import NamedTuple

import numpy as np

# Prior on each labeller's accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10.0
MIN_ACCURACY, MAX_ACCURACY = 0.55, 0.99
TOLERANCE, MAX_PASSES = 1e-7, 100_000


class LabelModel(NamedTuple):
    """Each labeller's accuracy when it does not abstain. Errors are assumed independent."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes in ``{-1, 0, 1}``."""
        return 1 / (
            1 + np.exp(-votes @ np.log(self.accuracies / (1 - self.accuracies)))
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit accuracies by expectation-maximisation over distinct vote patterns and their counts.

    The class prior is uniform and every labeller is constrained to be better than chance.
    Otherwise, on a single-class corpus, the model would fit an unrelated split, such as language.
    """
    model = LabelModel(np.full(patterns.shape[1], PRIOR_ACCURACY))
    n_votes = counts @ np.abs(patterns)
    for _ in range(MAX_PASSES):
        posterior = model.posterior(patterns)[:, None]
        n_correct = counts @ (
            posterior * (patterns > 0) + (1 - posterior) * (patterns < 0)
        )
        estimate = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)
        prev_model = model
        model = LabelModel(np.clip(estimate, MIN_ACCURACY, MAX_ACCURACY))
        if np.allclose(prev_model.accuracies, model.accuracies, rtol=0, atol=TOLERANCE):
            return model
    raise RuntimeError(f"the label model did not settle in {MAX_PASSES} passes")
