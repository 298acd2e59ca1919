"""Logistic regression with soft labels, fitted from sums aggregated over shards of sparse rows."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_STEPS, REMEMBERED_STEPS = 500, 10

# The fit has converged when a step's predicted improvement is at most this fraction of the loss.
TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_values[self.rows], self.shape[1]
        )


class Sums(NamedTuple):
    """The loss, its gradient, and the ``diagonal`` and leading ``block`` of its Hessian."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([np.ravel(part) for part in self])

    @staticmethod
    def from_flat(flat: np.ndarray, n_features: int, n_leading: int) -> "Sums":
        loss, gradient, diagonal, block = np.split(flat, 1 + n_features * np.arange(3))
        return Sums(loss[0], gradient, diagonal, block.reshape(n_leading, n_leading))


def probabilities(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(features.times(weights) / 2)) / 2


def compute_shard_sums(
    features: SparseRows, labels: np.ndarray, weights: np.ndarray, n_leading: int
) -> Sums:
    """Compute one shard's partial sums at ``weights``, ignoring rows with a NaN label."""
    has_label = ~np.isnan(labels)
    labels = np.nan_to_num(labels)
    margins = features.times(weights)
    predicted = (1 + np.tanh(margins / 2)) / 2
    curvature = has_label * predicted * (1 - predicted)

    is_leading = features.columns < n_leading
    active_cols, col_indices = np.unique(
        features.columns[is_leading], return_inverse=True
    )
    dense = np.zeros((len(labels), len(active_cols)))
    block = np.zeros((n_leading, n_leading))
    np.add.at(
        dense, (features.rows[is_leading], col_indices), features.values[is_leading]
    )
    block[np.ix_(active_cols, active_cols)] = dense.T * curvature @ dense
    return Sums(
        has_label @ (np.logaddexp(0, margins) - labels * margins),
        features.transposed_times(has_label * (predicted - labels)),
        features._replace(values=features.values**2).transposed_times(curvature),
        block,
    )


def fit(
    compute_sums: Callable[[np.ndarray], Sums], n_features: int, penalty: float
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized loss, using L-BFGS (Nocedal 1980)."""

    def evaluate(weights: np.ndarray) -> Sums:
        loss, gradient, diagonal, block = compute_sums(weights)
        loss = loss + penalty / 2 * weights @ weights
        gradient = gradient + penalty * weights
        return Sums(
            loss, gradient, diagonal + penalty, block + penalty * np.eye(len(block))
        )

    weights, history = np.zeros(n_features), deque(maxlen=REMEMBERED_STEPS)
    sums = evaluate(weights)
    for _ in range(MAX_STEPS):
        step = _lbfgs_step(sums, history)
        if -step @ sums.gradient <= TOLERANCE * sums.loss:
            return weights
        while (
            new_sums := evaluate(weights + step)
        ).loss > sums.loss + 1e-4 * step @ sums.gradient:
            step = step / 4
        history.append((step, new_sums.gradient - sums.gradient))
        weights, sums = weights + step, new_sums
    raise RuntimeError(f"the scorer did not settle in {MAX_STEPS} steps")


def _lbfgs_step(
    sums: Sums, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the two-loop recursion, preconditioned with the known part of the Hessian."""

    def precondition(vector: np.ndarray) -> np.ndarray:
        result = vector / sums.diagonal
        result[coupled] = np.linalg.solve(
            sums.block[np.ix_(coupled, coupled)], vector[coupled]
        )
        return result

    coupled = np.flatnonzero(np.count_nonzero(sums.block, axis=0) > 1)
    direction, alphas = -sums.gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = precondition(direction)
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ precondition(grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
