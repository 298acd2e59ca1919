"""Scaled forward and backward recursions of a hidden Markov model (Rabiner 1989).

Each step is vectorized across all sequences in a batch, sorted longest first. To bound the number
of steps, long sequences are split into segments that are processed in the same way. Exact boundary
messages are computed from the segments' transfer matrices, so splitting does not change results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelworks.llm.kernels import ragged

# Symbol limits for one segment and for one batch of sequences.
MAX_SEGMENT_SYMBOLS = 2048
SLICE_SYMBOLS = 500_000

# The state probabilities for this many symbols fit in the CPU cache.
_CACHE_BLOCK_SYMBOLS = 8192


class Hmm(NamedTuple):
    """HMM probabilities or counts: ``transitions[from, to]``, ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class _TimeMajorLayout(NamedTuple):
    """Sequence ``order`` by descending length, with symbol indices (``places``) grouped by step."""

    order: np.ndarray
    places: np.ndarray
    steps: list[slice]
    lasts: np.ndarray


def log10_likelihoods(
    symbols: np.ndarray,
    offsets: np.ndarray,
    model: Hmm,
    longest: int = MAX_SEGMENT_SYMBOLS,
) -> np.ndarray:
    """Return the exact base-10 log-likelihood of each sequence."""
    return np.concatenate(
        [
            _batch_log10_likelihoods(*batch, model, longest)
            for batch in _iter_sequence_batches(symbols, offsets)
        ]
    )


def expected_counts(
    symbols: np.ndarray,
    offsets: np.ndarray,
    model: Hmm,
    longest: int = MAX_SEGMENT_SYMBOLS,
) -> Hmm:
    """Return the expected start, transition and emission counts over all sequences."""
    counts = Hmm(*[np.zeros(param.shape, order="F") for param in model])
    model = Hmm(*[param.astype(np.float32, copy=False) for param in model])
    for batch in _iter_sequence_batches(symbols, offsets):
        _accumulate_counts(*batch, model, longest, counts)
    return counts


def _iter_sequence_batches(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in ragged.batch_by_weight(np.diff(offsets), SLICE_SYMBOLS):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        yield symbols[
            batch_offsets[0] : batch_offsets[-1]
        ], batch_offsets - batch_offsets[0]


def _batch_log10_likelihoods(
    symbols: np.ndarray, offsets: np.ndarray, model: Hmm, longest: int
) -> np.ndarray:
    bounds, first_segments = _split_into_segments(offsets, longest)
    priors, _ = _boundary_messages(symbols, bounds, first_segments, model)
    layout = _build_time_major_layout(bounds[:-1], np.diff(bounds))
    scales = np.empty(len(symbols))
    for step, _, scale in _forward_pass(
        symbols[layout.places], layout.steps, priors[layout.order], model
    ):
        scales[step] = scale
    log_scales = np.empty_like(scales)
    log_scales[layout.places] = np.log10(scales)
    return ragged.sums(log_scales, offsets)


def _accumulate_counts(
    symbols: np.ndarray, offsets: np.ndarray, model: Hmm, longest: int, counts: Hmm
) -> None:
    bounds, first_segments = _split_into_segments(offsets, longest)
    order, positions, steps, last_indices = _build_time_major_layout(
        bounds[:-1], np.diff(bounds)
    )
    priors, backward = (
        x[order] for x in _boundary_messages(symbols, bounds, first_segments, model)
    )
    symbols, n_states = symbols[positions].astype(np.intp), len(model.start)
    beliefs = np.empty((len(symbols), n_states), np.float32)
    scales = np.empty(len(symbols), np.float32)
    for step, belief, scale in _forward_pass(symbols, steps, priors, model):
        beliefs[step], scales[step] = belief, scale

    backward /= (beliefs[last_indices] @ model.transitions * backward).sum(
        axis=1, keepdims=True
    )
    is_first = np.isin(order, first_segments)
    has_next = ~np.isin(order + 1, first_segments)
    transition_sums = (
        beliefs[last_indices[has_next]].T.astype(np.float64) @ backward[has_next]
    )
    beta = backward @ model.transitions.T
    beliefs[last_indices] *= beta
    for step, prev_step in zip(steps[:0:-1], steps[-2::-1]):
        width = step.stop - step.start
        message = (
            model.emissions.take(symbols[step], axis=0)
            * beta[:width]
            / scales[step, None]
        )
        prev_beliefs = beliefs[prev_step][:width]
        transition_sums += prev_beliefs.T @ message
        beta[:width] = message @ model.transitions.T
        prev_beliefs *= beta[:width]
    counts.start[:] += beliefs[steps[0]][is_first].sum(axis=0, dtype=np.float64)
    counts.transitions[:] += transition_sums * model.transitions
    for block_start in range(0, len(symbols), _CACHE_BLOCK_SYMBOLS):
        block = slice(block_start, block_start + _CACHE_BLOCK_SYMBOLS)
        for emission_counts, posteriors in zip(counts.emissions.T, beliefs[block].T):
            np.add.at(emission_counts, symbols[block], posteriors.astype(np.float64))


def _split_into_segments(
    offsets: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into segments of at most ``longest`` symbols.

    Returns the segment offsets and the index of each sequence's first segment.
    """
    n_segments = -(-np.diff(offsets) // longest)
    starts = (
        np.repeat(offsets[:-1], n_segments)
        + ragged.concat_ranges(0, n_segments) * longest
    )
    return np.append(starts, offsets[-1]), ragged.lengths_to_offsets(n_segments)


def _boundary_messages(
    symbols: np.ndarray, bounds: np.ndarray, first_segments: np.ndarray, model: Hmm
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages at the boundaries of each segment.

    The forward message is the state distribution at the segment's first symbol, given all earlier
    symbols. The backward message is the unnormalized probability of the symbols after the segment,
    given each state at the first of those symbols.
    """
    priors = np.tile(model.start, (len(bounds) - 1, 1))
    backward = np.ones_like(priors)
    n_segments = np.diff(first_segments)
    if n_segments.max() == 1:
        return priors, backward
    _, segment_ids, steps, _ = _build_time_major_layout(
        first_segments[:-1][n_segments > 1], n_segments[n_segments > 1]
    )
    transfers = _transfer_matrices(
        symbols, bounds[segment_ids], np.diff(bounds)[segment_ids], model
    )
    for prev_step, step in zip(steps, steps[1:]):
        current = segment_ids[step]
        forward_msg = np.einsum(
            "pi,pij->pj", priors[current - 1], transfers[prev_step][: len(current)]
        )
        priors[current] = forward_msg / forward_msg.sum(axis=1, keepdims=True)
    for step in steps[:0:-1]:
        backward_msg = np.einsum(
            "pij,pj->pi", transfers[step], backward[segment_ids[step]]
        )
        backward[segment_ids[step] - 1] = backward_msg / backward_msg.sum(
            axis=1, keepdims=True
        )
    return priors, backward


def _transfer_matrices(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: Hmm
) -> np.ndarray:
    """Return P(symbols, next state | first state) for each segment, up to a scale factor."""
    layout = _build_time_major_layout(starts, lengths)
    n_states = len(model.start)
    products = np.tile(np.eye(n_states, dtype=model.start.dtype), (len(starts), 1, 1))
    symbols = symbols[layout.places]
    ones = np.ones(n_states**2, model.start.dtype)
    for step in layout.steps:
        emissions = model.emissions.take(symbols[step], axis=0)
        active = products[: len(emissions)]
        emissions /= (active.reshape(len(active), -1) @ ones)[:, None]
        weighted = emissions.repeat(n_states, axis=0)
        weighted *= active.reshape(-1, n_states)
        np.matmul(weighted, model.transitions, out=active.reshape(-1, n_states))
    return products[np.argsort(layout.order)]


def _build_time_major_layout(
    starts: np.ndarray, lengths: np.ndarray
) -> _TimeMajorLayout:
    order = np.argsort(-lengths, kind="stable")
    widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = ragged.lengths_to_offsets(widths)
    positions = starts[order][ragged.concat_ranges(0, widths)] + ragged.parent_indices(
        bounds
    )
    steps = list(map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))
    return _TimeMajorLayout(
        order, positions, steps, bounds[lengths[order] - 1] + np.arange(len(order))
    )


def _forward_pass(
    symbols: np.ndarray, steps: list[slice], predicted: np.ndarray, model: Hmm
) -> Iterator[tuple]:
    """Yield each step with its filtered state probabilities and scale factors.

    A scale factor is the probability of the current symbol given the preceding symbols.
    """
    ones = np.ones_like(model.start)
    for step in steps:
        belief = model.emissions.take(symbols[step], axis=0)
        belief *= predicted[: len(belief)]
        scale = belief @ ones
        belief /= scale[:, None]
        yield step, belief, scale
        predicted = belief @ model.transitions
