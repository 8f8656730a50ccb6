"""The scaled forward and backward recursions of a hidden Markov model, vectorised over sequences.

See Rabiner, "A tutorial on hidden Markov models" (Proc. IEEE 1989). Sequences are processed longest
first, so those still active at any step are the leading columns of one matrix. It has one row per
state, because NumPy is fast along long rows and slow along short ones.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Bounds memory use: the backward pass needs the state probabilities for every symbol in a batch.
_SYMBOLS_PER_BATCH = 2**19


class Parameters(NamedTuple):
    """HMM probabilities or expected counts. The last axis is the destination or emitting state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the start, transition and emission arrays row-wise into one matrix."""
        return np.vstack(self)

    @classmethod
    def from_stacked(cls, matrix: np.ndarray) -> "Parameters":
        """Split a matrix produced by `stacked` back into parameters."""
        num_states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : num_states + 1], matrix[num_states + 1 :])


def _argsort_by_length_desc(offsets: np.ndarray) -> np.ndarray:
    return np.argsort(-np.diff(offsets), kind="stable")


def _forward(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the observed symbols, filtered state probabilities and scaling factors for each step.

    Each scaling factor is the probability of the observed symbol given the preceding ones.
    """
    order = _argsort_by_length_desc(offsets)
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    predicted = np.broadcast_to(model.start[:, None], (len(model.start), len(order)))
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        observed = symbols[step:].take(starts[:num_active])
        belief = np.ascontiguousarray(model.emission.take(observed, axis=0).T)
        belief *= predicted[:, :num_active]
        scale = belief.sum(axis=0)
        belief *= 1 / scale
        predicted = model.transition.T @ belief
        yield observed, belief, scale


def log10_likelihoods(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
    totals = np.zeros(len(offsets) - 1)
    for _, _, scale in _forward(model, symbols, offsets):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(_argsort_by_length_desc(offsets))]


def expected_counts(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> Parameters:
    """Compute the expected start, transition and emission counts (the Baum-Welch E-step).

    Sequences must be non-empty and all transition probabilities must be non-zero.

    The backward pass derives each state posterior from the next step's posterior and forward
    prediction, which avoids a second emission lookup.
    """
    start_counts = np.zeros_like(model.start)
    transition_counts = np.zeros_like(model.transition)
    emission_counts = np.zeros(model.emission.shape[::-1])
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _SYMBOLS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(offsets) - 1]):
        observed, beliefs, _ = zip(*_forward(model, symbols, offsets[start : end + 1]))
        for next_posterior, belief in pairwise(reversed(beliefs)):
            active_belief = belief[:, : next_posterior.shape[1]]
            smoothing_ratio = next_posterior / (model.transition.T @ active_belief)
            transition_counts += active_belief @ smoothing_ratio.T
            active_belief *= model.transition @ smoothing_ratio
        start_counts += beliefs[0].sum(axis=1)
        observed = np.concatenate(observed, dtype=np.intp)
        for state, state_counts in enumerate(emission_counts):
            np.add.at(
                state_counts,
                observed,
                np.concatenate([belief[state] for belief in beliefs]),
            )
        del beliefs
    return Parameters(
        start_counts, transition_counts * model.transition, emission_counts.T
    )


def estimate_parameters(
    counts: Parameters,
    prior_weight: float,
    global_totals: tuple[int, np.ndarray] | None = None,
) -> Parameters:
    """Estimate smoothed, non-zero probabilities from counts (the Baum-Welch M-step).

    Each state gets `prior_weight` pseudo-counts from the pooled emission distribution, so a state
    with little data falls back on the overall frequencies. If `counts` covers only part of the
    vocabulary, `global_totals` gives the full vocabulary size and the total emissions per state.
    """

    def normalised(values: np.ndarray, axis: int) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    vocab_size, state_totals = global_totals or (
        len(counts.emission),
        counts.emission.sum(axis=0),
    )
    prior = (counts.emission.sum(axis=1, keepdims=True) + 1) / (
        state_totals.sum() + vocab_size
    )
    emission = counts.emission + prior_weight * prior
    emission /= state_totals + prior_weight
    return Parameters(
        normalised(counts.start + 1, axis=0),
        normalised(counts.transition + 1, axis=1),
        emission,
    )
