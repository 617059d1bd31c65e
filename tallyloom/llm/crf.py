"""Forward-backward for a linear-chain conditional random field with two tags.

A tag sequence's score is the sum of the emission scores of its tagged tokens, plus a transition
score for each adjacent tagged pair. Any other transition matrix reduces to this form, except at the
chain boundaries. Chains are batched in one array, with ``has_previous`` false at the start of each.

With two tags each message is a scalar (the odds), and each step of the recursion is a linear
fractional transformation of it. These compose, so the recursion runs as a parallel prefix scan:
vectorized operations whose depth is logarithmic in the chain length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_EXPONENT = 40.0


@dataclass(frozen=True)
class Posterior:
    """Token marginals, pairwise marginals with the previous token, and the log normaliser."""

    tagged: np.ndarray
    tagged_pairs: np.ndarray
    log_normaliser: float


def forward_backward(
    emission_scores: np.ndarray, transition_score: float, has_previous: np.ndarray
) -> Posterior:
    """Compute the exact marginals of all chains."""
    emissions = np.exp(np.clip(emission_scores, -_MAX_EXPONENT, _MAX_EXPONENT))
    transitions = np.where(
        has_previous,
        np.exp(np.clip(transition_score, -_MAX_EXPONENT, _MAX_EXPONENT)),
        1.0,
    )
    forward = _compute_chain_odds(emissions, transitions)
    backward = _compute_chain_odds(emissions[::-1], np.roll(transitions, -1)[::-1])[
        ::-1
    ]
    marginals = 1 / (1 + emissions / (forward * backward))
    prev_odds = transitions * np.roll(forward, 1) * has_previous
    return Posterior(
        marginals,
        marginals * prev_odds / (1 + prev_odds),
        float(np.log1p(forward).sum()),
    )


def _compute_chain_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = emissions[t] * (transitions[t] * x[t - 1] + 1) / (x[t - 1] + 1)``.

    A transition factor of 1 makes a step independent of the previous one, starting a new chain.
    """
    return _solve_recurrence(
        emissions * transitions, emissions, np.ones(len(emissions))
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` from 0 by pairwise scan."""
    solution = b.copy()
    if len(a) > 1:
        a0 = a[:-1:2]
        b0 = b[:-1:2]
        c0 = c[:-1:2]
        a1 = a[1::2]
        b1 = b[1::2]
        c1 = c[1::2]
        scale = 1 / (c1 * b0 + 1)
        solution[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        previous = solution[1:-1:2]
        solution[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return solution
