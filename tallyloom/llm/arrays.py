"""Numpy helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit unsigned integers one to one onto others that look random."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive pieces, its piece and its place within that."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    return piece, np.arange(len(piece)) - sizes_to_offsets(sizes)[piece]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def get_run_offsets(begins: np.ndarray) -> np.ndarray:
    """The offsets of the runs that begin wherever ``begins`` is true."""
    return np.append(np.flatnonzero(begins), len(begins))


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the consecutive pieces that ``bounds`` cuts all values into. Empty ones give 0."""
    filled = bounds[1:] > bounds[:-1]
    reduced = operation.reduceat(values, bounds[:-1][filled])
    result = np.zeros(len(filled), reduced.dtype)
    result[filled] = reduced
    return result


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value among sorted ``keys``, -1 if it is absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that have these log odds."""
    return np.exp(-np.logaddexp(0, -log_odds))
