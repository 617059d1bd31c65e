"""Compute longest previous factors from a suffix array, for one partition of a corpus's suffixes.

Among all suffixes that occur earlier in the corpus, the one with the longest common prefix (LCP)
with a given suffix is its nearest predecessor or successor in suffix order (Crochemore and Ilie,
"Computing Longest Previous Factor in linear time and applications", 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's maximum LCP with any at a smaller position, capped at ``depth`` bytes.

    ``starts`` holds the suffix offsets into ``data``. Each suffix needs at least ``depth`` bytes.
    """
    factors = np.zeros(len(starts), np.int32)
    if not len(starts):
        return factors
    prefixes = np.ndarray(len(data) - depth + 1, f"V{depth}", data, strides=(1,))[
        starts
    ]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(keys).to_numpy().astype(np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        nearest = find_previous_smaller(positions[order])
        curr = order[nearest >= 0]
        prev = order[nearest[nearest >= 0]]
        mismatch = (
            prefixes[curr].view(np.uint8) != prefixes[prev].view(np.uint8)
        ).reshape(-1, depth)
        lcp = mismatch.argmax(axis=1)
        lcp[(lcp == 0) & ~mismatch[:, 0]] = depth
        factors[curr] = np.maximum(factors[curr], lcp)
    return factors


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller value, or -1 if there is none.

    The search is vectorised over a min segment tree: ascend until a left sibling contains a smaller
    value, then descend to its rightmost leaf with a smaller value.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))
    nearest = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, minima in enumerate(levels):
        node = pending >> height
        has_smaller_left = (node & 1).astype(bool) & (
            minima[node - 1] < values[pending]
        )
        resolved = pending[has_smaller_left]
        node = node[has_smaller_left] - 1
        for child_level in reversed(levels[:height]):
            node = 2 * node + (child_level[2 * node + 1] < values[resolved])
        nearest[resolved], pending = node, pending[~has_smaller_left]
    return nearest
