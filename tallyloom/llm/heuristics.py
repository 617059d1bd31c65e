"""Inputs to the quality classifier: labelling function votes and hashed text features."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    expand_segments,
    reduce_segments,
    mix64,
)
from tallyloom.llm.texts import TextBatch, ngram_hashes

BAD, ABSTAIN, GOOD = -1, 0, 1

# Bit flags for byte classes. Non-ASCII bytes are treated as caseless letters.
SMALL, CAPITAL, CASELESS, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
CASED = SMALL | CAPITAL
LETTER = CASED | CASELESS
_CHARS_BY_CLASS = {
    0: string.whitespace,
    SMALL: string.ascii_lowercase,
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    PUNCTUATION: ".,;:?!'\"()-",
}
_CLASS_BY_BYTE = {
    ord(char): flag for flag, chars in _CHARS_BY_CLASS.items() for char in chars
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, SYMBOL if byte < 128 else CASELESS) for byte in range(256)
)


class TextFeatures:
    """A tokenised text batch with lazily computed per-word features."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        self.words = texts.words()
        self.n_words = np.diff(self.words.bounds)
        self.owners, positions = expand_segments(self.n_words)
        self.follows = positions > 0
        self.lengths = self.words.ends - self.words.starts
        self.last_bytes = texts.data[self.words.ends - 1]
        self.hashes = texts.lowered().hashes(self.words.starts, self.words.ends)
        self.byte_classes = np.frombuffer(
            texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        self.classes = np.bitwise_or.reduceat(self.byte_classes, self.words.starts)

    @cached_property
    def ends_in_marks(self) -> np.ndarray:
        """Whether each word ends in two non-alphanumeric characters."""
        last, second_last = (
            self.byte_classes[self.words.ends - offset] for offset in (1, 2)
        )
        return (self.lengths > 1) & (last >= PUNCTUATION) & (second_last >= PUNCTUATION)

    @cached_property
    def doubled(self) -> np.ndarray:
        """Whether each word equals the previous word."""
        return self.follows & ~mark_run_starts(self.hashes)

    @cached_property
    def word_seen(self) -> np.ndarray:
        """Whether each word occurs earlier in the same text."""
        return self._seen(self.hashes)

    @cached_property
    def phrase_seen(self) -> np.ndarray:
        """Whether the trigram starting at each word occurs earlier in the same text."""
        return self._seen(ngram_hashes(self.hashes, self.words.bounds, 3))

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values within each text."""
        return reduce_segments(values, self.words.bounds) / np.maximum(self.n_words, 1)

    def byte_share(self, class_mask: int, among: int = 255) -> np.ndarray:
        """Return each text's ratio of ``class_mask`` to ``among`` bytes, excluding whitespace."""
        n_matching, n_total = (
            np.diff(
                np.flatnonzero(self.byte_classes & mask > 0).searchsorted(
                    self.texts.bounds
                )
            )
            for mask in (class_mask, among)
        )
        return n_matching / np.maximum(n_total, 1)

    def features(self, hash_bits: int) -> list[np.ndarray]:
        """Return hashed features for each word: token, shape, shape bigram and repetition flags."""
        shapes = self.classes.astype(np.uint64) << 1 | self.ends_in_marks
        repetition_flags = self.doubled + 2 * self.word_seen + 4 * self.phrase_seen
        raw_features = [
            shapes << 4 | np.minimum(self.lengths, 15).view(np.uint64),
            shapes << 8 | np.roll(shapes, 1) * self.follows,
            repetition_flags.view(np.uint64),
        ]
        hashes = [
            self.hashes,
            *(mix64(feature << 2 | tag) for tag, feature in enumerate(raw_features)),
        ]
        return [
            (feature_hash >> 64 - hash_bits).view(np.int64) for feature_hash in hashes
        ]

    def _seen(self, hashes: np.ndarray) -> np.ndarray:
        # Dictionary indices follow first-occurrence order, so a new value raises the running maximum.
        salted_hashes = pa.array(hashes + self.owners.view(np.uint64) * GOLDEN_RATIO_64)
        return ~mark_run_starts(
            np.maximum.accumulate(salted_hashes.dictionary_encode().indices.to_numpy())
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on a ``measure`` in [0, 1], abstaining between the thresholds or below ``min_words``."""

    name: str
    measure: Callable[[TextFeatures], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 3

    def vote(self, features: TextFeatures) -> np.ndarray:
        scores = self.measure(features)
        conditions = [
            features.n_words < self.min_words,
            scores > self.bad_above,
            scores < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LabellersByDefect = Mapping[str, Sequence[LabellingFunction]]

# Labellers for a defect overlap by design: their accuracy can only be estimated from agreement.
DEFECT_LABELLERS: LabellersByDefect = {
    "clutter": (
        LabellingFunction("symbols", lambda x: x.byte_share(SYMBOL), 0.02, 0.06),
        LabellingFunction(
            "words with symbols", lambda x: x.per_word(x.classes >= SYMBOL), 0.08, 0.2
        ),
        LabellingFunction(
            "few letters",
            lambda x: x.byte_share(DIGIT | PUNCTUATION | SYMBOL),
            0.1,
            0.25,
        ),
        LabellingFunction(
            "words without letters",
            lambda x: x.per_word(x.classes & LETTER == 0),
            0.1,
            0.3,
        ),
        LabellingFunction(
            "piled marks", lambda x: x.per_word(x.ends_in_marks), 0.1, 0.3
        ),
    ),
    "shouting": (
        LabellingFunction(
            "capitals", lambda x: x.byte_share(CAPITAL, among=LETTER), 0.2, 0.5
        ),
        LabellingFunction(
            "words in capitals",
            lambda x: x.per_word(x.classes & CASED == CAPITAL),
            0.2,
            0.5,
        ),
        LabellingFunction(
            "exclamations", lambda x: x.per_word(x.last_bytes == ord("!")), 0.1, 0.35
        ),
    ),
    "repetition": (
        LabellingFunction(
            "doubled words", lambda x: x.per_word(x.doubled), 0.08, 0.25, min_words=8
        ),
        LabellingFunction(
            "repeated phrases",
            lambda x: x.per_word(x.phrase_seen),
            0.25,
            0.5,
            min_words=12,
        ),
        LabellingFunction(
            "few different words",
            lambda x: _lexical_repetitiveness(x),
            0.18,
            0.27,
            min_words=12,
        ),
    ),
}


def votes(features: TextFeatures, labellers: Sequence[LabellingFunction]) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(features) for labeller in labellers]).astype(
        np.int8
    )


def _lexical_repetitiveness(features: TextFeatures) -> np.ndarray:
    """Return 1 minus Herdan's C (log type-token ratio), which is nearly independent of length."""
    n_distinct = reduce_segments(~features.word_seen, features.words.bounds)
    return 1 - np.log1p(n_distinct) / np.log1p(np.maximum(features.n_words, 1))
