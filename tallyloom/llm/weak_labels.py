"""A weakly supervised quality classifier that needs no labelled data.

Several heuristic labellers vote on each defect that a document may have. Expectation-maximisation
uses their agreement to estimate each labeller's accuracy on documents with and without the defect
(Dawid and Skene, 1979). Each defect has its own label model, so a rare defect is not outvoted by
the labellers of a common one. The probability of having no defect is the target of a logistic
regression on hashed features, which also covers documents where the labellers disagree or abstain.
No text is shuffled.

Edge cases: a text that is null or has no words scores 0 and is rejected. Short length alone is not
a defect. The threshold is inclusive. Every row is counted and scored on its text alone, including
duplicates and rows without an id. Long texts are not truncated. An empty table gives an empty
result, and a model that keeps every text with at least one word. Other columns may have any names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tallyloom.llm.arrays import sigmoid
from tallyloom.llm.fitting import cross_entropy, minimise
from tallyloom.llm.heuristics import (
    BAD,
    DEFECT_LABELLERS,
    GOOD,
    LabellersByDefect,
    TextFeatures,
    votes,
)
from tallyloom.llm.memory import release_free_memory
from tallyloom.llm.tables import bounded_sample, limit_arrow_batches
from tallyloom.llm.texts import TextBatch, iter_text_batches, slice_by_bytes

# Limits the vote patterns collected to the driver to 3 ** _MAX_LABELLERS per defect.
_MAX_LABELLERS = 12

# Priors, and their weight as a pseudo-count of documents: most documents are good, and a labeller
# rarely flags a good document but detects only its own kind of bad one.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.99
_PRIOR_RIGHT_ON_BAD = 0.5
_PRIOR_WEIGHT = 10

_MAX_EM_STEPS = 200
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labeller's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each vote pattern."""
        good_vote_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_vote_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior
            + (patterns == GOOD) @ good_vote_weights
            + (patterns == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A text's log odds are ``bias`` plus the mean ``weights`` of its words' hashed features."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good."""
        bits = len(self.weights).bit_length() - 1

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in slice_by_bytes(texts):
                text_features = TextFeatures(TextBatch.of(texts[chunk]))
                word_weights = sum(
                    self.weights[feature] for feature in text_features.features(bits)
                )
                scores[chunk] = sigmoid(
                    self.bias + text_features.per_word(word_weights)
                )
                scores[chunk] *= text_features.n_words > 0
            return pa.array(scores)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return release_free_memory(score_batch(texts))

        return quality(text)


def train(
    documents: DataFrame,
    defects: LabellersByDefect = DEFECT_LABELLERS,
    bits: int = 17,
    sample_rows: int = 20_000,
    sample_bytes: int = 8 << 20,
) -> QualityModel:
    """Fit the label models on all documents, then fit the classifier to a sample's soft labels.

    The sample is limited to ``sample_rows`` distinct texts and ``sample_bytes`` bytes. Features are
    hashed into ``2 ** bits`` weights.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select("text")
    label_models = {
        defect: fit_label_model(*stats)
        for defect, stats in count_votes(texts, defects).items()
    }
    sample = bounded_sample(
        texts.filter(col("text").rlike(r"\S")), sample_rows, sample_bytes
    )
    if not len(sample):
        return QualityModel(label_models, np.zeros(1 << bits), 0.0)

    targets, flat_indices, values = [], [], []
    for _, batch in iter_text_batches([sample]):
        text_features = TextFeatures(batch)
        batch_indices = [
            text_features.owners << bits | feature
            for feature in text_features.features(bits)
        ]
        unique_indices, counts = np.unique(batch_indices, return_counts=True)
        values.append(counts / text_features.n_words[unique_indices >> bits])
        flat_indices.append(unique_indices + (len(targets) << bits))
        posteriors = [
            label_models[defect].posterior(votes(text_features, defects[defect]))
            for defect in defects
        ]
        targets.extend(np.prod(posteriors, axis=0))
    rows, columns = np.divmod(np.concatenate(flat_indices), 1 << bits)
    coefficients = _fit_logistic_regression(
        rows, columns, np.concatenate(values), np.array(targets), bits
    )
    return QualityModel(label_models, coefficients[:-1], float(coefficients[-1]))


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` and a ``kept`` flag."""
    scored_df = documents.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("kept", col("score") >= threshold)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all their columns."""
    return documents.filter(model.score("text") >= threshold)


def count_votes(
    documents: DataFrame, defects: LabellersByDefect
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the distinct vote patterns and their document counts for each defect."""
    if not defects or not all(
        0 < len(group) <= _MAX_LABELLERS for group in defects.values()
    ):
        raise ValueError(
            f"There must be faults, with 1 to {_MAX_LABELLERS} labellers each"
        )

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Counter:
        counts = Counter()
        for _, texts in iter_text_batches(batches):
            text_features = TextFeatures(texts)
            for defect, labellers in defects.items():
                counts.update(
                    (defect, row.tobytes()) for row in votes(text_features, labellers)
                )
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if counts := release_free_memory(count_patterns(batches)):
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], ["fault", "votes", "n"]
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "fault string, votes binary, n long"
    )
    totals = sorted(
        partial_counts.groupBy("fault", "votes").agg(F.sum("n").alias("n")).collect()
    )

    def get_pattern_counts(defect: str) -> tuple[np.ndarray, np.ndarray]:
        defect_rows = [row for row in totals if row.fault == defect]
        patterns = np.frombuffer(b"".join(row.votes for row in defect_rows), np.int8)
        return patterns.reshape(-1, len(defects[defect])), np.array(
            [row.n for row in defect_rows]
        )

    return {defect: get_pattern_counts(defect) for defect in defects}


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on vote pattern counts. Abstentions are uninformative."""

    def estimate(good: np.ndarray, bad: np.ndarray) -> LabelModel:
        def smooth_ratio(
            numerator: np.ndarray, denominator: np.ndarray, prior: float
        ) -> np.ndarray:
            return (numerator + _PRIOR_WEIGHT * prior) / (denominator + _PRIOR_WEIGHT)

        return LabelModel(
            float(smooth_ratio(good.sum(), good.sum() + bad.sum(), _PRIOR_GOOD_SHARE)),
            smooth_ratio(
                good @ (patterns == GOOD), good @ np.abs(patterns), _PRIOR_RIGHT_ON_GOOD
            ),
            smooth_ratio(
                bad @ (patterns == BAD), bad @ np.abs(patterns), _PRIOR_RIGHT_ON_BAD
            ),
        )

    model = estimate(0 * counts, 0 * counts)
    for _ in range(_MAX_EM_STEPS):
        posterior = model.posterior(patterns)
        model = estimate(counts * posterior, counts * (1 - posterior))
        if np.allclose(model.posterior(patterns), posterior, rtol=0, atol=1e-7):
            break
    return model


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    bits: int,
) -> np.ndarray:
    """Fit on a sparse COO matrix with one target per row. Return the weights, then the bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = bias + np.bincount(rows, values * weights[columns], len(targets))
        loss, logit_grads = cross_entropy(log_odds, targets)
        gradient = (
            np.bincount(columns, values * logit_grads[rows], len(weights))
            + _L2_PENALTY * weights
        )
        return loss + _L2_PENALTY * (weights @ weights) / 2, np.append(
            gradient, logit_grads.sum()
        )

    return minimise(objective, np.zeros((1 << bits) + 1))
