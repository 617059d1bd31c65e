"""Tests for the label model on simulated votes and the classifier against unseen ground-truth labels."""

from __future__ import annotations

import numpy as np
import pytest

from tallyloom.llm import queries, weak_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_column_by_key,
)
from tests.support import to_multiset, collect_by_key


def test_label_model_recovers_accuracies_without_ground_truth():
    rng, n_samples = np.random.default_rng(1), 200_000
    accuracy_on_good = [0.99, 0.95, 0.9, 0.7, 0.98]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.5, 0.4]
    is_good = rng.random((n_samples, 1)) < 0.7
    is_correct = rng.random((n_samples, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((n_samples, 5)) < 0.8)

    model = weak_labels.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.01)


def test_classifier_agrees_with_supplied_labels(spark, supplied):
    predictions = collect_by_key(
        queries.quality_scores(spark, supplied), "doc_id", "kept"
    )
    labels = read_column_by_key(supplied, "labels", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id] == 1])
        > 0.98
    )
    assert (
        np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id] == 0])
        < 0.05
    )


def test_filter_drops_low_quality_and_empty_texts_but_keeps_other_edge_cases(spark):
    clean_rows = [(n, generate_text(n), "en", "web") for n in range(100)] + [
        (100, "Brief.", "en", "web")
    ]
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:25] * 40,
    ]
    low_quality_rows = [
        (n, corruptions[n % 3](generate_text(n)), "en", "web") for n in range(200, 230)
    ]
    documents_df = create_corpus(spark, clean_rows + low_quality_rows + EDGE_CASE_ROWS)
    filtered_df = weak_labels.filter_by_quality(
        documents_df, weak_labels.train(documents_df)
    )
    assert to_multiset(filtered_df) == to_multiset(
        create_corpus(spark, clean_rows + EDGE_CASE_ROWS[3:-1])
    )


def test_keeps_all_clean_documents_with_small_training_sample(spark):
    documents_df = create_corpus(
        spark, [generate_text(n, 1 + 3 * n) for n in range(150)]
    )
    model = weak_labels.train(documents_df, sample_rows=20)
    assert weak_labels.classify(documents_df, model).filter("kept").count() == 150


def test_model_trained_on_empty_corpus_keeps_non_empty_texts(spark):
    model = weak_labels.train(create_corpus(spark, []))
    assert weak_labels.classify(create_corpus(spark, []), model).collect() == []
    predictions_df = weak_labels.classify(create_corpus(spark, ["word", None]), model)
    assert collect_by_key(predictions_df, "doc_id", "score", "kept") == {
        0: (0.5, True),
        1: (0, False),
    }
