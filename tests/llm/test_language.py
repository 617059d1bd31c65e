"""Tests for language identification: reference code lengths and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import language, queries
from tallyloom.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_column_by_key,
)
from tests.support import to_multiset

TRAINING_TEXTS = {
    "en": [generate_text(1), "abracadabra", "a"],
    "xx": ["žluťoučký kůň", "ababab žž"],
}


def compute_reference_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for context_len in range(min(order, i) + 1):
                counts_by_context[data[i - context_len : i]][byte] += 1
    data, probabilities = text.encode(), []
    for i, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(order, i), -1, -1):
            counts = counts_by_context[data[i - context_len : i]]
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                probabilities.append((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            probabilities.append(1 / (256 - len(excluded)))
    return -sum(map(math.log2, probabilities))


def train_model(spark, **options) -> language.LanguageModel:
    rows = [
        (0, text, lang, None)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return language.train(create_corpus(spark, rows), **options)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = ["abracadabra!", "", generate_text(2, 30), "kůň\0\0 abab", "Q", "😀"]
    actual = train_model(spark, order=order).code_lengths(TextBatch.of(pa.array(texts)))
    expected = [
        [compute_reference_code_length(corpus, t, order) for t in texts]
        for corpus in TRAINING_TEXTS.values()
    ]
    assert actual == pytest.approx(np.array(expected))


def test_pruned_tree_probabilities_sum_to_one(spark):
    for tree in train_model(spark, max_grams=120).trees.values():
        assert 0 < len(tree.grams) <= 60
        for context in (b"\1aba", b"\1 ba", b"\1???", b"\1"):
            ngrams = np.arange(256, dtype=np.uint64) + (int.from_bytes(context) << 8)
            assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


@pytest.mark.parametrize("order, max_grams", [(3, 120), (6, 1)])
def test_pruning_ngrams_does_not_change_predictions(spark, order, max_grams):
    documents_df = create_corpus(
        spark, ["abracadabra!", "kůň\0\0 abab", "Q", generate_text(1), *EDGE_CASE_ROWS]
    )
    predictions_df = language.identify_languages(
        documents_df, train_model(spark, order=order, max_grams=max_grams)
    )
    assert to_multiset(predictions_df) == to_multiset(
        language.identify_languages(documents_df, train_model(spark, order=order))
    )


def test_identifies_language_of_held_out_documents(spark, supplied):
    labels = read_column_by_key(supplied, "documents", "lang")
    rows = queries.languages(spark, supplied).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_handles_edge_case_rows_and_texts_without_letters(spark):
    documents_df = create_corpus(spark, [*EDGE_CASE_ROWS, "12 + 3"])
    predictions_df = language.identify_languages(
        documents_df, language.train(documents_df)
    )
    assert to_multiset(
        predictions_df.select("doc_id", "lang_pred", "score")
    ) == to_multiset(
        [
            *(
                (doc_id, "und", 0)
                for doc_id in (901, 902, 903, None, len(EDGE_CASE_ROWS))
            ),
            *((doc_id, "en", 1) for doc_id in (904, 905, 906, 906, 907, 907, None)),
        ]
    )


def test_breaks_ties_alphabetically_by_language(spark):
    documents_df = create_corpus(
        spark, [(1, "same", "zz", None), (2, "same", "aa", None)]
    )
    predictions = language.identify_languages(
        documents_df, language.train(documents_df)
    ).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = language.train(create_corpus(spark, []))
    assert language.identify_languages(create_corpus(spark, []), model).collect() == []
    assert language.identify_languages(
        create_corpus(spark, ["word"]), model
    ).collect() == [(0, "und", 0, None)]
