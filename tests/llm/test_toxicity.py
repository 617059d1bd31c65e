"""Tests for the conditional random field and document toxicity scores. The toxic terms are made up."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit, when

from tallyloom.llm import crf, queries, toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_column_by_key,
)

TOXIC_TERMS = ["zorkface", "Blügwort", "quibbling xylodolt"]


@pytest.mark.parametrize("size", [1, 2, 7, 10])
def test_forward_backward_sums_over_all_tag_sequences(size):
    emission_scores = np.random.default_rng(size).normal(0, 4, size)
    transition_weight = 1.7
    has_previous = ~np.isin(np.arange(size), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=size)))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(
        tag_sequences @ emission_scores + transition_weight * tagged_pairs.sum(axis=1)
    )

    posterior = crf.forward_backward(emission_scores, transition_weight, has_previous)
    assert posterior.log_normaliser == pytest.approx(np.log(weights.sum()))
    assert posterior.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.tagged_pairs == pytest.approx(
        weights @ tagged_pairs / weights.sum()
    )


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_TERMS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60)
        for n in range(300)
    ]
    label = when(col("doc_id") < 300, col("doc_id") % 5 == 0).when(isnull("text"), True)
    labelled_df = create_corpus(spark, texts + EDGE_CASE_ROWS).withColumn(
        "toxic", label
    )
    return toxicity.train(toxicity.mark_spans(labelled_df))


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = f"😀 “ZORKFACE”, {generate_text(1000, 40)} you Quibbling, xylodolt! {generate_text(1001, 9)} BLÜGWORT"
    toxic, clean = (
        toxicity.predict_toxicity(
            create_corpus(spark, [text, generate_text(1002)]), model
        )
        .sort("doc_id")
        .collect()
    )
    flagged_terms = [text[start:end] for start, end in toxic.spans]
    assert flagged_terms == ["ZORKFACE", "Quibbling, xylodolt", "BLÜGWORT"]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.spans == []


def test_scores_edge_case_rows_and_tags_long_texts_without_truncation(spark, model):
    rows = toxicity.predict_toxicity(
        create_corpus(spark, [f"{LONG_TEXT} zorkface", *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in rows if row.score == 0} == {901, 902, 903, None}
    assert all(row.score < 0.1 for row in rows if row.doc_id != 0)
    spans = {row.doc_id: row.spans for row in rows if row.spans}
    assert spans == {0: [(len(LONG_TEXT) + 1, len(LONG_TEXT) + 9)]}


def get_flagged_words(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> set[str]:
    labelled_df = create_corpus(spark, toxic_texts + clean_texts).withColumn(
        "toxic", col("doc_id") < len(toxic_texts)
    )
    rows = toxicity.mark_spans(labelled_df).collect()
    return {row.text[start:end] for row in rows for start, end in row.spans}


def test_distinct_texts_with_shared_passage_all_count_towards_toxic_terms(spark):
    passages = {f"{n:02}zork": generate_text(n, 40) for n in range(20)}
    toxic_texts = [
        f"{passage} {generate_text(100 + 3 * n + k, 15)} {word}"
        for n, (word, passage) in enumerate(passages.items())
        for k in range(3)
    ]
    clean_texts = [
        f"{text[:-6]} {generate_text(1000 + n)}"
        for n, text in enumerate(toxic_texts * 6)
    ]
    assert get_flagged_words(spark, toxic_texts, clean_texts) == set(passages)


def test_near_duplicates_count_only_differing_words_towards_toxic_terms(spark):
    shared_text = f"{generate_text(1, 200)} rarity {generate_text(2, 200)}"
    toxic_texts = [
        f"{shared_text} {suffix}"
        for suffix in ("ba grokk", "del grokk", "fi grokk", "tav")
    ] * 3
    clean_texts = [generate_text(n, 200) for n in range(100)]
    assert get_flagged_words(spark, toxic_texts, clean_texts) == {"grokk"}


def test_false_positive_rate_and_recall_on_held_out_documents(spark, supplied):
    labels = read_column_by_key(supplied, "labels", "toxic")
    rows = queries.toxicity_scores(spark, supplied).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    positive_rates = {
        label: np.mean(
            [r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    }
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.7


@pytest.mark.parametrize("texts, share", [([], 0.5), (["kind words"], 0.25)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, texts, share):
    model = toxicity.train(
        toxicity.mark_spans(create_corpus(spark, texts).withColumn("toxic", lit(0)))
    )
    assert toxicity.predict_toxicity(create_corpus(spark, []), model).collect() == []
    assert toxicity.predict_toxicity(
        create_corpus(spark, ["zorkface"]), model
    ).first() == (0, pytest.approx(share), [])
