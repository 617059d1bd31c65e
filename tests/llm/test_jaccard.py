"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tallyloom.llm import jaccard, queries
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    run_reference_sql,
)
from tests.support import NO_BROADCAST_CONF, to_multiset, collect_by_key, session_conf


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: str
) -> dict[int, tuple]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    min_similarity = Fraction(threshold)
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(texts)))
    for _ in texts:
        component_ids = [
            min(component_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return {
        i: (len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(texts))
    }


@pytest.mark.parametrize(
    "width, threshold, counted",
    [(3, "0.9", True), (5, "0.8", True), (1, "0.5", True), (5, "0.8", False)],
)
def test_near_duplicate_clusters_match_brute_force(spark, width, threshold, counted):
    rng = random.Random(width)
    texts = [
        generate_text(n, rng.choice([8, 40, 150]))
        + " "
        + generate_text(99, 30) * (n % 2)
        for n in range(14)
    ]
    for _ in range(170):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.randrange(9999), rng.randrange(2)
        ).split()
        texts.append(" ".join(words))
    texts += [
        None,
        None,
        "",
        " ",
        "one",
        "ONE\t",
        "one two",
        "Éa",
        "éa",
        "one one one one one one",
    ]
    rng.shuffle(texts)
    with session_conf(spark, NO_BROADCAST_CONF):
        options = {"group_size": 4, "shard_bytes": 20_000, "count_links": counted}
        clusters_df = jaccard.cluster_near_duplicates(
            create_corpus(spark, texts), width, float(threshold), **options
        )
        assert collect_by_key(clusters_df, *clusters_df.columns) == {
            doc_id: row if counted else row[:2]
            for doc_id, row in brute_force_clusters(texts, width, threshold).items()
        }


def test_templated_documents_are_collapsed_before_comparison(spark, monkeypatch):
    texts = [f"{generate_text(1, 19)} ticket{n}" for n in range(3000)]
    texts += [f"{generate_text(2, 5)} ticket{n}" for n in range(3)] + [
        generate_text(2, 5)
    ]
    set_counts = []
    build_matrix = jaccard._token_group_matrix

    def spy_build_matrix(sets_df, *args):
        set_counts.append(sets_df.count())
        return build_matrix(sets_df, *args)

    monkeypatch.setattr(jaccard, "_token_group_matrix", spy_build_matrix)
    clusters_df = jaccard.cluster_near_duplicates(
        create_corpus(spark, texts), width=2, threshold=0.8
    )
    assert to_multiset(clusters_df.select("component_id", "n_links")) == {
        (0, 2999): 3000,
        (3000, 1): 3,
        (3000, 3): 1,
    }
    assert set_counts == [5]


def test_prunes_connected_candidate_pairs_when_links_are_not_counted(
    spark, monkeypatch
):
    rng = random.Random(4)

    def generate_edited_text(n_edits: int) -> str:
        positions = rng.sample(range(0, 120, 4), n_edits)
        return " ".join(
            f"edit{i}" if i in positions else f"word{i}" for i in range(120)
        )

    texts = [generate_edited_text(2) for _ in range(300)] + [
        generate_edited_text(n) for n in range(5, 15)
    ]
    counts, plan_comparisons = {}, jaccard._meetings

    def spy_plan_comparisons(groups_df):
        counts.update(
            groups=groups_df.count(), meetings=plan_comparisons(groups_df).count()
        )
        return plan_comparisons(groups_df)

    monkeypatch.setattr(jaccard, "_meetings", spy_plan_comparisons)
    with session_conf(spark, NO_BROADCAST_CONF):
        clusters_df = jaccard.cluster_near_duplicates(
            create_corpus(spark, texts), 2, 0.8, 4, count_links=False
        )
        expected = {
            doc_id: row[:2]
            for doc_id, row in brute_force_clusters(texts, 2, "0.8").items()
        }
        assert collect_by_key(clusters_df, *clusters_df.columns) == expected
    assert len({component_id for _, component_id in expected.values()}) > 1
    assert counts["groups"] > 40 and counts["meetings"] < 10 * counts["groups"]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        create_corpus(spark, texts), width=1, threshold=0.9
    )
    assert collect_by_key(clusters_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_sample_corpus_clusters_match_reference_sql(spark, supplied):
    clusters_df = queries.near_duplicate_classes(spark, supplied)
    columns, expected = run_reference_sql(supplied, "near_duplicate_classes")
    assert (clusters_df.columns, to_multiset(clusters_df)) == (
        columns,
        to_multiset(expected),
    )


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    near_duplicates = [
        (950, LONG_TEXT[:-3000], "en", "web"),
        (951, generate_text(904).upper(), None, None),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        create_corpus(spark, EDGE_CASE_ROWS + near_duplicates)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        create_corpus(spark, EDGE_CASE_ROWS[:6] + EDGE_CASE_ROWS[8:])
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(create_corpus(spark, [])).collect() == []
