"""Tests for water-filling source targets and the document repeat counts that satisfy them."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyloom.llm import mixing, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    run_reference_sql,
    read_column_by_key,
)
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    collect_by_key,
    get_query_plan,
    session_conf,
)


def test_production_mix_matches_reference_targets_within_tolerance(spark, supplied):
    mixed_df = queries.source_mix(spark, supplied)
    columns, expected = run_reference_sql(supplied, "source_targets")
    rows = mixed_df.collect()
    assert to_multiset(row[: len(columns)] for row in rows) == to_multiset(expected)
    assert "Python" not in get_query_plan(mixed_df)

    source_by_doc = read_column_by_key(supplied, "documents", "source")
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[source_by_doc[row.doc_id]] += row.taken
    for row in rows:
        assert row.taken <= 2 * row.size
        assert sampled_sizes[source_by_doc[row.doc_id]] == pytest.approx(
            row.target, rel=0.01
        )


@pytest.mark.parametrize(
    "volume, targets",
    [(0.05, [12.5, 7.5, 5, 0]), (0.5, [20, 120, 110, 0]), (3, [20, 120, 800, 0])],
    ids=["none full", "one after another", "all full"],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, volume, targets):
    sources_df = spark.sql(
        "VALUES (10, 5D), (60, 3D), (400, 2D), (30, 0D) AS (source_size, weight)"
    )
    allocations = mixing.water_fill(sources_df, volume, max_epochs=2).collect()
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = create_corpus(
        spark, [generate_text(n, 5 + n % 40) for n in range(900)]
    )

    def collect_repeat_counts(df, seed):
        counts_df = mixing.compute_repeat_counts(df, [1], volume=1.25, seed=seed)
        return collect_by_key(counts_df, "document.doc_id", "copies")

    baseline_counts = collect_repeat_counts(documents_df, seed=1)
    with session_conf(spark, NO_BROADCAST_CONF):
        assert (
            collect_repeat_counts(documents_df.repartition(7), seed=1)
            == baseline_counts
        )
    assert collect_repeat_counts(documents_df, seed=2) != baseline_counts
    sizes = {n: 5 + n % 40 for n in baseline_counts}
    sampled_size = sum(baseline_counts[n] * sizes[n] for n in baseline_counts)
    assert sampled_size == pytest.approx(1.25 * sum(sizes.values()), rel=1e-3)


def test_mix_preserves_edge_case_rows_and_extra_columns(spark):
    documents_df = create_corpus(
        spark, [*EDGE_CASE_ROWS, (1, generate_text(1), "en", "unwanted")]
    )
    mixed_df = mixing.mix(documents_df, {"web": 1, None: 1}, volume=5)
    assert mixed_df.columns == [*documents_df.columns, "epoch"]
    assert to_multiset(mixed_df.drop("n_chars")) == to_multiset(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS), epoch)
        for row in EDGE_CASE_ROWS
        for epoch in (0, 1)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    assert mixing.mix(create_corpus(spark, texts), [5, 2, 1]).collect() == []
