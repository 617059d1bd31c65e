"""Tests for text statistics, robust covariance estimation and outlier detection."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyloom.llm import covariance, outliers, queries
from tallyloom.llm.tables import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    run_reference_sql,
    read_column_by_key,
)
from tests.support import to_multiset, collect_by_key


def test_text_statistics_match_manual_counts(spark):
    text = "a b c a b c a\n \n#é😀|\n \n#é😀|\nÉ x"
    (counts,) = outliers.text_statistics(create_corpus(spark, [text])).collect()
    assert counts.asDict() == {
        "n_words": 10,
        "word_chars": 18,
        "n_symbols": 4,
        "n_capitals": 1,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 7,
    }


def test_sample_corpus_matches_reference_sql_and_quality_labels(spark, supplied):
    result_df = queries.quality_outliers(spark, supplied)
    columns, expected = run_reference_sql(supplied, "text_statistics")
    assert to_multiset(result_df.select(*columns)) == to_multiset(expected)
    keep_flags = collect_by_key(result_df.where("NOT base_failed"), "doc_id", "kept")
    quality_labels = read_column_by_key(supplied, "labels", "quality")
    assert (
        np.mean(
            [
                keep_flags[doc_id]
                for doc_id in keep_flags
                if quality_labels.get(doc_id) == 1
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                keep_flags[doc_id]
                for doc_id in keep_flags
                if quality_labels.get(doc_id) == 0
            ]
        )
        < 0.05
    )


def test_covariance_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    true_cov = np.array([[1, 0.9], [0.9, 1]])
    clusters = [
        rng.multivariate_normal([0, 5], true_cov, 4000),
        rng.normal([3, 2], 0.3, (1000, 2)),
    ]
    points_pdf = pd.DataFrame(np.concatenate(clusters), columns=["x0", "x1"]).assign(
        stratum=1
    )
    constant_pdf = pd.DataFrame({"x0": 7.0, "x1": 7.0, "stratum": [2] * 30})
    points_df = store(
        spark.createDataFrame(pd.concat([points_pdf, constant_pdf])), "points"
    )
    fit, constant_fit = (
        covariance.fit_robust_covariance(points_df, [0.01, 0.01])
        .sort("stratum")
        .collect()
    )

    precision_matrix = [[fit.p0_0, fit.p0_1], [fit.p0_1, fit.p1_1]]
    assert (fit.m0, fit.m1) == pytest.approx((0, 5), abs=0.08)
    assert np.linalg.inv(precision_matrix) == pytest.approx(true_cov, abs=0.15)
    assert fit.log_det == pytest.approx(-np.log(np.linalg.det(precision_matrix)))
    assert (constant_fit.support, constant_fit.m0, constant_fit.p0_0) == pytest.approx(
        (30, 7, 10_000)
    )


def test_chi_square_quantiles_match_reference_values():
    assert covariance.chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert covariance.chi_square_quantile(0.9999, 5) == pytest.approx(25.745, abs=1e-3)


def test_flags_outliers_per_source_and_handles_edge_case_rows(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "|| ")

    rows = [(n, generate_text(n), "en", "web") for n in range(70)]
    rows += [(n, generate_tabular_text(n), "en", "tables") for n in range(100, 160)]
    rows += [
        (200, generate_tabular_text(200), "en", "web"),
        (201, generate_text(201), "en", "tables"),
    ]
    rows += [(n, generate_text(n), "de", f"tiny {n}") for n in range(300, 460)]
    rows += [(500, generate_text(500).upper(), "de", "tiny")]
    results = outliers.flag_outliers(
        create_corpus(spark, rows + EDGE_CASE_ROWS)
    ).collect()

    assert len(results) == len(rows + EDGE_CASE_ROWS) and all(
        row.kept is not None for row in results
    )
    assert {(row.doc_id, row.base_failed) for row in results if not row.kept} == {
        *((doc_id, False) for doc_id in (200, 201, 500)),
        *((doc_id, True) for doc_id in (901, 902, 903, None)),
    }


def test_empty_corpus_returns_no_rows(spark):
    assert outliers.flag_outliers(create_corpus(spark, [])).collect() == []
