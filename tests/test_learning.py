"""Tests for model quality on holdout data and for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, isnull, lit, when

from tallyloom import model
from tallyloom.learning import anomalies, categories, inactivity, segments
from tallyloom.operators.relational import create_literal_df
from tallyloom.queries.archive import Archive
from tallyloom.queries.models import (
    HOLDOUT_START_DATE,
    TRAINING_CUTOFF,
    predict_account_inactivity,
    predict_merchant_category,
    triage_fraud_cases,
)
from tests.support import account, collect_by_key, customer, transaction, write_archive


@pytest.fixture(scope="module")
def transactions(spark, supplied):
    return Archive(spark, supplied).store_transactions()


def test_category_model_is_accurate_without_label_leakage(transactions):
    predictions_df = categories.predict_categories(transactions, HOLDOUT_START_DATE)
    rows = predictions_df.collect()
    is_holdout = col("transaction_date") >= lit(HOLDOUT_START_DATE)
    assert (
        len(rows)
        == transactions.filter(is_holdout | isnull("merchant_category")).count()
    )
    assert all(row.predicted_category and 0 <= row.confidence <= 1 for row in rows)
    correct = [
        row.predicted_category == row.known_category
        for row in rows
        if row.known_category
    ]
    assert np.mean(correct) >= 0.75

    relabelled_df = transactions.withColumns(
        {
            "merchant_category": when(is_holdout, "OTHER").otherwise(
                col("merchant_category")
            ),
            "merchant_subcategory": lit("Other"),
        }
    )
    columns = ("transaction_id", "predicted_category", "confidence")
    rerun_df = categories.predict_categories(
        relabelled_df.repartition(3), HOLDOUT_START_DATE
    )
    assert collect_by_key(rerun_df, *columns) == collect_by_key(
        predictions_df, *columns
    )


def test_category_model_predicts_only_training_labels_for_edge_cases(spark, tmp_path):
    features_by_label = {
        "RENT": {"amount": "5000", "channel": "EFT"},
        "FUEL": {"amount": "-0.01", "transaction_time": "23:59:59"},
        "É, 😀": {"amount": "0", "transaction_type": "FEE"},
    }
    holdout = {"transaction_date": "2025-07-01"}
    records = [transaction("unseen", amount="9e15", channel="ATM", **holdout)]
    for label, features in features_by_label.items():
        records += [
            transaction(f"{label}{n}", merchant_category=label, **features)
            for n in range(5)
        ]
        records.append(transaction(f"{label} blank", merchant_category=" ", **features))
        records.append(
            transaction(
                f"{label} later", merchant_category="NEW", **features, **holdout
            )
        )
    folder = write_archive(
        tmp_path,
        raw_customers=[customer()],
        raw_accounts=[account()],
        raw_transactions=records,
    )
    predictions_df = predict_merchant_category(spark, folder)
    actual = collect_by_key(
        predictions_df, "transaction_id", "known_category", "predicted_category"
    )
    assert actual.pop("unseen")[1] in features_by_label
    assert actual == {
        f"{label} {case}": (known_category, label)
        for label in features_by_label
        for case, known_category in (("blank", None), ("later", "NEW"))
    }


@pytest.mark.parametrize("label", [None, "FUEL"])
def test_category_model_handles_unlabelled_or_single_class_data(transactions, label):
    constant_df = transactions.withColumns(
        {"merchant_category": lit(label).cast("string"), "amount": lit(1)}
    )
    predictions_df = categories.predict_categories(constant_df, HOLDOUT_START_DATE)
    assert predictions_df.select(
        "predicted_category", "confidence"
    ).distinct().collect() == [(label, 1.0 if label else None)]


def test_inactivity_model_meets_auc_threshold_without_leakage(
    spark, supplied, transactions
):
    accounts_df = Archive(spark, supplied).store_accounts()

    def predict(transactions_df):
        return inactivity.predict_inactivity(
            accounts_df, transactions_df, TRAINING_CUTOFF, HOLDOUT_START_DATE
        )

    account_dates = transactions.select("account_id", "transaction_date").collect()
    prior_counts = Counter(
        account_id for account_id, day in account_dates if day < HOLDOUT_START_DATE
    )
    window_end = HOLDOUT_START_DATE + timedelta(days=180)
    active_ids = {
        account_id
        for account_id, day in account_dates
        if HOLDOUT_START_DATE <= day < window_end
    }
    predictions_df = predict(transactions)
    assert collect_by_key(
        predictions_df, "account_id", "prior_transactions", "went_inactive"
    ) == {
        account_id: (count, account_id not in active_ids)
        for account_id, count in prior_counts.items()
    }

    scores = collect_by_key(predictions_df, "account_id", "inactivity_score")
    inactive_scores = np.array(
        [score for account_id, score in scores.items() if account_id not in active_ids]
    )
    active_scores = np.array(
        [score for account_id, score in scores.items() if account_id in active_ids]
    )
    assert (np.sign(inactive_scores[:, None] - active_scores).mean() + 1) / 2 >= 0.75
    assert all(0 <= score <= 1 for score in scores.values())
    history_df = transactions.filter(col("transaction_date") < lit(HOLDOUT_START_DATE))
    assert (
        collect_by_key(predict(history_df), "account_id", "inactivity_score") == scores
    )


def test_inactivity_window_boundaries(spark, tmp_path):
    dates_by_account = {
        "only before": ["2024-12-31", "2025-06-30"],
        "first day": ["2024-01-01", "2025-07-01"],
        "last day": ["2025-01-01", "2025-12-27"],
        "too late": ["2025-06-30", "2025-06-30", "2025-12-28"],
        "too new": ["2025-07-01"],
    }
    folder = write_archive(
        tmp_path,
        raw_customers=[customer()],
        raw_accounts=[
            account(account_id, open_date=None, account_type=None)
            for account_id in dates_by_account
        ],
        raw_transactions=[
            transaction(f"{account_id}{i}", account_id, transaction_date=day)
            for account_id in dates_by_account
            for i, day in enumerate(dates_by_account[account_id])
        ],
    )
    predictions_df = predict_account_inactivity(spark, folder).filter(
        "inactivity_score BETWEEN 0 AND 1"
    )
    assert collect_by_key(
        predictions_df, "account_id", "prior_transactions", "went_inactive"
    ) == {
        "only before": (2, True),
        "first day": (1, False),
        "last day": (1, False),
        "too late": (2, True),
    }


def test_rejects_training_label_window_past_scoring_cutoff(transactions):
    with pytest.raises(ValueError):
        inactivity.predict_inactivity(
            transactions, transactions, date(2025, 3, 1), HOLDOUT_START_DATE
        )


def test_clusters_are_compact_and_match_nearest_centroid(transactions):
    rows = segments.cluster_by_channel(transactions).collect()
    assert len(rows) == transactions.select("customer_id").distinct().count()
    shares = np.array([row[1:7] for row in rows])
    labels = np.array([row[7] for row in rows])
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(labels) == set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:7] for row in rows})

    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.55 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    channel_usage = [
        ("a", "POS"),
        ("b", "POS"),
        ("b", "POS"),
        ("c", "ATM"),
        ("c", "INTERNAL"),
    ]
    df = create_literal_df(
        spark, channel_usage, {"customer_id": "string", "channel": "string"}
    )
    actual = collect_by_key(
        segments.cluster_by_channel(df),
        "customer_id",
        "cluster_no",
        *segments.CHANNEL_SHARE_COLUMNS,
    )
    assert actual["a"] == actual["b"] and actual["a"][0] != actual["c"][0]
    assert (actual["a"][1:], actual["c"][1:]) == (
        (1, 0, 0, 0, 0, 0),
        (0, 0, 0.5, 0, 0, 0.5),
    )


def test_anomaly_scores_use_per_customer_baselines(spark, tmp_path):
    overrides_by_reason = {
        "amount": {"amount": "9000"},
        "hour": {"transaction_time": "02:00:00"},
        "channel": {"channel": "USSD"},
        "place": {"location": {"province": "Limpopo"}},
    }
    all_overrides = {
        name: value
        for fields in overrides_by_reason.values()
        for name, value in fields.items()
    }
    folder = write_archive(
        tmp_path,
        raw_customers=[customer(), customer("C2")],
        raw_accounts=[account(), account("A2", "C2")],
        raw_transactions=[
            *(transaction(f"day {n}", amount=str(10 + n % 5)) for n in range(40)),
            *(transaction(f"night {n}", "A2", **all_overrides) for n in range(40)),
            *(
                transaction(reason, **fields)
                for reason, fields in overrides_by_reason.items()
            ),
            transaction("nowhere", location=None),
        ],
    )
    scored_df = anomalies.score_anomalies(Archive(spark, folder).store_transactions())
    rows = scored_df.sort(desc("anomaly_score")).collect()
    assert len(rows) == 85 and rows[-1].anomaly_score >= 0
    assert {row.transaction_id: row.main_reason for row in rows[:4]} == {
        r: r for r in overrides_by_reason
    }


def test_injected_account_takeovers_get_high_anomaly_scores(transactions):
    is_injected = col("transaction_id").startswith("00")
    takeover_columns = {
        "amount": (col("amount") * 30).cast(model.MONEY),
        "province": lit("Northern Cape"),
    }
    overrides = {
        name: when(is_injected, value).otherwise(col(name))
        for name, value in takeover_columns.items()
    }
    scored_df = anomalies.score_anomalies(transactions.withColumns(overrides))
    takeover_scores = np.array(
        scored_df.filter(is_injected).select("anomaly_score").collect()
    )
    normal_scores = np.array(
        scored_df.filter(~is_injected).select("anomaly_score").collect()
    )
    assert (
        len(takeover_scores) > 20 and (takeover_scores > normal_scores.T).mean() >= 0.95
    )


def test_holdout_fraud_ranks_above_legitimate_debits(spark, supplied):
    cases = triage_fraud_cases(spark, supplied).filter("held_out").collect()

    def compute_auc(score_column: str) -> float:
        fraud_scores, legitimate_scores = (
            [c[score_column] for c in cases if c.is_fraud is label]
            for label in (True, False)
        )
        return np.greater.outer(fraud_scores, legitimate_scores).mean()

    assert any(case.is_fraud is None and 0 < case.fraud_score < 1 for case in cases)
    assert compute_auc("fraud_score") > compute_auc("anomaly_score") > 0.7
