"""Fraud case prioritization using a model trained on the fraud team's verdicts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyloom import model
from tallyloom.functions.calendar import utc_hour
from tallyloom.learning.anomalies import score_anomalies
from tallyloom.learning.logistic import fit_probability_column
from tallyloom.operators.relational import derive, prepare_lookup_table
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.sources.deliveries import SourceLayout
from tallyloom.sources.scratch import materialize

# Debits investigated by the fraud team. The standard transaction rules apply to them.
CASES = replace(
    TRANSACTIONS,
    layout=SourceLayout(
        {"verdict": "string", **model.TRANSACTION_FIELDS}, is_csv=False
    ),
    silver=model.Table(
        "cases", {**model.SILVER_TRANSACTIONS.columns, "verdict": "string"}
    ),
)

_SURPRISAL_COLUMNS = (
    "amount_surprise",
    "hour_surprise",
    "channel_surprise",
    "place_surprise",
)
_NOVELTY_FEATURES = {"new_province": "province", "new_city": "city"}

# Customer-independent fraud features: amount, channel and three-hour time bucket.
_CONTEXT_FEATURES = {
    "log_amount": "nvl(log1p(abs(amount)), 0)",
    **{f"by_{channel}": f"int(channel <=> '{channel}')" for channel in model.CHANNELS},
    **{
        f"from_hour_{3 * bucket}": f"int(hour DIV 3 <=> {bucket})"
        for bucket in range(8)
    },
}


def triage_cases(
    cases: DataFrame, history: DataFrame, holdout_start: date
) -> DataFrame:
    """Compute a ``fraud_score`` for each materialized case against its customer's ``history``.

    ``is_fraud`` is the fraud team's label, null if the case is open or the verdict is unrecognized.
    Only labelled debits dated before ``holdout_start`` are used for training.
    """
    case_attributes = cases.select(
        "transaction_id",
        "channel",
        utc_hour("transaction_timestamp").alias("hour"),
        *_NOVELTY_FEATURES.values(),
        expr("decode(upper(verdict), 'FRAUD', true, 'GENUINE', false) AS is_fraud"),
        (col("transaction_date") >= lit(holdout_start)).alias("held_out"),
    )
    features_df = score_anomalies(cases, history).join(
        case_attributes, "transaction_id"
    )
    for feature, column in _NOVELTY_FEATURES.items():
        seen_values = history.select(
            "customer_id", column, lit(True).alias("used")
        ).distinct()
        features_df = (
            features_df.join(
                prepare_lookup_table(seen_values, column),
                ["customer_id", column],
                "left",
            )
            .withColumn(feature, expr(f"int({column} IS NOT NULL AND used IS NULL)"))
            .drop("used")
        )
    features_df = materialize(derive(features_df, _CONTEXT_FEATURES), "cases")

    train_df = features_df.filter("is_fraud IS NOT NULL AND NOT held_out")
    feature_cols = [*_SURPRISAL_COLUMNS, *_NOVELTY_FEATURES, *_CONTEXT_FEATURES]
    score = fit_probability_column(train_df, feature_cols, "is_fraud").alias(
        "fraud_score"
    )
    transaction_cols = (
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "amount",
    )
    return features_df.select(
        *transaction_cols, "is_fraud", "held_out", "anomaly_score", "main_reason", score
    )
