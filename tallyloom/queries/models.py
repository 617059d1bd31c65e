"""Model training and prediction on the cleaned extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.learning import anomalies, categories, inactivity, segments, triage
from tallyloom.plans.bronze import add_ingestion_timestamp
from tallyloom.queries.archive import EXTRACT_TIME, Archive
from tallyloom.sources.deliveries import SourceExtract, SourceFormat
from tallyloom.sources.scratch import materialize

# Hold out the archive's last six months to evaluate predictions against actual outcomes.
HOLDOUT_START_DATE = date(2025, 7, 1)
TRAINING_CUTOFF = date(2025, 1, 1)

# Likewise, hold out the last third of the month reviewed by the fraud team.
CASE_HOLDOUT_START_DATE = date(2026, 1, 22)

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "transaction_type",
    "channel",
    "amount",
)


def predict_merchant_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the merchant category of each unlabelled or holdout transaction."""
    columns = (*_TRANSACTION_COLUMNS, "transaction_date", "merchant_category")
    df = Archive(spark, folder).store_columns(*columns)
    return categories.predict_categories(df, HOLDOUT_START_DATE)


def predict_account_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's probability of no transactions for 180 days, and the actual outcome."""
    archive = Archive(spark, folder)
    return inactivity.predict_inactivity(
        archive.accounts, archive.transactions, TRAINING_CUTOFF, HOLDOUT_START_DATE
    )


def cluster_customers_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by channel usage."""
    return segments.cluster_by_channel(Archive(spark, folder).transactions)


def score_transaction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each transaction is for its customer and report the reason."""
    df = Archive(spark, folder).store_columns(
        *_TRANSACTION_COLUMNS, "customer_id", "province"
    )
    return anomalies.score_anomalies(df)


def triage_fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reviewed debit's fraud probability, and the review outcome if available."""
    archive = Archive(spark, folder)
    reviewed = SourceExtract(archive.path("reviewed_transactions"), SourceFormat.FIELDS)
    records = add_ingestion_timestamp(
        reviewed.records(spark, triage.CASES.layout), EXTRACT_TIME
    )
    evaluator = archive.warehouse.assessor(triage.CASES)
    cases = materialize(
        evaluator.loaded(evaluator.assess_winners(records, archive.owners)), "cases"
    )
    history = archive.store_columns(
        *_TRANSACTION_COLUMNS, "customer_id", "province", "city"
    )
    return triage.triage_cases(cases, history, CASE_HOLDOUT_START_DATE)
