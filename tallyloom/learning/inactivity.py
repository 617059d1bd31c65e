"""Account inactivity prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit

from tallyloom.learning.logistic import fit_probability_column
from tallyloom.operators.relational import derive
from tallyloom.sources.scratch import materialize

# Account features, computed only from data before the cutoff.
_FEATURES = {
    "idleness": "ln(days_since_last)",
    "history": "ln(days_since_first)",
    "volume": "ln(prior_transactions)",
    "last_quarter": "ln(1 + in_90_days)",
    "last_half_year": "ln(1 + in_180_days)",
    "tenure": "ln(greatest(datediff(cutoff, open_date), days_since_first))",
    "is_savings": "double(account_type <=> 'SAVINGS')",
    "is_credit": "double(account_type <=> 'CREDIT')",
}


def snapshots(
    accounts: DataFrame, transactions: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute each account's features and ``went_inactive`` label at each ``cutoff``."""
    activity = (
        transactions.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("ago", datediff("cutoff", "transaction_date"))
        .groupBy("account_id", "cutoff")
        .agg(
            expr("count_if(ago > 0) AS prior_transactions"),
            expr("count_if(ago > 0 AND ago <= 90) AS in_90_days"),
            expr("count_if(ago > 0 AND ago <= 180) AS in_180_days"),
            expr("min(IF(ago > 0, ago, NULL)) AS days_since_last"),
            expr("max(ago) AS days_since_first"),
            expr(f"count_if(ago <= 0 AND ago > -{horizon_days}) = 0 AS went_inactive"),
        )
        .filter("prior_transactions > 0")
    )
    account_attributes = accounts.select("account_id", "account_type", "open_date")
    return derive(activity.join(account_attributes, "account_id", "left"), _FEATURES)


def predict_inactivity(
    accounts: DataFrame,
    transactions: DataFrame,
    train_cutoff: date,
    score_cutoff: date,
    horizon_days: int = 180,
) -> DataFrame:
    """Train an inactivity model at ``train_cutoff`` and score accounts at ``score_cutoff``."""
    if (score_cutoff - train_cutoff).days < horizon_days:
        raise ValueError(
            "The training outcomes must all be known by the cut-off that is scored"
        )
    snapshots_df = snapshots(
        accounts, transactions, [train_cutoff, score_cutoff], horizon_days
    )
    snapshots_df = materialize(snapshots_df, "snapshots")
    train_df = snapshots_df.filter(col("cutoff") == lit(train_cutoff))
    score = fit_probability_column(train_df, _FEATURES, "went_inactive")
    return snapshots_df.filter(col("cutoff") == lit(score_cutoff)).select(
        "account_id",
        "prior_transactions",
        "went_inactive",
        score.alias("inactivity_score"),
    )
