"""Detect patterns in an account's transaction history that indicate errors or fraud.

Windows are split into ranges, so a skewed account is spread across many tasks. Except for
``compute_debit_velocity``, these scan their input several times, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    unix_seconds,
    when,
)

from tallyloom.functions.calendar import seconds_between
from tallyloom.functions.dates import SECONDS_PER_DAY
from tallyloom.functions.geo import great_circle_km
from tallyloom.model import MONEY_TOTAL
from tallyloom.operators.ordered import asof_join, last_before, look_back, sum_before
from tallyloom.operators.relational import lookup
from tallyloom.sources.scratch import materialize

_TIME = "transaction_timestamp"
_ID = "transaction_id"

IN_PERSON_CHANNELS = ("POS", "ATM")


def _asof_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], tolerance_seconds: int
) -> DataFrame:
    """As-of join ``left`` to ``right``. ``match_id`` and ``gap`` are null beyond the tolerance."""
    joined = asof_join(
        left.select(*join_keys, _TIME, _ID), right, join_keys, _TIME, _ID
    )
    gap = seconds_between(f"match.{_TIME}", _TIME)
    return joined.select(
        _ID,
        *join_keys,
        when(gap <= tolerance_seconds, col(f"match.{_ID}")).alias("match_id"),
        when(gap <= tolerance_seconds, gap).alias("gap"),
    )


def match_reversals(
    transactions: DataFrame, tolerance_seconds: int = 30 * SECONDS_PER_DAY
) -> DataFrame:
    """Match each reversal to the latest prior debit with the same account and amount, if any."""
    reversals = transactions.filter("transaction_type = 'REVERSAL'")
    debits = transactions.filter("transaction_type = 'DEBIT'")
    matches = _asof_join(
        reversals, debits, ["account_id", "amount"], tolerance_seconds
    ).toDF("reversal_id", "account_id", "amount", "debit_id", "delay_seconds")
    matches = materialize(matches, "reversals")
    reversal_counts = matches.groupBy("debit_id").agg(
        count("*").alias("reversals_of_debit")
    )
    matches_with_counts = lookup(matches, reversal_counts, "debit_id", "left")
    return matches_with_counts.select(*matches.columns, "reversals_of_debit")


def find_double_charges(
    transactions: DataFrame, tolerance_seconds: int = 300
) -> DataFrame:
    """Find retries that closely follow a transaction with the same account, type and amount."""
    join_keys = ["account_id", "transaction_type", "amount"]
    return (
        _asof_join(
            transactions.filter("retry_flag"),
            transactions,
            join_keys,
            tolerance_seconds,
        )
        .filter("match_id IS NOT NULL")
        .selectExpr(
            f"{_ID} AS retry_id",
            "match_id AS original_id",
            *join_keys,
            "gap AS gap_seconds",
        )
    )


def compute_debit_velocity(
    transactions: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute each account's peak debit count and amount over sliding windows ending on a debit.

    Debits emit a positive delta at their timestamp and a negative one ``window_seconds`` later.
    This turns the sliding window into a running sum whose cost is independent of rows per window.
    """
    debits_per_second = (
        transactions.filter("transaction_type = 'DEBIT'")
        .groupBy("account_id", unix_seconds(_TIME).alias("second"))
        .agg(count("*").alias("debits"), F.sum("amount").alias("amount"))
    )
    deltas = materialize(debits_per_second, "debits").selectExpr(
        "account_id",
        f"""stack(2, second, true, debits, amount, second + {window_seconds}, false, -debits, -amount)
            AS (second, enters, debits, amount)""",
    )
    running_aggs = {
        "held_debits": sum_before(col("debits")),
        "held_amount": sum_before(col("amount")),
    }
    return (
        look_back(deltas, ["account_id"], ["second", "enters"], running_aggs)
        .filter("enters")
        .withColumn("in_window", expr(f"CAST(held_amount + amount AS {MONEY_TOTAL})"))
        .groupBy("account_id")
        .agg(
            F.sum("debits").alias("debit_count"),
            expr("max(held_debits + debits) AS peak_count"),
            F.max("in_window").alias("peak_amount"),
            expr(
                "timestamp_seconds(max_by(second, (in_window, -second))) AS peak_amount_at"
            ),
        )
    )


def detect_impossible_travel(
    transactions: DataFrame, min_km: float = 100.0, max_km_per_hour: float = 900.0
) -> DataFrame:
    """Find in-person transactions too far from the account's previous one for the elapsed time."""
    visit_cols = [_TIME, _ID, "latitude", "longitude"]
    visits = (
        transactions.filter(col("channel").isin(*IN_PERSON_CHANNELS))
        .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .select("account_id", *visit_cols)
    )
    coordinate_cols = (
        "previous.latitude",
        "previous.longitude",
        "latitude",
        "longitude",
    )
    reachable_km = col("gap_seconds") * max_km_per_hour / 3600
    return (
        look_back(
            visits,
            ["account_id"],
            [_TIME, _ID],
            {"previous": last_before(struct(*visit_cols))},
        )
        .select(
            _ID,
            col(f"previous.{_ID}").alias("previous_id"),
            "account_id",
            great_circle_km(*map(col, coordinate_cols)).alias("distance_km"),
            seconds_between(f"previous.{_TIME}", _TIME).alias("gap_seconds"),
        )
        .filter(col("distance_km") > greatest(lit(min_km), reachable_km))
    )
