"""Merge accepted events from the live feed into the stored transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tallyloom import model
from tallyloom.operators.packed import join_wide_lookup
from tallyloom.plans.warehouse import Warehouse


def merge_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append events with new ids to silver and return the history. Existing rows never change."""
    return warehouse.silver.append_new(
        model.SILVER_TRANSACTIONS, events, "transaction_id"
    )


def compare_with_feed(history: DataFrame, events: DataFrame) -> DataFrame:
    """Set ``origin`` to "both" on batch rows also in the feed; flag mismatches in ``disagrees``."""
    payload = struct(
        "account_id", "transaction_timestamp", "transaction_type", "amount"
    )
    live_payloads = events.select("transaction_id", payload.alias("live"))
    in_both = expr("origin = 'batch' AND live IS NOT NULL")
    reconciliation_columns = {
        "origin": when(in_both, "both").otherwise(col("origin")),
        "disagrees": in_both & (col("live") != payload),
    }
    return (
        join_wide_lookup(history, live_payloads, "transaction_id")
        .withColumns(reconciliation_columns)
        .drop("live")
    )
