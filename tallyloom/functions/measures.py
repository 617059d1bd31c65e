"""Transaction inflow and outflow expressions, and exact decimal arithmetic for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from tallyloom.model import BALANCE_SIGNS, MONEY, MONEY_TOTAL


def amount_for_types(*transaction_types: str) -> Column:
    """Return ``amount`` for the given transaction types, otherwise null."""
    return when(col("transaction_type").isin(list(transaction_types)), col("amount"))


def money_in(signs: Mapping[str, int] = BALANCE_SIGNS) -> Column:
    """Return ``amount`` if the transaction increases the balance, otherwise null."""
    return amount_for_types(*(txn_type for txn_type, sign in signs.items() if sign > 0))


def money_out(signs: Mapping[str, int] = BALANCE_SIGNS) -> Column:
    """Return ``amount`` if the transaction decreases the balance, otherwise null."""
    return amount_for_types(*(txn_type for txn_type, sign in signs.items() if sign < 0))


def coalesce_amount(amount: Column | str) -> Column:
    """Replace a null monetary amount with 0."""
    return coalesce(amount, expr(f"CAST(0 AS {MONEY})"))


def signed_amount(signs: Mapping[str, int] = BALANCE_SIGNS) -> Column:
    """Return the transaction's signed balance change, or 0 if its type has no sign."""
    return coalesce_amount(coalesce(money_in(signs), -money_out(signs)))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 for empty or all-null input."""
    return coalesce_amount(F.sum(amount)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    return try_divide((count * 100).cast("decimal(20,0)"), total).cast("decimal(5,2)")
