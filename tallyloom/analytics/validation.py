"""The four acceptance queries used to validate a published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, count_distinct

from tallyloom.functions.measures import sum_money
from tallyloom.operators.relational import share_of_total


def volume_by_type(fact: DataFrame) -> DataFrame:
    """Compute the count, unsigned total amount and percentage of rows by transaction type."""
    return (
        fact.groupBy("transaction_type")
        .agg(
            count("*").alias("record_count"), sum_money("amount").alias("total_amount")
        )
        .withColumn("pct_of_total", share_of_total("record_count"))
        .orderBy("transaction_type")
    )


def unlinked_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count all accounts and the orphans whose ``customer_id`` has no match in ``customers``."""
    customer_keys = customers.selectExpr("customer_id", "true AS known")
    return accounts.join(customer_keys, "customer_id", "left").selectExpr(
        "count(*) AS account_count", "count_if(known IS NULL) AS unlinked_accounts"
    )


def accounts_by_province(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct accounts by customer province."""
    return (
        accounts.join(customers, "customer_id")
        .groupBy("province")
        .agg(count_distinct("account_id").alias("account_count"))
        .orderBy(asc_nulls_last("province"))
    )


def flagged_vs_clean(fact: DataFrame) -> DataFrame:
    """Count clean and flagged fact rows. Always returns two rows, even when a count is zero."""
    counts = fact.selectExpr(
        "count_if(dq_flag IS NULL) AS clean_records",
        "count(dq_flag) AS fact_transactions",
    )
    return counts.unpivot([], None, "source", "flagged_count").orderBy("source")
