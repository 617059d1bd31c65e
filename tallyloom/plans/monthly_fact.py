"""Transaction fact table partitioned by month, so each month can be rebuilt independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyloom import model
from tallyloom.functions.calendar import month_start
from tallyloom.functions.measures import sum_money
from tallyloom.plans import gold
from tallyloom.plans.warehouse import Warehouse


def publish_monthly_fact(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Rebuild the monthly fact table from stored silver transactions and the stored dimensions.

    Rebalancing writes a small month as one file and splits a large month across many tasks.
    """
    fact = _build_fact(warehouse, gold.add_transaction_keys(transactions))
    return warehouse.gold.write(
        model.MONTHLY_FACT, fact.hint("rebalance", "month_start")
    )


def refresh_month(warehouse: Warehouse, month: date) -> DataFrame:
    """Overwrite one month's fact partition from silver and return the full table."""
    gold_layer = warehouse.gold
    first_day = month.replace(day=1)
    gold_layer.swap.finish()
    if gold.allows_orphans(warehouse.settings.rules):
        for table in (model.DIM_CUSTOMERS, model.DIM_ACCOUNTS):
            unknown_member = gold.build_unknown_member(warehouse.spark, table)
            gold_layer.append_new(table, unknown_member, unknown_member.columns[0])
    gold_layer.replace_partitions(
        model.MONTHLY_FACT, [first_day], build_fact_for_month(warehouse, first_day)
    )
    return gold_layer.read(model.MONTHLY_FACT)


def build_fact_for_month(warehouse: Warehouse, first_day: date) -> DataFrame:
    """Build one month's fact rows, reading only keys from other months to detect hash collisions."""
    keyed_df = gold.add_stable_transaction_keys(
        warehouse.silver.read(model.SILVER_TRANSACTIONS, [first_day]),
        published=warehouse.gold.read(model.MONTHLY_FACT, [first_day]),
        taken=warehouse.gold.read(model.MONTHLY_FACT),
    )
    return _build_fact(warehouse, keyed_df)


def _build_fact(warehouse: Warehouse, keyed_df: DataFrame) -> DataFrame:
    dimensions = map(warehouse.gold.read, (model.DIM_ACCOUNTS, model.DIM_CUSTOMERS))
    return gold.fact_transactions(keyed_df, *dimensions).select("*", month_start())


def compute_monthly_totals(monthly_fact: DataFrame) -> DataFrame:
    """Return the record count, total amount and orphan count for each month."""
    return monthly_fact.groupBy("month_start").agg(
        count("*").alias("record_count"),
        sum_money("amount").alias("total_amount"),
        count_if(col("account_sk") == model.UNKNOWN_MEMBER_KEY).alias("orphan_count"),
    )
