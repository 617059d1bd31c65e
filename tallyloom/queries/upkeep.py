"""Incremental table maintenance between full rebuilds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom import model
from tallyloom.functions.calendar import month_start
from tallyloom.operators.keys import add_sequence_key
from tallyloom.operators.packed import join_wide_lookup
from tallyloom.plans import account_updates, gold, history, monthly_fact
from tallyloom.plans.bronze import delivered
from tallyloom.plans.entities import ACCOUNTS
from tallyloom.plans.incremental import load_new_files
from tallyloom.plans.quarantine import release_orphans
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.queries.archive import Archive, load_rules_with_orphans_flagged
from tallyloom.queries.streams import replay_into
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import SourceFormat
from tallyloom.streaming import serving

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_timestamp",
    "transaction_type",
    "amount",
)


def merge_account_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily extracts into the accounts table and classify each account's change."""
    archive = Archive(spark, folder)
    run_concurrently(spark, archive.store_customers, archive.store_accounts)
    merged = account_updates.merge_account_updates(
        archive.warehouse, archive.update_records
    )
    return account_updates.classify_changes(archive.accounts, merged)


def extend_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to new accounts in the daily extracts, preserving existing keys."""
    archive = Archive(spark, folder)
    gold.publish_dim_accounts(archive.warehouse, archive.accounts)
    return account_updates.extend_account_keys(archive.warehouse, archive.updates)


def account_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's status and tier."""
    archive = Archive(spark, folder)
    extract_date = archive.settings.run_date
    return account_updates.build_status_history(
        archive.accounts, archive.updates, extract_date
    )


def incremental_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first half of the files, rerun with all files, and return silver transactions."""
    warehouse = Archive(spark, folder, SourceFormat.LINES).warehouse
    build_silver(warehouse, read=delivered, through=ACCOUNTS)
    source_files = warehouse.settings.deliveries["transactions"].files(spark)
    ranked_files = add_sequence_key(source_files, "rank", ["file_name"])
    for input_files in (
        ranked_files.filter(col("rank") <= ranked_files.count() // 2),
        ranked_files,
    ):
        load_new_files(warehouse, input_files)
    transactions = warehouse.silver.read(model.SILVER_TRANSACTIONS)
    return transactions.select(*_TRANSACTION_COLUMNS, "dq_flag", "file_name")


def merge_stream_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accepted stream events into the stored transactions, deduplicating by ID."""
    archive = Archive(spark, folder)
    _, job = run_concurrently(
        spark, archive.store_transactions, lambda: replay_into(archive)
    )
    events = job.accepted.read()
    merged = history.merge_events(archive.warehouse, events)
    return history.compare_with_feed(
        merged.select(*_TRANSACTION_COLUMNS, "channel", "origin"), events
    )


def replay_quarantined_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the daily extracts, then release quarantined transactions whose account now exists."""
    archive = Archive(spark, folder)
    build_silver(archive.warehouse, read=delivered)
    account_updates.merge_account_updates(archive.warehouse, archive.update_records)
    released = release_orphans(archive.warehouse)
    return released.select(
        "transaction_id", "line_no", *_TRANSACTION_COLUMNS[1:], "dq_flag"
    )


def daily_updates_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, apply the daily extracts, and join the fact table to accounts."""
    archive = Archive(spark, folder)
    warehouse = archive.warehouse
    build_silver(warehouse, read=delivered)
    gold.build_gold(warehouse)
    released = account_updates.apply_daily_extracts(warehouse, archive.update_records)
    key_columns = ("transaction_sk", "transaction_id", "account_sk", "customer_sk")
    account_columns = ("account_id", "account_status", "current_balance")
    fact_columns = ("transaction_timestamp", "amount", "dq_flag")
    fact = warehouse.gold.read(model.FACT_TRANSACTIONS).select(
        *key_columns, *fact_columns
    )
    accounts = warehouse.gold.read(model.DIM_ACCOUNTS).select(
        "account_sk", *account_columns
    )
    release_flags = released.selectExpr("transaction_id", "true AS released")
    return (
        join_wide_lookup(
            join_wide_lookup(fact, release_flags, "transaction_id"),
            accounts,
            "account_sk",
            skewed=True,
        )
        .filter("account_id IS NOT NULL")
        .selectExpr(
            *key_columns,
            *account_columns,
            *fact_columns,
            "released IS TRUE AS released",
        )
    )


def refresh_fact_month(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the fact table by month, then rebuild only the latest month, retaining orphans."""
    archive = Archive(spark, folder)
    lenient_archive = Archive(spark, folder, rules=load_rules_with_orphans_flagged())
    warehouse = archive.warehouse
    transactions, *_ = run_concurrently(
        spark,
        archive.store_transactions,
        lambda: gold.publish_dim_customers(warehouse, archive.customers),
        lambda: gold.publish_dim_accounts(warehouse, archive.accounts),
    )
    fact = monthly_fact.publish_monthly_fact(warehouse, transactions)
    latest_month = fact.agg(F.max("month_start")).first()[0]
    if latest_month is not None:
        lenient_warehouse = Warehouse(
            spark, replace(warehouse.settings, rules=lenient_archive.settings.rules)
        )
        revalidated = lenient_archive.whole_transactions().filter(
            month_start() == lit(latest_month)
        )
        lenient_warehouse.silver.replace_partitions(
            model.SILVER_TRANSACTIONS, [latest_month], revalidated
        )
        fact = monthly_fact.refresh_month(lenient_warehouse, latest_month)
    totals = monthly_fact.compute_monthly_totals(fact)
    return totals.withColumn("refreshed", col("month_start") == lit(latest_month))


def backfill_recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the recent transactions table with each account's latest 50 batch transactions."""
    archive = Archive(spark, folder)
    backfilled = serving.backfill_recent_transactions(
        archive.warehouse.gold, archive.transactions
    )
    return backfilled.select(
        "account_id",
        "transaction_id",
        "recency_rank",
        "transaction_timestamp",
        "amount",
        "transaction_type",
        "channel",
    )
