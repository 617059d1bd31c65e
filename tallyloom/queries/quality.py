"""Data quality reports on source data issues and how the rules handle them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom import model
from tallyloom.operators.relational import union_all
from tallyloom.plans import rule_trials
from tallyloom.plans.bronze import delivered
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from tallyloom.plans.gold import build_gold
from tallyloom.plans.report import read_report_counts, write_report
from tallyloom.plans.silver import build_silver
from tallyloom.quality import profile
from tallyloom.quality.summary import VERDICT_COLUMNS, issue_summary
from tallyloom.queries.archive import Archive


def dq_transaction_issues(spark: SparkSession, folder: str) -> DataFrame:
    """List every raw transaction with all its data quality issues."""
    assessed = Archive(spark, folder).assessed(TRANSACTIONS)
    return assessed.select("line_no", "transaction_id", "issues")


def dq_route_by_rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loaded and excluded transactions for each rule set and compare the results."""
    archive = Archive(spark, folder)
    base_rules = archive.settings.rules.sources[TRANSACTIONS.name]
    rule_sets = rule_trials.build_rule_sets(archive.table("dq_rules"), base_rules)
    routed = rule_trials.route_by_rule_sets(archive.assessed(TRANSACTIONS), rule_sets)
    stored = archive.warehouse.silver.write(rule_trials.ROUTED_TRANSACTIONS, routed)
    return rule_trials.summarise_routing(stored)


def dq_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows excluded from silver and list them with their exclusion reasons."""
    archive = Archive(spark, folder)
    warehouse = archive.warehouse
    excluded = union_all(
        warehouse.assessor(e).quarantined(archive.assessed(e)) for e in ENTITIES
    )
    stored = warehouse.bronze.write(model.QUARANTINE, excluded)
    return stored.select(
        "source_table", "line_no", "record_key", "reasons", "handling_action"
    )


def dq_issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each issue type with its handling action and affected and loaded row counts."""
    archive = Archive(spark, folder)
    rule_results = union_all(
        archive.assessed(e)
        .withColumn("source_table", lit(e.name))
        .select(*VERDICT_COLUMNS)
        for e in ENTITIES
    )
    return issue_summary(rule_results, archive.settings.rules)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, write the data quality report, and return its counts."""
    warehouse = Archive(spark, folder).warehouse
    build_silver(warehouse, read=delivered)
    build_gold(warehouse)
    write_report(warehouse, read=delivered)
    return read_report_counts(spark, warehouse.settings.report_path)


def dq_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the formats found in each source date column."""
    archive = Archive(spark, folder)
    return profile.profile_date_formats(
        {
            "customers": archive.records(CUSTOMERS).select("dob"),
            "accounts": archive.records(ACCOUNTS).select(
                "open_date", "last_activity_date"
            ),
            "transactions": archive.records(TRANSACTIONS).select("transaction_date"),
        }
    )


def dq_currency_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count and total amount for each raw currency value."""
    return profile.profile_currency_variants(
        Archive(spark, folder).conformed(TRANSACTIONS)
    )


def dq_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each duplicated transaction ID, its retained record and how the duplicates differ."""
    transactions = Archive(spark, folder).conformed(TRANSACTIONS)
    return profile.profile_duplicates(transactions, TRANSACTIONS.preference)


def dq_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """List accounts referenced by transactions but not in silver, for the supplier to resend."""
    archive = Archive(spark, folder)
    orphans = archive.assessed(TRANSACTIONS).filter("issue_orphaned_transactions")
    return profile.profile_orphan_accounts(orphans, archive.conformed(ACCOUNTS))


def dq_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, padding, cardinality and length for every source string column."""
    archive = Archive(spark, folder)
    return union_all(
        profile.profile_columns(
            archive.records(entity).select(*entity.layout.fields), entity.name
        )
        for entity in ENTITIES
    )
