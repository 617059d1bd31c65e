"""Validation reports and audits of the source extracts and the star schema.

Gold has the same rows as silver, so reports that need no surrogate keys skip generating them
for the dimensions. Key and schema audits always run against a persisted star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.analytics import validation
from tallyloom.operators.relational import union_all
from tallyloom.plans import reconciliation
from tallyloom.plans.bronze import delivered
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from tallyloom.plans.gold import build_gold
from tallyloom.plans.silver import build_account_owners, build_silver
from tallyloom.quality import audits
from tallyloom.queries.archive import Archive


def volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, amount and share of published transactions by type."""
    return validation.volume_by_type(Archive(spark, folder).transactions)


def unlinked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Report accounts without a known customer in the source and in gold, which must have none."""
    archive = Archive(spark, folder)
    customers = archive.customer_lookup
    stages = {"delivered": archive.delivered_accounts, "gold": archive.accounts}
    return union_all(
        validation.unlinked_accounts(build_account_owners(accounts), customers).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, accounts in stages.items()
    )


def accounts_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Count published accounts by customer province."""
    archive = Archive(spark, folder)
    accounts = build_account_owners(archive.accounts)
    return validation.accounts_by_province(accounts, archive.customer_lookup)


def flagged_vs_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize clean and flagged published transactions to reconcile with the quality report."""
    return validation.flagged_vs_clean(Archive(spark, folder).transactions)


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each key is unique and non-null in the source extracts and in gold."""
    archive = Archive(spark, folder)
    raw_audits = (
        audits.audit_key(archive.conformed(e), f"raw_{e.name}", e.key) for e in ENTITIES
    )
    star_tables = reconciliation.read_star_tables(archive.store_star())
    return union_all([*raw_audits, audits.audit_star_keys(star_tables)])


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity between the source extracts and within the star schema."""
    archive = Archive(spark, folder)
    raw_audits = (
        audits.audit_foreign_key(
            archive.conformed(child),
            f"raw_{child.name}",
            child.parent.column,
            archive.conformed(parent),
            parent.key,
        )
        for child, parent in ((TRANSACTIONS, ACCOUNTS), (ACCOUNTS, CUSTOMERS))
    )
    star_tables = reconciliation.read_star_tables(archive.store_star())
    return union_all([*raw_audits, audits.audit_star_foreign_keys(star_tables)])


def audit_gold_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the persisted gold tables against their schema contract."""
    return reconciliation.audit_gold_schemas(Archive(spark, folder).store_star())


def audit_province_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transactions outside the customer's home province, by province pair."""
    archive = Archive(spark, folder)
    return audits.audit_province(archive.transactions, archive.customers, "customer_id")


def audit_row_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, then reconcile row counts and amounts to detect silent data loss."""
    warehouse = Archive(spark, folder).warehouse
    build_silver(warehouse, read=delivered)
    build_gold(warehouse)
    return reconciliation.row_balance(warehouse, read=delivered)


def audit_count_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Run acceptance checks comparing the validation counts with the configured distributions."""
    archive = Archive(spark, folder)
    return reconciliation.run_acceptance_checks(
        archive.transactions,
        build_account_owners(archive.accounts),
        archive.customer_lookup,
        audits.load_expectations(),
    )
