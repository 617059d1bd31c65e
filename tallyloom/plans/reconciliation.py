"""End-to-end audits and reconciliation of the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyloom import model
from tallyloom.analytics import validation
from tallyloom.operators.relational import union_all
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tallyloom.plans.gold import STAR_TABLES
from tallyloom.plans.quarantine import restore_bronze_records, get_unreleased_rows
from tallyloom.plans.silver import RecordReader, stored_bronze
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality import audits

# (entity, target gold table, SQL expression for the amount to reconcile)
_RECONCILIATION_SPECS = (
    (CUSTOMERS, model.DIM_CUSTOMERS, f"CAST(0 AS {model.MONEY})"),
    (ACCOUNTS, model.DIM_ACCOUNTS, "current_balance"),
    (TRANSACTIONS, model.FACT_TRANSACTIONS, "amount"),
)


def read_star_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table.name: warehouse.gold.read(table) for table in STAR_TABLES}


def audit_gold_schemas(warehouse: Warehouse) -> DataFrame:
    """Validate the gold tables, as physically stored, against their schema contracts."""
    return union_all(
        audits.audit_schema(warehouse.gold.read_as_stored(contract.table), contract)
        for contract in audits.GOLD_SCHEMAS
    )


def row_balance(warehouse: Warehouse, read: RecordReader = stored_bronze) -> DataFrame:
    """Reconcile each source's row count and total amount against gold plus the quarantine."""
    rule_config = warehouse.settings.rules
    results = []
    for entity, table, amount_sql in _RECONCILIATION_SPECS:
        measure = expr(amount_sql).alias("money")
        loaded_df = warehouse.gold.read(table)
        if entity is not TRANSACTIONS:
            loaded_df = loaded_df.filter(loaded_df[0] != model.UNKNOWN_MEMBER_KEY)
        duplicate_issues = [
            r.issue_type
            for r in rule_config.sources[entity.name]
            if r.check == "extra_copy"
        ]
        is_duplicate = col("reasons").isin(duplicate_issues).alias("is_duplicate")
        removed_df = entity.conform(
            restore_bronze_records(get_unreleased_rows(warehouse, entity), entity),
            rule_config,
        )
        results.append(
            audits.audit_row_reconciliation(
                entity.name,
                raw=entity.conform(read(warehouse, entity), rule_config).select(
                    measure
                ),
                loaded=loaded_df.select(measure),
                removed=removed_df.select(measure, is_duplicate),
            )
        )
    return union_all(results)


def run_acceptance_checks(
    fact: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    expectations: Mapping[str, audits.Expectation],
) -> DataFrame:
    """Compare the validation report counts with the configured distributions."""
    unlinked_df = validation.unlinked_accounts(accounts, customers)
    reports = {
        "volume_by_type": validation.volume_by_type(fact).drop(
            "total_amount", "pct_of_total"
        ),
        "accounts_by_province": validation.accounts_by_province(accounts, customers),
        "unlinked_accounts": unlinked_df.select(lit("gold"), "unlinked_accounts"),
    }
    return union_all(
        audits.audit_tolerance(reports[name], name, expectation)
        for name, expectation in expectations.items()
    )


def audit_warehouse(
    warehouse: Warehouse, expectations: Mapping[str, audits.Expectation]
) -> dict[str, DataFrame]:
    """Return all audit results by name. Each is a small DataFrame with a ``passed`` column."""
    star_tables = read_star_tables(warehouse)
    customers, accounts, fact = star_tables.values()
    return {
        "keys": audits.audit_star_keys(star_tables),
        "foreign_keys": audits.audit_star_foreign_keys(star_tables),
        "schema": audit_gold_schemas(warehouse),
        "row_balance": row_balance(warehouse).withColumnRenamed("balanced", "passed"),
        "acceptance": run_acceptance_checks(fact, accounts, customers, expectations),
    }
