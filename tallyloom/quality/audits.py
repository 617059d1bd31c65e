"""Table audits. Each returns a DataFrame of results, reporting failed checks instead of raising."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyloom import model
from tallyloom.functions.measures import sum_counts, sum_money
from tallyloom.functions.text import literal, is_one_of
from tallyloom.operators.relational import create_literal_df, union_all


class SchemaMismatch(Exception):
    """Raised when a stored table's column names, order or types differ from its contract."""


@dataclass(frozen=True)
class SchemaContract:
    """A table's published schema, with its nullable columns and allowed values."""

    table: model.Table
    nullable: Collection[str]
    domains: Mapping[str, Collection[str | int]]


GOLD_SCHEMAS = (
    SchemaContract(
        model.DIM_CUSTOMERS,
        nullable=(),
        domains={
            "gender": model.GENDERS,
            "province": model.PROVINCES,
            "risk_score": model.RISK_SCORES,
            "kyc_status": model.KYC_STATUSES,
        },
    ),
    SchemaContract(
        model.DIM_ACCOUNTS,
        nullable=("credit_limit", "last_activity_date"),
        domains={
            "account_type": model.ACCOUNT_TYPES,
            "account_status": model.ACCOUNT_STATUSES,
            "product_tier": model.PRODUCT_TIERS,
        },
    ),
    SchemaContract(
        model.FACT_TRANSACTIONS,
        nullable=("merchant_category", "merchant_subcategory", "province", "dq_flag"),
        domains={
            "transaction_type": model.TRANSACTION_TYPES,
            "currency": model.CURRENCIES,
            "channel": model.CHANNELS,
            "dq_flag": model.DQ_CODES,
        },
    ),
)


def audit_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Check that a key column is unique and non-null."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("rows"))
        .agg(
            lit(table_name).alias("table_name"),
            lit(key).alias("key_column"),
            sum_counts("rows").alias("row_count"),
            sum_counts(expr(f"IF({key} IS NULL, rows, 0)")).alias("null_keys"),
            count(key).alias("distinct_keys"),
            sum_counts(expr(f"IF({key} IS NULL, 0, rows - 1)")).alias("extra_rows"),
        )
        .withColumn("passed", expr("null_keys = 0 AND extra_rows = 0"))
    )


def audit_foreign_key(
    child_df: DataFrame,
    table_name: str,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Check that every row references an existing parent. Aggregates by key before the join."""
    parent_keys_df = parent_df.select(
        col(parent_key).alias(foreign_key), lit(True).alias("found")
    ).distinct()
    orphan_count = expr(f"IF({foreign_key} IS NOT NULL AND found IS NULL, rows, NULL)")
    return (
        child_df.groupBy(foreign_key)
        .agg(count("*").alias("rows"))
        .join(parent_keys_df, foreign_key, "left")
        .agg(
            lit(table_name).alias("child_table"),
            lit(foreign_key).alias("child_column"),
            sum_counts("rows").alias("child_rows"),
            sum_counts(expr(f"IF({foreign_key} IS NULL, rows, 0)")).alias("null_rows"),
            sum_counts(orphan_count).alias("dangling_rows"),
            count(orphan_count).alias("dangling_keys"),
        )
        .withColumn("passed", expr("null_rows = 0 AND dangling_rows = 0"))
    )


def audit_star_keys(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the surrogate and natural keys (the first two columns) of each gold table."""
    return union_all(
        audit_key(df, name, key)
        for name, df in star_tables.items()
        for key in df.columns[:2]
    )


def audit_star_foreign_keys(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity for the star schema's three foreign keys."""
    relationships = (
        ("fact_transactions", "account_sk", "dim_accounts"),
        ("fact_transactions", "customer_sk", "dim_customers"),
        ("dim_accounts", "customer_id", "dim_customers"),
    )
    return union_all(
        audit_foreign_key(star_tables[child], child, key, star_tables[parent], key)
        for child, key, parent in relationships
    )


def audit_schema(df: DataFrame, contract: SchemaContract) -> DataFrame:
    """Count contract violations in a single scan. Raises ``SchemaMismatch`` if the columns differ."""
    table = contract.table
    if df.dtypes != list(table.columns.items()):
        raise SchemaMismatch(
            f"{table.name} is stored as {df.dtypes}, not as {table.ddl}"
        )
    checks = [
        ("*", "non_empty", "bigint(count(*) = 0)"),
        *(
            (name, "not_null", f"count(*) - count({name})")
            for name in table.columns
            if name not in contract.nullable
        ),
        *(
            (name, "domain", f"count_if(NOT {is_one_of(name, allowed)})")
            for name, allowed in contract.domains.items()
        ),
    ]
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, '{check}' AS check_name, {count_sql} AS violations)"
        for name, check, count_sql in checks
    )
    return (
        df.selectExpr(f"array({structs_sql}) AS findings")
        .selectExpr(f"{literal(table.name)} AS table_name", "inline(findings)")
        .withColumn("passed", col("violations") == 0)
    )


def audit_province(
    transactions: DataFrame, customers: DataFrame, join_key: str
) -> DataFrame:
    """Summarise transactions made outside the customer's province, grouped by province pair."""
    province_totals = (
        transactions.filter("province IS NOT NULL")
        .groupBy(join_key, col("province").alias("transaction_province"))
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            F.min("transaction_id").alias("transaction_id"),
        )
    )
    customer_provinces = customers.select(
        join_key, col("province").alias("customer_province")
    )
    return (
        province_totals.join(customer_provinces, join_key)
        .filter("customer_province != transaction_province")
        .groupBy("customer_province", "transaction_province")
        .agg(
            F.sum("rows").alias("transaction_count"),
            count("*").alias("customer_count"),
            sum_money("amount").alias("total_amount"),
            F.min("transaction_id").alias("example_transaction_id"),
        )
    )


def audit_row_reconciliation(
    source: str, raw: DataFrame, loaded: DataFrame, removed: DataFrame
) -> DataFrame:
    """Check that the raw row count and amount equal the loaded plus removed totals.

    Each input needs a ``money`` column, and ``removed`` also needs ``is_duplicate``. All three are
    aggregated independently; no total is derived by subtraction.
    """
    tagged_df = union_all(
        [
            raw.selectExpr("'raw' AS part", "money"),
            loaded.selectExpr("'loaded' AS part", "money"),
            removed.selectExpr(
                "IF(is_duplicate, 'duplicate', 'excluded') AS part", "money"
            ),
        ]
    )
    count_aggs = (
        expr(f"count_if(part = '{part}') AS {part}_rows")
        for part in ("raw", "loaded", "duplicate", "excluded")
    )
    parts_by_input = {
        "raw": ["raw"],
        "loaded": ["loaded"],
        "removed": ["duplicate", "excluded"],
    }
    amount_aggs = (
        sum_money(expr(f"IF({is_one_of('part', parts)}, money, NULL)")).alias(
            f"{name}_money"
        )
        for name, parts in parts_by_input.items()
    )
    is_balanced = expr(
        "raw_rows = loaded_rows + duplicate_rows + excluded_rows"
        " AND raw_money = loaded_money + removed_money"
    )
    totals = tagged_df.agg(lit(source).alias("source_table"), *count_aggs, *amount_aggs)
    return totals.withColumn("balanced", is_balanced)


@dataclass(frozen=True)
class Expectation:
    """Each group's expected share of a report's total and the tolerance, both in percent."""

    expected_pct: Mapping[str, float]
    tolerance_pct: float


def load_expectations(path: str | Path | None = None) -> dict[str, Expectation]:
    """Load expectations from a YAML file, defaulting to ``config/acceptance.yaml``."""
    config_file = (
        Path(path) if path else resources.files("tallyloom") / "config/acceptance.yaml"
    )
    config = yaml.safe_load(config_file.read_text(encoding="utf-8"))
    return {name: Expectation(**expectation) for name, expectation in config.items()}


def audit_tolerance(
    counts: DataFrame, check_name: str, expectation: Expectation
) -> DataFrame:
    """Check that a two-column (group, count) report is within tolerance of the expected shares.

    An expected group that is missing from the report always fails.
    """
    expected_shares = create_literal_df(
        counts.sparkSession,
        expectation.expected_pct.items(),
        {"group_name": "string", "share": "decimal(9,6)"},
    )
    tolerance_sql = f"expected * CAST({expectation.tolerance_pct} AS decimal(7,4))"
    return (
        counts.toDF("group_name", "actual")
        .join(expected_shares, "group_name", "full")
        .withColumn("total", F.sum("actual").over(Window.partitionBy()))
        .withColumn(
            "expected", expr("CAST(coalesce(total * share / 100, 0) AS decimal(28,8))")
        )
        .selectExpr(
            f"{literal(check_name)} AS check_name",
            "group_name",
            "coalesce(actual, 0) AS actual_count",
            "CAST(expected AS decimal(28,2)) AS expected_count",
            f"actual IS NOT NULL AND abs(actual - expected) * 100 <= {tolerance_sql} AS passed",
        )
    )
