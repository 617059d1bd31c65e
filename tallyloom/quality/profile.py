"""Data profiling of source extracts, for defining quality rules and reporting to the supplier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct
from pyspark.sql.types import StringType, StructType

from tallyloom.functions.calendar import seconds_between
from tallyloom.functions.dates import date_form, parse_mixed_date
from tallyloom.functions.measures import sum_counts, sum_money
from tallyloom.functions.text import literal, normalize_text
from tallyloom.operators.relational import create_literal_df, derive, union_all
from tallyloom.quality.checks import raw
from tallyloom.quality.rules import Rule


def _unpivot_columns(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``source_table``, ``column_name`` and ``value``."""
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in columns)
    return df.selectExpr(
        f"{literal(source)} AS source_table",
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def list_string_columns(schema: StructType, prefix: str = "") -> list[str]:
    """List a schema's string columns, using dotted paths like ``location.city`` for nested ones."""
    names = []
    for column in schema:
        if isinstance(column.dataType, StructType):
            names += list_string_columns(column.dataType, f"{prefix}{column.name}.")
        elif isinstance(column.dataType, StringType):
            names.append(prefix + column.name)
    return names


def profile_columns(df: DataFrame, source: str) -> DataFrame:
    """Profile string columns in one scan: missing values, padding, exact cardinality and length."""
    columns = list_string_columns(df.schema)
    value_stats = (
        _unpivot_columns(df, source, columns)
        .groupBy("column_name", expr(normalize_text("value")).alias("text"))
        .agg(
            count("*").alias("rows"),
            expr("count_if(value != trim(value)) AS padded"),
            expr("max(length(value)) AS length"),
        )
    )
    all_columns = create_literal_df(
        df.sparkSession, [(name,) for name in columns], {"column_name": "string"}
    )
    return (
        value_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(lit(source).alias("source_table"), "column_name")
        .agg(
            sum_counts("rows").alias("row_count"),
            sum_counts(expr("IF(text IS NULL, rows, 0)")).alias("missing_count"),
            sum_counts(expr("IF(text IS NULL, 0, padded)")).alias("padded_count"),
            count("text").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def profile_date_formats(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and parsed date range for each source, column and date format."""
    unpivoted = union_all(
        _unpivot_columns(df, source, df.columns) for source, df in sources.items()
    )
    normalized = derive(unpivoted, {"text": normalize_text("value")})
    parsed = derive(normalized, {"day": parse_mixed_date("text")})
    date_format = expr(date_form("text", "day")).alias("date_form")
    return parsed.groupBy("source_table", "column_name", date_format).agg(
        count("*").alias("records"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def profile_currency_variants(conformed: DataFrame) -> DataFrame:
    """Classify each raw currency value, with its normalized code, record count and total amount."""
    classification = expr("""CASE
            WHEN text_currency IS NULL THEN 'missing'
            WHEN currency IS NULL THEN 'unknown'
            WHEN currency = raw_currency THEN 'standard'
            ELSE 'variant'
        END""")
    return conformed.groupBy(
        "raw_currency", "currency", classification.alias("verdict")
    ).agg(count("*").alias("records"), sum_money("amount").alias("total_amount"))


def find_invalid_values(conformed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the line number, issue type, column and raw value of each rule violation."""
    check_structs = ", ".join(
        f"""struct({condition} AS found, {literal(rule.issue_type)} AS issue_type,
            {literal(name)} AS column_name, {raw(name)} AS raw_value)"""
        for rule in rules
        for name, condition in rule.column_conditions().items()
    )
    check_results = conformed.selectExpr("line_no", f"inline(array({check_structs}))")
    return check_results.filter("found").drop("found")


def profile_duplicates(conformed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Report the retained record, time span and any conflict for each duplicated transaction ID.

    Duplicates conflict exactly when their min and max payloads differ, so even an ID with
    millions of duplicates is partially aggregated before the shuffle.
    """
    timestamp_col = "transaction_timestamp"
    sort_key = f"struct({', '.join(order_by)})"
    payload = struct("account_id", "transaction_type", "amount")
    return (
        conformed.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("copies"),
            expr(f"min_by(line_no, {sort_key}) AS kept_line_no"),
            expr(f"min_by({timestamp_col}, {sort_key}) AS kept_timestamp"),
            seconds_between(F.min(timestamp_col), F.max(timestamp_col)).alias(
                "spread_seconds"
            ),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def profile_orphan_accounts(
    orphans: DataFrame, source_accounts: DataFrame
) -> DataFrame:
    """Aggregate orphaned transactions by account, with the reason it is missing from silver."""
    account_totals = orphans.groupBy("account_id").agg(
        count("*").alias("transaction_count"),
        sum_money("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    causes = source_accounts.select("account_id", lit("owner_unknown").alias("cause"))
    return (
        account_totals.join(causes.distinct(), "account_id", "left")
        .fillna({"cause": "never_delivered"})
        .select("account_id", "cause", *account_totals.columns[1:])
    )
