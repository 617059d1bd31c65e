"""Queries that run individual cleaning steps in isolation, for debugging unexpected values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyloom import model
from tallyloom.functions import calendar, dates
from tallyloom.operators import dedup, relational
from tallyloom.plans import gold, report, wide
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from tallyloom.quality.checks import raw, text
from tallyloom.quality.profile import find_invalid_values
from tallyloom.queries.archive import Archive


def _union_by_source(tables: dict[str, DataFrame]) -> DataFrame:
    return relational.union_all(
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    )


# Ingestion and table I/O.


def stamp_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each input line of the three sources with the run's ingestion timestamp."""
    archive = Archive(spark, folder)
    return _union_by_source(
        {
            e.name: archive.records(e).select("line_no", *model.INGESTION_COLUMNS)
            for e in ENTITIES
        }
    )


def align_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Union the full and daily account extracts in one schema. Only daily extracts are dated."""
    archive = Archive(spark, folder)
    columns = {"line_no": "bigint", "extract_date": "date", **model.ACCOUNT_FIELDS}
    extracts = map(archive.table, ("raw_accounts", "account_updates"))
    return relational.union_all(relational.align_schema(df, columns) for df in extracts)


def write_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bronze transactions as ORC and read them back."""
    archive = Archive(spark, folder)
    layer = replace(archive.warehouse.bronze, table_format="orc")
    stored = layer.write(model.BRONZE_TRANSACTIONS, archive.records(TRANSACTIONS))
    transactions = stored.select("line_no", *model.TRANSACTION_FIELDS)
    return relational.flatten_struct(transactions, "location", "metadata")


def scan_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and query volume by segment and account type with Spark SQL."""
    customers, accounts, fact = map(
        Archive(spark, folder).store_star().gold.read, gold.STAR_TABLES
    )
    return spark.sql(
        """SELECT segment, account_type, count(*) AS record_count, sum(amount) AS total_amount
        FROM {fact}
        JOIN {accounts} USING (account_sk)
        JOIN {customers} USING (customer_sk)
        GROUP BY segment, account_type""",
        fact=fact,
        accounts=accounts,
        customers=customers,
    )


# Type conversion: raw values alongside their typed equivalents.


def _select_raw_and_typed(
    spark: SparkSession, folder: str, entity: Entity, *fields: str
) -> DataFrame:
    columns = (column for name in fields for column in (raw(name), name))
    return Archive(spark, folder).conformed(entity).select("line_no", *columns)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each customer row's province and segment, and upper-case the segment."""
    return _select_raw_and_typed(spark, folder, CUSTOMERS, "province", "segment")


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account row's mobile number before and after removing whitespace."""
    return _select_raw_and_typed(spark, folder, ACCOUNTS, "mobile_number")


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction row's amount as a raw JSON token and as a decimal."""
    return _select_raw_and_typed(spark, folder, TRANSACTIONS, "amount")


def parse_mixed_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each transaction row's date, accepting any of the three source formats."""
    return _select_raw_and_typed(spark, folder, TRANSACTIONS, "transaction_date")


def parse_iso_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each transaction row's date, accepting only yyyy-MM-dd."""
    column = "transaction_date"
    df = Archive(spark, folder).conformed(TRANSACTIONS)
    return df.selectExpr(
        "line_no", raw(column), f"{dates.parse_iso_date(text(column))} AS {column}"
    )


def combine_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction row's raw date and time with the combined timestamp."""
    raw_columns = map(raw, ("transaction_date", "transaction_time"))
    df = Archive(spark, folder).conformed(TRANSACTIONS)
    return df.select("line_no", *raw_columns, "transaction_timestamp")


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each transaction row's location struct into three columns."""
    locations = (
        Archive(spark, folder).records(TRANSACTIONS).select("line_no", "location")
    )
    return relational.flatten_struct(locations, "location")


def split_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction row's raw coordinates with the parsed latitude and longitude."""
    coordinate_exprs = (
        f"{TRANSACTIONS.details[name]} AS {name}" for name in ("latitude", "longitude")
    )
    df = Archive(spark, folder).conformed(TRANSACTIONS)
    return df.selectExpr("line_no", raw("location.coordinates"), *coordinate_exprs)


def age_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's age in 365.25-day years (as in the star schema) and calendar years."""
    archive = Archive(spark, folder)
    as_of = archive.settings.run_date
    return archive.customers.select(
        "customer_id",
        calendar.age_in_mean_years("dob", as_of).alias("age_in_mean_years"),
        calendar.calendar_age("dob", as_of).alias("calendar_age"),
    )


def age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count and birth date range of each published age band."""
    by_age_band = Archive(spark, folder).banded_customers.groupBy("age_band")
    return by_age_band.agg(
        count("*").alias("customer_count"),
        F.min("dob").alias("first_dob"),
        F.max("dob").alias("last_dob"),
    )


# Data quality checks: invalid values and their source lines.


def _find_check_violations(spark: SparkSession, folder: str, check: str) -> DataFrame:
    archive = Archive(spark, folder)
    violations = {}
    for entity in ENTITIES:
        rules = [
            rule
            for rule in archive.warehouse.assessor(entity).rules
            if rule.check == check
        ]
        if rules:
            violations[entity.name] = find_invalid_values(
                archive.conformed(entity), rules
            )
    return _union_by_source(violations)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing values in required fields."""
    return _find_check_violations(spark, folder, "required")


def check_castable(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that cannot be cast to their required type."""
    return _find_check_violations(spark, folder, "unreadable")


def check_quoted_number(spark: SparkSession, folder: str) -> DataFrame:
    """Find parseable amounts that are encoded as JSON strings."""
    return _find_check_violations(spark, folder, "quoted_number")


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find types and channels that are not among the allowed values."""
    return _find_check_violations(spark, folder, "domain")


def check_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Find parseable dates in any source that are not formatted as yyyy-MM-dd."""
    return _find_check_violations(spark, folder, "date_format")


def check_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Find known currencies with a non-standard spelling."""
    return _find_check_violations(spark, folder, "spelling")


def check_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Find deduplicated accounts and transactions whose foreign key has no match in silver."""
    archive = Archive(spark, folder)
    return _union_by_source(
        {
            entity.name: archive.winners(entity)
            .filter("parent_named IS NOT NULL AND parent_found IS NULL")
            .selectExpr(
                "line_no", f"{entity.key} AS record_key", "parent_named AS parent_key"
            )
            for entity in (ACCOUNTS, TRANSACTIONS)
        }
    )


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all transaction rows that share an ID, flagging the redundant copies."""
    duplicates = Archive(spark, folder).assessed(TRANSACTIONS).filter("has_copies")
    return duplicates.select("line_no", "transaction_id", "is_extra_copy")


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction row's outcome and handling action under the configured rules."""
    archive = Archive(spark, folder)
    rules = archive.warehouse.assessor(TRANSACTIONS).rules
    return archive.assessed(TRANSACTIONS).selectExpr(
        "line_no",
        f"{rules.outcome()} AS outcome",
        f"{rules.handling_action()} AS handling_action",
    )


def assign_dq_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single data quality flag of each transaction row, including excluded rows."""
    return (
        Archive(spark, folder)
        .assessed(TRANSACTIONS)
        .select("line_no", "dq_flag", "excluded")
    )


# Filtering, deduplication and key lookups.


def require_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line numbers of records with a missing key in each source."""
    archive = Archive(spark, folder)
    missing_key_dfs = {
        e.name: relational.split_by_key_presence(archive.conformed(e), e.key)[1]
        for e in ENTITIES
    }
    return _union_by_source(
        {name: df.select("line_no") for name, df in missing_key_dfs.items()}
    )


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid daily updates, keeping the latest for each account."""
    updates = Archive(spark, folder).updates.select(
        "account_id", "extract_date", "line_no"
    )
    return dedup.dedup_latest(updates, ["account_id"], ["extract_date", "line_no"])


def dedup_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions, keeping the earliest record for each ID."""
    order_by = ["transaction_timestamp", "line_no"]
    df = (
        Archive(spark, folder)
        .conformed(TRANSACTIONS)
        .select("transaction_id", *order_by)
    )
    return dedup.dedup_earliest(
        df.dropna(subset="transaction_id"), ["transaction_id"], order_by
    )


def conform_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest typed record for each account, before the customer foreign key check."""
    return Archive(spark, folder).delivered_accounts.select(*model.ACCOUNT_FIELDS)


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct account-customer pairs in the source, including superseded records."""
    accounts = Archive(spark, folder).conformed(ACCOUNTS)
    return accounts.select("account_id", "customer_ref").dropna().distinct()


def keep_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions that pass all validation checks for the wide star schema."""
    archive = Archive(spark, folder)
    validated = wide.validate_transactions(
        archive.records(TRANSACTIONS), archive.settings.rules
    )
    return wide.filter_valid(validated).select(
        "transaction_id", "account_id", "transaction_date", "amount", "currency"
    )


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each transaction row's dimension surrogate keys by account, or null if unmatched."""
    archive = Archive(spark, folder)
    accounts = gold.dim_accounts(archive.accounts)
    customers = gold.dim_customers(archive.customers, archive.settings.run_date)
    resolved = gold.resolve_keys(archive.conformed(TRANSACTIONS), accounts, customers)
    return resolved.select("line_no", "account_id", "account_sk", "customer_sk")


# Row counts.


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and silver row counts for each source."""
    archive = Archive(spark, folder)
    raw_tables = {f"{entity.name}_raw": archive.records(entity) for entity in ENTITIES}
    silver_tables = {
        f"{entity.name}_silver": archive.loaded(entity) for entity in ENTITIES
    }
    return report.count_table_rows(raw_tables | silver_tables)


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count published transactions by data quality flag. Clean rows have a null flag."""
    return report.flag_counts(Archive(spark, folder).transactions)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's percentage of published transactions, ordered by channel."""
    by_channel = Archive(spark, folder).transactions.groupBy("channel")
    counts = by_channel.agg(count("*").alias("record_count"))
    shares = counts.withColumn(
        "pct_of_total", relational.share_of_total("record_count")
    )
    return shares.orderBy("channel")
