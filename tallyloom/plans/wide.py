"""Wide star schema: a simpler model that flags invalid transactions instead of repairing them.

It parses only ISO transaction dates, deduplicates transactions to the last record received, retains
PII columns, and keeps orphan transactions and accounts with null keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyloom.functions.calendar import age_band, calendar_age
from tallyloom.functions.dates import combine_timestamp, parse_iso_date
from tallyloom.functions.text import literal, normalize_code
from tallyloom.model import MONEY, Table
from tallyloom.operators.dedup import dedup_latest
from tallyloom.operators.relational import derive, split_by_key_presence
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from tallyloom.plans.gold import build_keyed_dimension, resolve_keys
from tallyloom.plans.report import write_json_document
from tallyloom.plans.silver import RecordReader, stored_bronze
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.checks import text
from tallyloom.quality.rules import RuleConfig
from tallyloom.session import run_concurrently
from tallyloom.sources.files import Location

# Minimum age of each age band in the wide customer dimension.
WIDE_AGE_BANDS = {
    "18_24": 18,
    "25_34": 25,
    "35_44": 35,
    "45_54": 45,
    "55_64": 55,
    "65_PLUS": 65,
}

WIDE_DIM_CUSTOMERS = Table(
    "wide_dim_customers",
    {
        "customer_sk": "bigint",
        "customer_id": "string",
        "id_number": "string",
        "first_name": "string",
        "last_name": "string",
        "dob": "date",
        "age": "int",
        "age_band": "string",
        "gender": "string",
        "province": "string",
        "income_band": "string",
        "segment": "string",
        "risk_score": "int",
        "kyc_status": "string",
        "product_flags": "string",
    },
)
WIDE_DIM_ACCOUNTS = Table(
    "wide_dim_accounts",
    {
        "account_sk": "bigint",
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "account_status": "string",
        "open_date": "date",
        "product_tier": "string",
        "mobile_number": "string",
        "digital_channel": "string",
        "credit_limit": MONEY,
        "current_balance": MONEY,
        "last_activity_date": "date",
    },
)
WIDE_FACT_TRANSACTIONS = Table(
    "wide_fact_transactions",
    {
        "transaction_id": "string",
        "account_sk": "bigint",
        "customer_sk": "bigint",
        "account_id": "string",
        "customer_id": "string",
        "transaction_date": "date",
        "transaction_time": "string",
        "transaction_timestamp": "timestamp",
        "transaction_type": "string",
        "merchant_category": "string",
        "amount": MONEY,
        "currency": "string",
        "channel": "string",
        "location_province": "string",
        "location_city": "string",
        "latitude": "double",
        "longitude": "double",
        "dq_is_valid": "boolean",
    },
)


def deduplicate_latest(
    entity: Entity, records: DataFrame, rule_config: RuleConfig
) -> DataFrame:
    """Return the last record received for each key, with typed columns. No other checks apply."""
    keyed_df, _ = split_by_key_presence(
        entity.conform(records, rule_config), entity.key
    )
    return dedup_latest(keyed_df, [entity.key], ["line_no"])


def add_validity_flags(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Add a non-null ``dq_valid_<name>`` flag per SQL condition and an overall ``dq_is_valid``."""
    flags = {
        f"dq_valid_{name}": f"({condition}) IS TRUE"
        for name, condition in checks.items()
    }
    return derive(df, {**flags, "dq_is_valid": " AND ".join(flags.values())})


def validate_transactions(records: DataFrame, rule_config: RuleConfig) -> DataFrame:
    """Return the last record received per transaction, typed and flattened, with validity flags."""
    date_sql = parse_iso_date(text("transaction_date"))
    location = TRANSACTIONS.details
    latest_df = deduplicate_latest(TRANSACTIONS, records, rule_config).selectExpr(
        "transaction_id",
        "account_id",
        f"{date_sql} AS transaction_date",
        f"{text('transaction_time')} AS transaction_time",
        f"{combine_timestamp(date_sql, 'transaction_time')} AS transaction_timestamp",
        "transaction_type",
        "merchant_category",
        "amount",
        f"{normalize_code(text('currency'))} AS currency",
        "channel",
        f"{location['province']} AS location_province",
        f"{location['city']} AS location_city",
        f"{location['latitude']} AS latitude",
        f"{location['longitude']} AS longitude",
    )
    required_columns = ("transaction_id", "account_id", "transaction_date", "amount")
    checks = {name: f"{name} IS NOT NULL" for name in required_columns}
    return add_validity_flags(
        latest_df, {**checks, "currency": f"currency = {literal(rule_config.currency)}"}
    )


def add_customer_id(transactions: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Add ``customer_id`` from the link table after ``account_id``; null for unmatched accounts."""
    columns = list(transactions.columns)
    columns.insert(columns.index("account_id") + 1, "customer_id")
    return transactions.join(account_owners, "account_id", "left").select(*columns)


def filter_valid(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("dq_is_valid")


def write_validity_report(flagged_df: DataFrame, path: Location) -> DataFrame:
    """Write total, valid and invalid transaction counts as JSON and return the stored report."""
    counts = flagged_df.selectExpr(
        "count(*) AS total_count",
        "count_if(dq_is_valid) AS valid_count",
        "count_if(NOT dq_is_valid) AS invalid_count",
    )
    spark = flagged_df.sparkSession
    write_json_document(spark, path, {"transactions": counts.first().asDict()})
    schema = f"transactions {counts.schema.simpleString()}"
    return spark.read.json(str(path), schema, multiLine=True).select("transactions.*")


def wide_dim_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension with all fields, plus calendar age and a non-null age band."""
    band = coalesce(
        age_band(col("age"), WIDE_AGE_BANDS, below="UNDER_18"), lit("UNKNOWN")
    )
    enriched_df = customers.withColumn("age", calendar_age("dob", as_of)).withColumn(
        "age_band", band
    )
    return build_keyed_dimension(enriched_df, WIDE_DIM_CUSTOMERS)


def wide_dim_accounts(accounts: DataFrame) -> DataFrame:
    """Build the account dimension with all fields, including accounts with no known customer."""
    renamed_df = accounts.withColumnRenamed("customer_ref", "customer_id")
    return build_keyed_dimension(renamed_df, WIDE_DIM_ACCOUNTS)


def build_wide_star(
    warehouse: Warehouse, read: RecordReader = stored_bronze
) -> DataFrame:
    """Overwrite both wide dimensions, then overwrite and return the valid-transaction fact table."""
    gold = warehouse.gold
    settings = warehouse.settings
    customers = deduplicate_latest(
        CUSTOMERS, read(warehouse, CUSTOMERS), settings.rules
    )
    accounts = deduplicate_latest(ACCOUNTS, read(warehouse, ACCOUNTS), settings.rules)
    customer_dimension, account_dimension = run_concurrently(
        warehouse.spark,
        lambda: gold.write(
            WIDE_DIM_CUSTOMERS, wide_dim_customers(customers, settings.run_date)
        ),
        lambda: gold.write(WIDE_DIM_ACCOUNTS, wide_dim_accounts(accounts)),
    )
    valid_df = filter_valid(
        validate_transactions(read(warehouse, TRANSACTIONS), settings.rules)
    )
    fact = resolve_keys(valid_df, account_dimension, customer_dimension)
    return gold.write(WIDE_FACT_TRANSACTIONS, fact)
