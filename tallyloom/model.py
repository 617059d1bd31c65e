"""Warehouse table definitions: names, columns, types and allowed values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

UNKNOWN_MEMBER_KEY = -1

# The values that the published schema allows in each coded column.
TRANSACTION_TYPES = ("DEBIT", "CREDIT", "FEE", "REVERSAL")
CHANNELS = ("POS", "APP", "ATM", "EFT", "USSD", "INTERNAL")
CURRENCIES = ("ZAR",)
ACCOUNT_TYPES = ("SAVINGS", "TRANSACTIONAL", "CREDIT")
ACCOUNT_STATUSES = ("ACTIVE", "DORMANT", "CLOSED", "SUSPENDED")
PRODUCT_TIERS = ("BASIC", "STANDARD", "PREMIUM")
GENDERS = ("M", "F", "NB", "UNKNOWN")
KYC_STATUSES = ("VERIFIED", "PENDING", "FAILED")
RISK_SCORES = tuple(range(1, 11))
PROVINCES = (
    "Eastern Cape",
    "Free State",
    "Gauteng",
    "KwaZulu-Natal",
    "Limpopo",
    "Mpumalanga",
    "North West",
    "Northern Cape",
    "Western Cape",
)
DQ_CODES = (
    "NULL_REQUIRED",
    "ORPHANED_ACCOUNT",
    "DUPLICATE_DEDUPED",
    "TYPE_MISMATCH",
    "DATE_FORMAT",
    "CURRENCY_VARIANT",
)

# Whether each transaction type increases or decreases the account balance.
BALANCE_SIGNS = {"DEBIT": -1, "CREDIT": 1, "FEE": -1, "REVERSAL": 1}


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A stored table. ``columns`` maps names to Spark SQL types, in published order.

    With ``month_of``, the table is partitioned by the month of that date column. ``partition_by``
    then only names the partition directories, and is not included in ``columns``.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    month_of: str | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def stored_ddl(self) -> str:
        return (
            ddl({**self.columns, self.partition_by: "date"})
            if self.month_of
            else self.ddl
        )


# Raw schemas of the three source extracts.

CUSTOMER_FIELDS = {
    "customer_id": "string",
    "id_number": "string",
    "first_name": "string",
    "last_name": "string",
    "dob": "string",
    "gender": "string",
    "province": "string",
    "income_band": "string",
    "segment": "string",
    "risk_score": "string",
    "kyc_status": "string",
    "product_flags": "string",
}
ACCOUNT_FIELDS = {
    "account_id": "string",
    "customer_ref": "string",
    "account_type": "string",
    "account_status": "string",
    "open_date": "string",
    "product_tier": "string",
    "mobile_number": "string",
    "digital_channel": "string",
    "credit_limit": "string",
    "current_balance": "string",
    "last_activity_date": "string",
}
TRANSACTION_FIELDS = {
    "transaction_id": "string",
    "account_id": "string",
    "transaction_date": "string",
    "transaction_time": "string",
    "transaction_type": "string",
    "merchant_category": "string",
    "merchant_subcategory": "string",
    "amount": "string",
    "currency": "string",
    "channel": "string",
    "location": "struct<province:string,city:string,coordinates:string>",
    "metadata": "struct<device_id:string,session_id:string,retry_flag:boolean>",
}

# Fields kept as raw JSON tokens, so that 12.50 and "12.50" stay distinct.
TOKEN_FIELDS = ("amount",)

# Bronze: every source record, with its lineage.

LINEAGE_COLUMNS = {"line_no": "bigint", "file_name": "string"}
PARSING_COLUMNS = {"malformed": "boolean", "raw_line": "string"}
INGESTION_COLUMNS = {"ingestion_timestamp": "timestamp"}

# Data quality results, stored with each record in silver or in quarantine.
DQ_COLUMNS = {"issues": "string", "has_copies": "boolean"}

BRONZE_CUSTOMERS = Table(
    "customers", LINEAGE_COLUMNS | CUSTOMER_FIELDS | PARSING_COLUMNS | INGESTION_COLUMNS
)
BRONZE_ACCOUNTS = Table(
    "accounts", LINEAGE_COLUMNS | ACCOUNT_FIELDS | PARSING_COLUMNS | INGESTION_COLUMNS
)
BRONZE_TRANSACTIONS = Table(
    "transactions",
    LINEAGE_COLUMNS | TRANSACTION_FIELDS | PARSING_COLUMNS | INGESTION_COLUMNS,
)
QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        **LINEAGE_COLUMNS,
        "record_key": "string",
        "reasons": "string",
        "outcome": "string",
        "handling_action": "string",
        **DQ_COLUMNS,
        "malformed": "boolean",
        "raw_record": "string",
        **INGESTION_COLUMNS,
    },
    partition_by="source_table",
)

# Silver: typed, deduplicated and linked.

SILVER_CUSTOMERS = Table(
    "customers",
    {
        **CUSTOMER_FIELDS,
        "dob": "date",
        "risk_score": "int",
        **LINEAGE_COLUMNS,
        **DQ_COLUMNS,
        **INGESTION_COLUMNS,
    },
)
SILVER_ACCOUNTS = Table(
    "accounts",
    {
        **ACCOUNT_FIELDS,
        "open_date": "date",
        "credit_limit": MONEY,
        "current_balance": MONEY,
        "last_activity_date": "date",
        "extract_date": "date",
        **LINEAGE_COLUMNS,
        **DQ_COLUMNS,
        **INGESTION_COLUMNS,
    },
)
SILVER_TRANSACTIONS = Table(
    "transactions",
    {
        "transaction_id": "string",
        "account_id": "string",
        "customer_id": "string",
        "transaction_date": "date",
        "transaction_timestamp": "timestamp",
        "transaction_type": "string",
        "merchant_category": "string",
        "merchant_subcategory": "string",
        "amount": MONEY,
        "currency": "string",
        "channel": "string",
        "province": "string",
        "city": "string",
        "coordinates": "string",
        "latitude": "double",
        "longitude": "double",
        "device_id": "string",
        "retry_flag": "boolean",
        "dq_flag": "string",
        **LINEAGE_COLUMNS,
        "origin": "string",
        **DQ_COLUMNS,
        **INGESTION_COLUMNS,
    },
    partition_by="month_start",
    month_of="transaction_date",
)
ACCOUNT_CUSTOMER_LINK = Table(
    "account_customer_link", {"account_id": "string", "customer_id": "string"}
)
ISSUE_SUMMARY = Table(
    "issue_summary",
    {
        "source_table": "string",
        "issue_type": "string",
        "records_affected": "bigint",
        "percentage_of_total": "decimal(5,2)",
        "handling_action": "string",
        "records_in_output": "bigint",
    },
)

# Gold: the published star schema.

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_sk": "bigint",
        "customer_id": "string",
        "gender": "string",
        "province": "string",
        "income_band": "string",
        "segment": "string",
        "risk_score": "int",
        "kyc_status": "string",
        "age_band": "string",
    },
)
DIM_ACCOUNTS = Table(
    "dim_accounts",
    {
        "account_sk": "bigint",
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "account_status": "string",
        "open_date": "date",
        "product_tier": "string",
        "digital_channel": "string",
        "credit_limit": MONEY,
        "current_balance": MONEY,
        "last_activity_date": "date",
    },
)
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    {
        "transaction_sk": "bigint",
        "transaction_id": "string",
        "account_sk": "bigint",
        "customer_sk": "bigint",
        "transaction_date": "date",
        "transaction_timestamp": "timestamp",
        "transaction_type": "string",
        "merchant_category": "string",
        "merchant_subcategory": "string",
        "amount": MONEY,
        "currency": "string",
        "channel": "string",
        "province": "string",
        "dq_flag": "string",
        **INGESTION_COLUMNS,
    },
)
MONTHLY_FACT = replace(
    FACT_TRANSACTIONS,
    name="fact_transactions_by_month",
    columns={**FACT_TRANSACTIONS.columns, "month_start": "date"},
    partition_by="month_start",
)
