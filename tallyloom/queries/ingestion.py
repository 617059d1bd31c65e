"""Ingestion of raw CSV and JSON Lines extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit

from tallyloom import model
from tallyloom.functions.numbers import parse_money
from tallyloom.functions.text import is_quoted, normalize_text, unquote
from tallyloom.operators.relational import flatten_struct, union_all
from tallyloom.plans.bronze import load_bronze
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from tallyloom.queries.archive import Archive
from tallyloom.sources.deliveries import (
    SourceFormat,
    SourceLayout,
    restore_files,
    repartition_if_needed,
)
from tallyloom.sources.json_lines import profile_schema_drift


def read_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse customer CSV records into string columns, flagging malformed lines."""
    records = Archive(spark, folder, SourceFormat.LINES).records(CUSTOMERS)
    return records.select("line_no", *model.CUSTOMER_FIELDS, *model.PARSING_COLUMNS)


def read_transactions_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read and flatten transaction records, parsing amounts and flagging malformed lines."""
    field_exprs = {
        "amount": [
            f"{parse_money(normalize_text(unquote('amount')))} AS amount",
            f"{is_quoted('amount')} AS amount_quoted",
        ],
        "location": ["location.*"],
        "metadata": ["metadata.*"],
    }
    exprs = (
        sql
        for name in model.TRANSACTION_FIELDS
        for sql in field_exprs.get(name, [name])
    )
    records = Archive(spark, folder, SourceFormat.LINES).records(TRANSACTIONS)
    return records.selectExpr("line_no", "malformed", *exprs)


def _read_via_text_files(
    archive: Archive, table: str, layout: SourceLayout
) -> DataFrame:
    files = restore_files(archive.table(table), f"{archive.output}/delivery")
    return files.records(archive.spark, layout).drop(*model.LINEAGE_COLUMNS)


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the account extract as CSV files and parse them using their headers."""
    return _read_via_text_files(
        Archive(spark, folder), "account_lines", ACCOUNTS.layout
    )


def scan_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the transaction extract as JSON Lines files and read the fields as strings."""
    records = _read_via_text_files(
        Archive(spark, folder), "transaction_lines", TRANSACTIONS.layout
    )
    return flatten_struct(records, "location", "metadata")


def jsonl_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift per transaction file: added keys, removed keys and JSON type changes."""
    lines = repartition_if_needed(Archive(spark, folder).table("transaction_lines"))
    return profile_schema_drift(lines, model.TRANSACTION_FIELDS)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into bronze and return ingestion metrics for each table."""
    warehouse = Archive(spark, folder, SourceFormat.LINES).warehouse
    load_bronze(warehouse)
    ingested_at = coalesce(
        F.max("ingestion_timestamp"), lit(warehouse.settings.run_time)
    )
    return union_all(
        warehouse.bronze.read(entity.bronze).agg(
            lit(entity.name).alias("source_table"),
            count("*").alias("records"),
            count_if("malformed").alias("malformed_records"),
            count_distinct(entity.key).alias("distinct_keys"),
            ingested_at.alias("ingestion_timestamp"),
        )
        for entity in ENTITIES
    )
