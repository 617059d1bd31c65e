"""Test data builders and helpers for inspecting results. All people and accounts are fictitious."""

from __future__ import annotations

import contextlib
import csv
import io
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyloom import model
from tallyloom.plans.warehouse import Warehouse
from tallyloom.queries import sql
from tallyloom.settings import Settings
from tallyloom.sources.deliveries import SourceExtract

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def _make_string_fields(names: Iterable[str]) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_LINE_NO_FIELD = {"line_no": pa.int64()}
_RAW_LINE_SCHEMA = _LINE_NO_FIELD | _make_string_fields(["file_name", "line"])
_TRANSACTION_SCHEMA = _make_string_fields(model.TRANSACTION_FIELDS) | {
    "location": pa.struct(_make_string_fields(["province", "city", "coordinates"])),
    "metadata": pa.struct(
        _make_string_fields(["device_id", "session_id"]) | {"retry_flag": pa.bool_()}
    ),
}
SCHEMAS = {
    "raw_customers": _LINE_NO_FIELD | _make_string_fields(model.CUSTOMER_FIELDS),
    "raw_accounts": _LINE_NO_FIELD | _make_string_fields(model.ACCOUNT_FIELDS),
    "raw_transactions": _LINE_NO_FIELD | _TRANSACTION_SCHEMA,
    "stream_events": (
        _LINE_NO_FIELD
        | {"file_name": pa.string(), "arrived_at": pa.timestamp("us")}
        | _TRANSACTION_SCHEMA
    ),
    "reviewed_transactions": _LINE_NO_FIELD
    | _make_string_fields(["verdict"])
    | _TRANSACTION_SCHEMA,
    "account_updates": _LINE_NO_FIELD
    | {"extract_date": pa.date32()}
    | _make_string_fields(model.ACCOUNT_FIELDS),
    "customer_lines": _RAW_LINE_SCHEMA,
    "account_lines": _RAW_LINE_SCHEMA,
    "transaction_lines": _RAW_LINE_SCHEMA,
    "dq_rules": (
        _make_string_fields(["rule_set", "issue_type", "dq_code"])
        | {"precedence": pa.int32()}
        | _make_string_fields(["disposition", "handling_action"])
    ),
}


def customer(customer_id="C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "id_number": "**********0001",
        "first_name": "Test",
        "last_name": "Person",
        "dob": "1990-05-17",
        "gender": "F",
        "province": "Gauteng",
        "income_band": "MIDDLE",
        "segment": "MASS",
        "risk_score": "3",
        "kyc_status": "VERIFIED",
        "product_flags": "SA|CA",
    } | changes


def account(account_id="A1", customer_ref="C1", **changes) -> dict:
    return {
        "account_id": account_id,
        "customer_ref": customer_ref,
        "account_type": "SAVINGS",
        "account_status": "ACTIVE",
        "open_date": "2020-01-15",
        "product_tier": "BASIC",
        "mobile_number": None,
        "digital_channel": "APP",
        "credit_limit": None,
        "current_balance": "100.00",
        "last_activity_date": "2025-12-01",
    } | changes


def transaction(transaction_id="T1", account_id="A1", **changes) -> dict:
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "transaction_date": "2025-03-10",
        "transaction_time": "10:00:00",
        "transaction_type": "DEBIT",
        "merchant_category": "GROCERY",
        "merchant_subcategory": None,
        "amount": "12.50",
        "currency": "ZAR",
        "channel": "POS",
        "location": {
            "province": "Gauteng",
            "city": "Testville",
            "coordinates": "-26.5,28.25",
        },
        "metadata": {"device_id": None, "session_id": None, "retry_flag": False},
    } | changes


def csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def to_json_line(record: dict) -> str:
    """Serialize a transaction to JSON, inserting its amount verbatim as a raw JSON token."""
    json_without_amount = json.dumps(
        {name: value for name, value in record.items() if name != "amount"}
    )
    return f'{json_without_amount[:-1]}, "amount": {record["amount"] or "null"}}}'


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_csv(path: Path, records: list[dict]) -> str:
    return write_lines(
        path, map(csv_line, [records[0], *(r.values() for r in records)])
    )


def write_jsonl(path: Path, records: Iterable[dict | str]) -> str:
    return write_lines(
        path, (r if isinstance(r, str) else to_json_line(r) for r in records)
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write every archive table as Parquet, defaulting ``line_no`` to the row number."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [
            {"line_no": line_no} | row
            for line_no, row in enumerate(tables.get(name, []), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def create_warehouse_with_text_sources(
    spark: SparkSession,
    folder: Path,
    customers=None,
    accounts=None,
    transactions=(),
    **settings,
) -> Warehouse:
    """Create an empty warehouse with CSV and JSON Lines source files containing the given records."""
    input_dir = folder / "inbox"
    write_jsonl(input_dir / "transactions" / "0001.jsonl", transactions)
    sources = {
        "customers": SourceExtract(
            write_csv(input_dir / "customers.csv", customers or [customer()])
        ),
        "accounts": SourceExtract(
            write_csv(input_dir / "accounts.csv", accounts or [account()])
        ),
        "transactions": SourceExtract(str(input_dir / "transactions")),
    }
    output_paths = (
        str(folder / name) for name in ("bronze", "silver", "gold", "report.json")
    )
    return Warehouse(
        spark, Settings(sources, *output_paths, run_time=RUN_TIME, **settings)
    )


def run_reference_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query's reference SQL on an archive in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(sql.statement(query))
        return [column[0] for column in result.description], result.fetchall()


def get_reference_records(folder: str, query: str) -> list[dict]:
    columns, rows = run_reference_sql(folder, query)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for unordered comparison, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextlib.contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
