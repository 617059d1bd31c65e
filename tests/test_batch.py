"""End-to-end tests of the daily batch from files on disk. The invalid records are deliberate and synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from importlib import resources
from pathlib import Path

import duckdb
import pytest
import yaml

from tallyloom import model
from tallyloom.plans import reconciliation
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.plans.run import run_batch
from tallyloom.quality import audits
from tallyloom.quality.rules import default_rules, parse_rules
from tests.support import (
    account,
    to_multiset,
    collect_by_key,
    customer,
    create_warehouse_with_text_sources,
    transaction,
)

CUSTOMERS = [
    customer(segment="old"),
    customer(dob="-315619200"),
    customer(" "),
    customer("C2"),
]
ACCOUNTS = [account(), account(""), account(""), account("A2"), account("A2", "nobody")]
SOURCE_TRANSACTIONS = [
    transaction("clean", transaction_type=" debit ", location=None),
    transaction("quoted", amount='"12.50"', currency="R"),
    transaction("exact", amount="1234567890123456.78"),
    transaction("day first", transaction_date="09/02/2021"),
    transaction("epoch", transaction_date=1612828800),
    transaction("numeric currency", currency=710),
    transaction("twice", transaction_time="10:00:02"),
    transaction("twice", transaction_time="10:00:00"),
    transaction(
        "bad winner", transaction_time="09:00:00", amount='"n/a"', currency="USD"
    ),
    transaction("bad winner"),
    transaction("no time", transaction_time=None),
    transaction("no such day", transaction_date="31/02/2021"),
    transaction("refund", transaction_type="REFUND"),
    transaction("ownerless", "A2"),
    '{"transaction_id": "cut sho',
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("batch")
    batch_warehouse = create_warehouse_with_text_sources(
        spark, folder, CUSTOMERS, ACCOUNTS, SOURCE_TRANSACTIONS
    )
    run_batch(batch_warehouse)
    return batch_warehouse


def test_repairable_records_load_into_fact_table_with_dq_flag(warehouse):
    fact_df = warehouse.gold.read(model.FACT_TRANSACTIONS)
    default_ts = datetime(2025, 3, 10, 10)
    repaired_ts = datetime(2021, 2, 9, 10)
    amount = Decimal("12.50")
    assert collect_by_key(
        fact_df, "transaction_id", "dq_flag", "transaction_timestamp", "amount"
    ) == {
        "clean": (None, default_ts, amount),
        "quoted": ("TYPE_MISMATCH", default_ts, amount),
        "exact": (None, default_ts, Decimal("1234567890123456.78")),
        "day first": ("DATE_FORMAT", repaired_ts, amount),
        "epoch": ("DATE_FORMAT", repaired_ts, amount),
        "numeric currency": ("CURRENCY_VARIANT", default_ts, amount),
        "twice": ("DUPLICATE_DEDUPED", default_ts, amount),
    }


def test_rejected_records_are_quarantined_with_raw_content(warehouse):
    quarantine_df = warehouse.bronze.read(model.QUARANTINE)
    assert to_multiset(
        quarantine_df.select("record_key", "reasons", "handling_action")
    ) == to_multiset(
        [
            ("C1", "duplicate_customers", "DEDUPLICATED_KEEP_LATEST"),
            (None, "null_customer_id", "EXCLUDED_NULL_PK"),
            (None, "null_account_id", "EXCLUDED_NULL_PK"),
            (None, "null_account_id", "EXCLUDED_NULL_PK"),
            ("A2", "duplicate_accounts", "DEDUPLICATED_KEEP_LATEST"),
            ("A2", "unlinked_accounts", "QUARANTINED"),
            ("twice", "duplicate_transactions", "DEDUPLICATED_KEEP_FIRST"),
            (
                "bad winner",
                "amount_cast_failed,unknown_currency",
                "EXCLUDED_CAST_FAILED",
            ),
            ("bad winner", "duplicate_transactions", "DEDUPLICATED_KEEP_FIRST"),
            ("no time", "missing_required", "QUARANTINED"),
            ("no such day", "unparseable_date", "QUARANTINED"),
            ("refund", "out_of_domain", "QUARANTINED"),
            ("ownerless", "orphaned_transactions", "QUARANTINED"),
            (None, "malformed_record", "QUARANTINED"),
        ]
    )
    raw_records = collect_by_key(
        quarantine_df.filter("source_table = 'transactions'"), "line_no", "raw_record"
    )
    assert json.loads(raw_records[9]) == {
        name: value
        for name, value in SOURCE_TRANSACTIONS[8].items()
        if value is not None
    } | {"metadata": {"retry_flag": False}}
    assert raw_records[15] == SOURCE_TRANSACTIONS[14]


def test_dq_report_contains_run_metadata_counts_and_issues(warehouse):
    report = json.loads(Path(warehouse.settings.report_path).read_text())
    assert (report["run_timestamp"], report["stage"]) == ("2026-01-01T00:00:00Z", "2")
    assert isinstance(report["execution_duration_seconds"], int)
    assert list(report["source_record_counts"].values()) == [4, 5, 15]
    assert list(report["gold_layer_record_counts"].values()) == [2, 1, 7]
    assert [report[f"{kind}_records"] for kind in ("total", "clean", "flagged")] == [
        7,
        2,
        5,
    ]
    assert all(issue["records_affected"] for issue in report["dq_issues"])
    assert {
        "source_table": "transactions",
        "issue_type": "duplicate_transactions",
        "records_affected": 2,
        "percentage_of_total": 13.33,
        "handling_action": "DEDUPLICATED_KEEP_FIRST",
        "records_in_output": 1,
    } in report["dq_issues"]


def test_warehouse_passes_reconciliation_and_schema_audits(warehouse):
    assert [
        row.balanced for row in reconciliation.row_balance(warehouse).collect()
    ] == [True] * 3
    assert (
        reconciliation.audit_gold_schemas(warehouse).filter("NOT passed").collect()
        == []
    )


def test_other_engines_can_read_gold(warehouse):
    parquet_glob = f"{warehouse.gold.path(model.FACT_TRANSACTIONS)}/*.parquet"
    result = duckdb.connect().execute(f"SELECT * FROM '{parquet_glob}'")
    assert [column[0] for column in result.description] == list(
        model.FACT_TRANSACTIONS.columns
    )
    assert len(result.fetchall()) == 7


def test_rerun_is_idempotent(warehouse):
    def snapshot_tables():
        tables = [*reconciliation.read_star_tables(warehouse).values()]
        return [
            to_multiset(df) for df in (*tables, warehouse.bronze.read(model.QUARANTINE))
        ]

    before = snapshot_tables()
    run_batch(warehouse)
    assert snapshot_tables() == before


def test_custom_rules_change_record_routing(spark, tmp_path):
    rules = yaml.safe_load(
        (resources.files("tallyloom") / "config/dq_rules.yaml").read_text()
    )
    flag_override = {"disposition": "flag", "handling_action": "KEPT"}
    rules["transactions"]["orphaned_transactions"] |= flag_override
    rules["accounts"]["unlinked_accounts"] |= flag_override
    rules["transactions"]["amount_type_mismatch"]["disposition"] = "quarantine"
    rules["currency"]["aliases"].append("Rand")
    rules["customers"]["odd_gender"] = rules["transactions"]["out_of_domain"] | {
        "allowed": {"gender": ["M", "F"]}
    }
    custom_warehouse = create_warehouse_with_text_sources(
        spark,
        tmp_path,
        [customer(), customer("C2", gender="?")],
        [account(), account("A2", "C2")],
        [
            transaction("rand", currency="RAND"),
            transaction("quoted", amount='"1"'),
            transaction("orphan", "A9"),
            transaction("ownerless", "A2"),
        ],
        rules=parse_rules(yaml.safe_dump(rules, sort_keys=False)),
        table_format="orc",
    )
    report = run_batch(custom_warehouse)

    star_tables = reconciliation.read_star_tables(custom_warehouse)
    columns = ("transaction_id", "account_sk", "customer_sk", "dq_flag")
    assert collect_by_key(star_tables["fact_transactions"], *columns) == {
        "rand": (1, 1, "CURRENCY_VARIANT"),
        "orphan": (-1, -1, "ORPHANED_ACCOUNT"),
        "ownerless": (2, -1, None),
    }
    assert (
        audits.audit_star_foreign_keys(star_tables).filter("NOT passed").collect() == []
    )
    assert all(
        row.balanced for row in reconciliation.row_balance(custom_warehouse).collect()
    )
    actions = {
        issue["issue_type"]: issue["handling_action"] for issue in report["dq_issues"]
    }
    assert (actions["orphaned_transactions"], actions["odd_gender"]) == (
        "KEPT",
        "QUARANTINED",
    )


@pytest.mark.parametrize(
    "issue_type, change, message",
    [
        ("duplicate_transactions", {"disposition": "flag"}, "extra copies"),
        ("missing_required", {"disposition": "flag"}, "without transaction_id"),
        ("out_of_domain", {"disposition": "drop"}, "unknown disposition"),
        ("out_of_domain", {"check": "guess"}, "unknown check"),
        ("unparseable_date", {"columns": []}, "no columns"),
        ("unparseable_date", {"columns": ["trasaction_date"]}, "unknown columns"),
        ("no_such_issue", {}, "No rule"),
    ],
)
def test_invalid_rules_are_rejected_before_processing(
    spark, tmp_path, issue_type, change, message
):
    with pytest.raises(ValueError, match=message):
        rules = default_rules().with_rule("transactions", issue_type, **change)
        create_warehouse_with_text_sources(spark, tmp_path, rules=rules).assessor(
            TRANSACTIONS
        )
