"""Tests for table maintenance: out-of-order updates, idempotency and failure recovery."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyloom import model
from tallyloom.plans import account_updates, gold, history, monthly_fact, reconciliation
from tallyloom.plans.bronze import delivered, load_bronze, add_ingestion_timestamp
from tallyloom.plans.entities import ACCOUNTS, TRANSACTIONS
from tallyloom.plans.incremental import load_new_files
from tallyloom.plans.quarantine import get_unreleased_rows, release_orphans
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality import audits
from tallyloom.queries.archive import load_rules_with_orphans_flagged
from tallyloom.sources.deliveries import SourceExtract
from tallyloom.sources.layers import Layer, conform_to_table
from tests.support import (
    RUN_TIME,
    account,
    to_multiset,
    collect_by_key,
    customer,
    get_query_plan,
    create_warehouse_with_text_sources,
    transaction,
    write_csv,
    write_jsonl,
)


def create_accounts_extract(spark, directory: Path, day: int, *accounts: dict):
    rows = [{"extract_date": f"2026-01-{day:02d}"} | row for row in accounts]
    extract = SourceExtract(write_csv(directory / f"extract-{day}.csv", rows))
    extract_df = extract.records(spark, account_updates.ACCOUNT_UPDATES.layout)
    return add_ingestion_timestamp(extract_df, RUN_TIME)


def test_stale_or_replayed_extract_does_not_overwrite_newer_data(spark, tmp_path):
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, accounts=[account(), account("A2")]
    )
    build_silver(warehouse, delivered, through=ACCOUNTS)
    older_df = create_accounts_extract(
        spark, tmp_path, 2, account(current_balance="2"), account("A3"), account(None)
    )
    newer_df = create_accounts_extract(
        spark, tmp_path, 3, account(" A1", current_balance=None), account("A2", "no")
    )
    for extract_df in (newer_df, older_df, newer_df, older_df):
        merged_df = account_updates.merge_account_updates(warehouse, extract_df)

    assert collect_by_key(
        merged_df, "account_id", "current_balance", "extract_date"
    ) == {
        "A1": (None, date(2026, 1, 3)),
        "A2": (Decimal(100), None),
        "A3": (Decimal(100), date(2026, 1, 2)),
    }
    assert warehouse.silver.read(model.ACCOUNT_CUSTOMER_LINK).count() == 3
    quarantined_df = get_unreleased_rows(
        warehouse, account_updates.ACCOUNT_UPDATES
    ).select("reasons")
    assert to_multiset(quarantined_df) == to_multiset(
        [("null_account_id",), ("unlinked_accounts",)]
    )


def test_account_surrogate_keys_are_append_only(spark, tmp_path):
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, accounts=[account("M")]
    )
    build_silver(warehouse, delivered, through=ACCOUNTS)
    gold.publish_dim_accounts(warehouse, warehouse.silver.read(model.SILVER_ACCOUNTS))
    customers_df = warehouse.silver.read(model.SILVER_CUSTOMERS)
    for day, account_ids in ((3, "ZMB"), (2, "AZ")):
        extract_df = create_accounts_extract(
            spark, tmp_path, day, *map(account, account_ids)
        )
        updates_df = account_updates.get_valid_updates(
            extract_df, customers_df, warehouse.settings.rules
        )
        keys_df = account_updates.extend_account_keys(warehouse, updates_df)
    assert collect_by_key(keys_df, "account_id", "account_sk") == {
        "M": 1,
        "B": 2,
        "Z": 3,
        "A": 4,
    }


def test_dimension_surrogate_keys_are_stable_until_full_rebuild(spark, tmp_path):
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, accounts=[account("M")]
    )
    build_silver(warehouse, delivered, through=ACCOUNTS)
    accounts_df = warehouse.silver.read(model.SILVER_ACCOUNTS)
    for day, new_account_id, expected in (
        (2, "B", {"M": 1, "B": 2}),
        (3, "A", {"B": 1, "M": 2, "A": 3}),
    ):
        gold.publish_dim_accounts(warehouse, accounts_df)
        extract_df = create_accounts_extract(
            spark, tmp_path, day, account(new_account_id)
        )
        accounts_df = account_updates.merge_account_updates(warehouse, extract_df)
        dimension_df = account_updates.refresh_dim_accounts(warehouse, accounts_df)
        assert collect_by_key(dimension_df, "account_id", "account_sk") == expected


def test_orphans_are_released_once(spark, tmp_path):
    orphans = [
        transaction("T1", "A2"),
        transaction(" T1", "A2 ", transaction_time="11:00:00"),
        transaction("T2", "A2", currency="USD"),
        transaction("T3", "A3"),
    ]
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, transactions=orphans
    )
    build_silver(warehouse, delivered)
    account_updates.merge_account_updates(
        warehouse, create_accounts_extract(spark, tmp_path, 2, account(" A2 "))
    )

    assert [release_orphans(warehouse).count() for _ in range(2)] == [1, 0]
    silver_df = warehouse.silver.read(model.SILVER_TRANSACTIONS)
    assert collect_by_key(
        silver_df, "transaction_id", "dq_flag", "customer_id", "latitude"
    ) == {"T1": ("DUPLICATE_DEDUPED", "C1", -26.5)}
    assert set(
        collect_by_key(
            get_unreleased_rows(warehouse, TRANSACTIONS), "line_no", "reasons"
        )
    ) == {2, 3, 4}
    assert (
        warehouse.bronze.read(model.QUARANTINE).filter("outcome = 'released'").count()
        == 1
    )


def test_merge_events_is_idempotent(spark, tmp_path):
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, transactions=map(transaction, ["a", "b", "c"])
    )
    build_silver(warehouse, delivered)
    template_df = warehouse.silver.read(model.SILVER_TRANSACTIONS).filter(
        "transaction_id = 'a'"
    )
    variants_df = template_df.selectExpr(
        "* EXCEPT (transaction_id, amount)",
        "stack(3, 'b', '12.50', 'c', '99.00', 'd', '1.00') AS (transaction_id, amount)",
    )
    events_df = conform_to_table(
        variants_df, model.SILVER_TRANSACTIONS, {"origin": "'stream'"}
    )
    for _ in range(2):
        merged_df = history.compare_with_feed(
            history.merge_events(warehouse, events_df), events_df
        )
        assert collect_by_key(
            merged_df, "transaction_id", "origin", "disagrees", "amount"
        ) == {
            "a": ("batch", False, Decimal("12.50")),
            "b": ("both", False, Decimal("12.50")),
            "c": ("both", True, Decimal("12.50")),
            "d": ("stream", False, Decimal("1.00")),
        }


def test_incremental_loads_match_full_rebuild_after_failure(
    spark, tmp_path, monkeypatch
):
    early = {"transaction_time": "09:00:00"}
    late = {"transaction_time": "11:00:00"}
    first_batch = [
        *map(transaction, ["replaced", "removed", "flagged", "tied", "alone"])
    ]
    first_batch += [
        transaction("stays out", currency="USD"),
        transaction("let in", currency="USD"),
    ]
    second_batch = [
        transaction("replaced", amount="2", **early),
        transaction("removed", currency="USD", **early),
        transaction(" flagged ", amount="2", **late),
        transaction("tied", amount="2"),
        transaction("stays out ", **late),
        transaction("let in", **early),
        "made-up broken line",
    ]
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, transactions=first_batch
    )
    landing_dir = Path(warehouse.settings.deliveries["transactions"].path)
    build_silver(warehouse, delivered, through=ACCOUNTS)
    assert load_new_files(warehouse) == 1
    original_replace_partitions = Layer.replace_partitions

    def fail_on_silver_write(layer, table, *args):
        if table is model.SILVER_TRANSACTIONS:
            raise OSError("storage is down")
        original_replace_partitions(layer, table, *args)

    write_jsonl(landing_dir / "0002.jsonl", second_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Layer, "replace_partitions", fail_on_silver_write)
        load_new_files(warehouse)
    backdated_record = transaction(
        "replaced", amount="3", transaction_date="2025-02-01"
    )
    write_jsonl(landing_dir / "0003.jsonl", [backdated_record])
    assert [load_new_files(warehouse), load_new_files(warehouse)] == [2, 0]

    def snapshot_tables():
        silver_dfs = map(
            warehouse.silver.read, (model.SILVER_TRANSACTIONS, model.ISSUE_SUMMARY)
        )
        bronze_dfs = map(
            warehouse.bronze.read, (model.BRONZE_TRANSACTIONS, model.QUARANTINE)
        )
        return [to_multiset(df) for df in (*silver_dfs, *bronze_dfs)]

    incremental_snapshot = snapshot_tables()
    load_bronze(warehouse)
    build_silver(warehouse)
    assert incremental_snapshot == snapshot_tables()
    assert incremental_snapshot[0].total() == 5


def test_daily_extracts_update_star_schema_and_preserve_surrogate_keys(spark, tmp_path):
    transactions = [transaction("old", "M"), transaction("waiting", "A")]
    customers = [customer(), customer("C2")]
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, customers, [account("M")], transactions
    )
    build_silver(warehouse, delivered)
    gold.build_gold(warehouse)
    original_key = warehouse.gold.read(model.FACT_TRANSACTIONS).first().transaction_sk
    updates_df = create_accounts_extract(
        spark, tmp_path, 2, account(" M ", "C2"), account("A")
    )
    for _ in range(2):
        account_updates.apply_daily_extracts(warehouse, updates_df)
        fact_df = warehouse.gold.read(model.FACT_TRANSACTIONS)
        keys = collect_by_key(fact_df, "transaction_id", "account_sk", "customer_sk")
        assert keys == {"old": (1, 2), "waiting": (2, 1)}
        assert (
            collect_by_key(fact_df, "transaction_sk", "transaction_id")[original_key]
            == "old"
        )


def test_published_keys_are_stable_and_hash_collisions_get_fallback_keys(spark):
    ids_df = spark.sql("VALUES ('spare'), ('new'), ('plain') AS (transaction_id)")
    hashes = collect_by_key(
        gold.add_transaction_keys(ids_df), "transaction_id", "transaction_sk"
    )
    rows = [("spare", -7), ("other", hashes["new"])]
    published_df = spark.createDataFrame(
        rows, "transaction_id string, transaction_sk long"
    )
    keyed_df = gold.add_stable_transaction_keys(ids_df, published_df, published_df)
    keys = collect_by_key(keyed_df, "transaction_id", "transaction_sk")
    assert (keys["spare"], keys["plain"]) == (-7, hashes["plain"]) and keys["new"] < 0


def test_month_refresh_does_not_read_or_rewrite_other_partitions(spark, tmp_path):
    transactions = [
        transaction(f"{account_id} {day}", account_id, transaction_date=day)
        for account_id in ("A1", "unknown")
        for day in ("2025-02-28", "2025-03-01")
    ]
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, transactions=transactions
    )
    build_silver(warehouse, delivered)
    gold.build_gold(warehouse)
    monthly_fact.publish_monthly_fact(
        warehouse, warehouse.silver.read(model.SILVER_TRANSACTIONS)
    )
    february_dir = (
        Path(warehouse.gold.path(model.MONTHLY_FACT)) / "month_start=2025-02-01"
    )
    mtimes_before = {file: file.stat().st_mtime_ns for file in february_dir.iterdir()}

    lenient_warehouse = Warehouse(
        spark, replace(warehouse.settings, rules=load_rules_with_orphans_flagged())
    )
    build_silver(lenient_warehouse, delivered)
    silver_dir = Path(lenient_warehouse.silver.path(model.SILVER_TRANSACTIONS))
    for file in silver_dir.glob("month_start=2025-02-01/*.parquet"):
        file.write_text("spoilt on purpose: reading this would fail")
    plan = get_query_plan(
        monthly_fact.build_fact_for_month(lenient_warehouse, date(2025, 3, 1)),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*month_start.* = 2025-03-01", plan)
    for _ in range(2):
        fact_df = monthly_fact.refresh_month(lenient_warehouse, date(2025, 3, 15))
    assert collect_by_key(fact_df, "transaction_id", "account_sk") == {
        "A1 2025-02-28": 1,
        "A1 2025-03-01": 1,
        "unknown 2025-03-01": -1,
    }
    assert {
        file: file.stat().st_mtime_ns for file in february_dir.iterdir()
    } == mtimes_before
    star_tables = reconciliation.read_star_tables(lenient_warehouse) | {
        "fact_transactions": fact_df
    }
    for audit_df in (
        audits.audit_star_keys(star_tables),
        audits.audit_star_foreign_keys(star_tables),
    ):
        assert audit_df.filter("NOT passed").collect() == []
