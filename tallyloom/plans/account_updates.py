"""Daily account extracts: silver upserts, surrogate key assignment and status history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyloom import model
from tallyloom.operators.dedup import dedup_latest
from tallyloom.operators.keys import add_sequence_key
from tallyloom.plans.assessment import RuleEvaluator
from tallyloom.plans.entities import ACCOUNTS
from tallyloom.plans.gold import (
    fact_transactions,
    publish_dimension,
    derive_account_attributes,
    add_stable_transaction_keys,
    map_orphan_owners_to_unknown,
)
from tallyloom.plans.quarantine import release_orphans
from tallyloom.plans.silver import build_account_owners
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.checks import raw
from tallyloom.quality.rules import RuleConfig
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import SourceLayout
from tallyloom.sources.scratch import materialize

# Each row of a daily extract is a full snapshot of one account as of its extract_date.
ACCOUNT_UPDATES = replace(
    ACCOUNTS,
    name="account_updates",
    layout=SourceLayout({"extract_date": "date", **model.ACCOUNT_FIELDS}, is_csv=True),
    details={"extract_date": raw("extract_date")},
)

ACCOUNT_KEYS = model.Table(
    "account_keys", {"account_id": "string", "account_sk": "bigint", "added_on": "date"}
)


def _assessor(rule_config: RuleConfig) -> RuleEvaluator:
    return RuleEvaluator(
        ACCOUNT_UPDATES, rule_config, rule_config.sources[ACCOUNTS.name]
    )


def get_valid_updates(
    records: DataFrame, customers: DataFrame, rule_config: RuleConfig
) -> DataFrame:
    """Return the updates the account rules accept, in the silver schema and not deduplicated."""
    evaluator = _assessor(rule_config)
    return evaluator.loaded(evaluator.assess_singly(records, customers))


def merge_account_updates(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert extracts into the silver accounts and the link table, and return the accounts.

    Each row stores its extract date and the latest snapshot is kept, so the merge is idempotent
    and extracts can be applied in any order. Rejected rows are quarantined.
    """
    silver = warehouse.silver
    silver.swap.finish()
    evaluator = _assessor(warehouse.settings.rules)
    evaluated = evaluator.assess_singly(records, silver.read(model.SILVER_CUSTOMERS))
    updates = materialize(_newest(evaluator.loaded(evaluated)), "account-updates")
    existing = silver.read(model.SILVER_ACCOUNTS)

    merge_candidates = existing.join(updates, "account_id", "left_semi").unionByName(
        updates
    )
    merged = existing.join(updates, "account_id", "left_anti").unionByName(
        _newest(merge_candidates)
    )

    def write_accounts() -> None:
        accounts = silver.write(model.SILVER_ACCOUNTS, merged)
        silver.write(model.ACCOUNT_CUSTOMER_LINK, build_account_owners(accounts))

    def write_quarantine() -> None:
        dedup_keys = ["source_table", "line_no", "raw_record"]
        warehouse.bronze.append_new(
            model.QUARANTINE, evaluator.quarantined(evaluated), *dedup_keys
        )

    run_concurrently(warehouse.spark, write_accounts, write_quarantine)
    return silver.read(model.SILVER_ACCOUNTS)


def _newest(snapshots: DataFrame) -> DataFrame:
    return dedup_latest(snapshots, ["account_id"], ["extract_date", "line_no"])


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each account in ``after`` with a ``change_kind``: inserted, updated or unchanged."""
    state = struct(*model.ACCOUNT_FIELDS)
    change_kind = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == state, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("account_id", state.alias("earlier")), "account_id", "left"
    )
    return joined.select(
        *model.ACCOUNT_FIELDS, "extract_date", change_kind.alias("change_kind")
    )


def extend_account_keys(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Assign surrogate keys to new accounts in ``updates`` and return the full key table.

    Existing keys never change, so stored facts stay valid. New accounts are numbered by first
    extract date, then by id. The table is seeded from the account dimension, and reseeded after
    a full rebuild has renumbered that dimension.
    """
    gold = warehouse.gold
    gold.swap.finish()
    dimension_keys = gold.read(model.DIM_ACCOUNTS).select("account_id", "account_sk")
    is_in_sync = gold.has(ACCOUNT_KEYS) and (
        dimension_keys.join(
            gold.read(ACCOUNT_KEYS), dimension_keys.columns, "left_anti"
        ).isEmpty()
    )
    if not is_in_sync:
        gold.write(ACCOUNT_KEYS, dimension_keys.withColumn("added_on", lit(None)))
    existing_keys = gold.read(ACCOUNT_KEYS)
    max_key = existing_keys.agg(greatest(F.max("account_sk"), lit(0))).first()[0]
    new_accounts = (
        updates.groupBy("account_id")
        .agg(F.min("extract_date").alias("added_on"))
        .join(existing_keys, "account_id", "left_anti")
    )
    new_keys = add_sequence_key(
        new_accounts, "account_sk", ["added_on", "account_id"], after=max_key
    )
    return gold.append(ACCOUNT_KEYS, new_keys)


def refresh_dim_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Publish merged silver accounts as the dimension, preserving existing surrogate keys."""
    account_keys = extend_account_keys(warehouse, accounts)
    with_owners = map_orphan_owners_to_unknown(
        accounts, warehouse.silver.read(model.SILVER_CUSTOMERS)
    )
    dimension = derive_account_attributes(with_owners).join(account_keys, "account_id")
    return publish_dimension(warehouse, model.DIM_ACCOUNTS, dimension)


def refresh_star(warehouse: Warehouse) -> None:
    """Refresh the account dimension and the fact table from silver, preserving surrogate keys.

    The dimension only gains keys and is published first, so referential integrity always holds.
    """
    gold, silver = warehouse.gold, warehouse.silver
    accounts = refresh_dim_accounts(warehouse, silver.read(model.SILVER_ACCOUNTS))
    published = gold.read(model.FACT_TRANSACTIONS)
    keyed_transactions = add_stable_transaction_keys(
        silver.read(model.SILVER_TRANSACTIONS), published, published
    )
    fact = fact_transactions(
        keyed_transactions, accounts, gold.read(model.DIM_CUSTOMERS)
    )
    gold.write(model.FACT_TRANSACTIONS, fact)


def apply_daily_extracts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge extracts, release the orphans they resolve, and refresh the star schema if it exists.

    Returns the transactions released from quarantine. Reapplying the same extracts is a no-op.
    """
    merge_account_updates(warehouse, records)
    released = release_orphans(warehouse)
    warehouse.gold.swap.finish()
    if warehouse.gold.has(model.FACT_TRANSACTIONS):
        # Keys are ordered by each account's first extract date, but silver keeps only the latest.
        customers = warehouse.silver.read(model.SILVER_CUSTOMERS)
        extend_account_keys(
            warehouse, get_valid_updates(records, customers, warehouse.settings.rules)
        )
        refresh_star(warehouse)
    return released


def build_status_history(
    accounts: DataFrame, updates: DataFrame, full_extract_date: date
) -> DataFrame:
    """Build an SCD Type 2 history of each account's status and tier.

    Snapshots are first deduplicated to one per account per day, so each window partition is
    bounded by the number of days, however often the account was delivered.
    """
    tracked_columns = ["account_status", "product_tier"]
    initial_snapshot = accounts.select(
        "account_id", *tracked_columns, lit(full_extract_date).alias("extract_date")
    ).withColumn("line_no", lit(None))
    daily_snapshots = dedup_latest(
        updates.select(*initial_snapshot.columns).unionByName(initial_snapshot),
        ["account_id", "extract_date"],
        ["line_no"],
    )
    account_window = Window.partitionBy("account_id").orderBy("extract_date")
    state = struct(*tracked_columns)
    valid_to = lead("extract_date").over(account_window)
    return (
        daily_snapshots.withColumn(
            "changed", ~lag(state).over(account_window).eqNullSafe(state)
        )
        .filter("changed")
        .select(
            "account_id",
            row_number().over(account_window).alias("version_no"),
            *tracked_columns,
            col("extract_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
