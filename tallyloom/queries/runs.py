"""End-to-end pipeline runs, with metrics computed from their output tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, count, count_distinct, lit

from tallyloom import model
from tallyloom.functions.measures import sum_counts, sum_money
from tallyloom.operators.relational import union_all
from tallyloom.plans import account_updates, gold
from tallyloom.plans.bronze import load_bronze
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from tallyloom.plans.reconciliation import read_star_tables
from tallyloom.plans.run import run_all, run_batch
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.queries.archive import Archive, load_rules_with_orphans_flagged
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import SourceFormat
from tallyloom.sources.layers import Layer
from tallyloom.sources.scratch import materialize
from tallyloom.streaming.serving import CurrentBalances, RecentTransactions

_INJECTED_FAILURE_MESSAGE = (
    "Recovery drill: the storage fails part-way through the write"
)

log = logging.getLogger(__name__)


def run_all_batch_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze, silver, gold, report and streaming jobs, and summarise the output tables."""
    archive = Archive(spark, folder)
    replay = archive.replay_feed()
    replay.land(len(replay.pending))
    run_all(archive.warehouse)
    return summarise_tables(archive.warehouse)


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and monetary total of each table in a completed run."""
    serving_layer = replace(warehouse.gold, root=warehouse.settings.stream.output_path)
    layers = {
        "bronze": (warehouse.bronze, [*(e.bronze for e in ENTITIES), model.QUARANTINE]),
        "silver": (
            warehouse.silver,
            [*(e.silver for e in ENTITIES), model.ACCOUNT_CUSTOMER_LINK],
        ),
        "gold": (warehouse.gold, gold.STAR_TABLES),
        "stream_gold": (
            serving_layer,
            [CurrentBalances.table, RecentTransactions.table],
        ),
    }
    stored_tables = [
        (name, t, layer.read(t))
        for name, (layer, tables) in layers.items()
        for t in tables
    ]

    def summarise_table(layer: str, table: model.Table, rows: DataFrame) -> DataFrame:
        money_columns = [
            c
            for c in ("amount", "current_balance")
            if table.columns.get(c) == model.MONEY
        ]
        total = (
            sum_money(money_columns[0])
            if money_columns
            else lit(None).cast(model.MONEY_TOTAL)
        )
        return rows.agg(
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            total.alias("total_money"),
        )

    return union_all(summarise_table(*entry) for entry in stored_tables)


def batch_files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily batch from raw text and return the fact table joined to its dimensions."""
    warehouse = Archive(spark, folder, SourceFormat.LINES).warehouse
    run_batch(warehouse)
    customers, accounts, fact = read_star_tables(warehouse).values()
    return (
        fact.join(
            accounts.select("account_sk", "account_id", "account_type"), "account_sk"
        )
        .join(customers.select("customer_sk", "customer_id", "age_band"), "customer_sk")
        .select(
            "transaction_id",
            "account_sk",
            "customer_sk",
            "account_id",
            "account_type",
            "customer_id",
            "age_band",
            "transaction_timestamp",
            "transaction_type",
            "merchant_subcategory",
            "amount",
            "currency",
            "province",
            "dq_flag",
        )
    )


def batch_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by interrupting the gold build, restarting it, then rerunning every layer.

    Each step creates a new ``Warehouse``, so the steps share state only through stored tables.
    """
    settings = Archive(spark, folder).settings

    def run_attempt(name: str, *jobs) -> DataFrame:
        for job in jobs:
            job(Warehouse(spark, settings))
        return materialize(_summarise_star_keys(Warehouse(spark, settings), name), name)

    restart_summary = run_attempt(
        "restarted", load_bronze, build_silver, _run_partial_gold, gold.build_gold
    )
    rerun_summary = run_attempt("repeated", load_bronze, build_silver, gold.build_gold)
    return restart_summary.unionByName(rerun_summary)


def _run_partial_gold(warehouse: Warehouse) -> None:
    gold.publish_dim_customers(warehouse, warehouse.silver.read(model.SILVER_CUSTOMERS))


def _summarise_star_keys(warehouse: Warehouse, attempt: str) -> DataFrame:
    checksum_columns = {"dim_customers": "customer_sk"}
    return union_all(
        df.agg(
            lit(attempt).alias("attempt"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
            sum_counts(checksum_columns.get(name, "account_sk")).alias("key_sum"),
        )
        for name, df in read_star_tables(warehouse).items()
    )


def replace_tables_keep_last_good(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by failing four table overwrites mid-write, then retrying them.

    Metrics come from reading each table's path directly: before the failure, after it, and after
    the retry.
    """
    old_archive = Archive(spark, folder)
    new_archive = Archive(spark, folder, rules=load_rules_with_orphans_flagged())
    current, replacement = run_concurrently(
        spark, old_archive.store_star, new_archive.store_star
    )
    account_updates.merge_account_updates(replacement, new_archive.update_records)
    tables = [(current.silver, replacement.silver, model.SILVER_ACCOUNTS)]
    tables += [(current.gold, replacement.gold, table) for table in gold.STAR_TABLES]

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics = union_all(
            _measure_stored_table(layer, table, phase) for layer, _, table in tables
        )
        return materialize(metrics, phase)

    snapshots = [snapshot_metrics("before")]
    for phase, write in (
        ("after_failure", _write_with_injected_failure),
        ("after_retry", Layer.write),
    ):
        for target, source, table in tables:
            write(target, table, source.read(table))
        snapshots.append(snapshot_metrics(phase))
    return union_all(snapshots)


def _write_with_injected_failure(
    layer: Layer, table: model.Table, rows: DataFrame
) -> None:
    """Simulate a mid-write failure by appending a final task that raises an error."""
    failing_predicate = assert_true(col("id") < 0, _INJECTED_FAILURE_MESSAGE).isNull()
    failing_df = layer.spark.range(1, numPartitions=1).filter(failing_predicate)
    try:
        layer.write(table, rows.unionByName(failing_df, allowMissingColumns=True))
    except PySparkException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
        log.warning(
            "Could not replace %s, which keeps its last good rows: %s",
            table.name,
            _INJECTED_FAILURE_MESSAGE,
        )


def _measure_stored_table(layer: Layer, table: model.Table, phase: str) -> DataFrame:
    df = layer.read_as_stored(table)
    money_column = next(
        (c for c in ("amount", "current_balance") if c in df.columns), lit(0)
    )
    return df.agg(
        lit(phase).alias("moment"),
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(df.columns[0]).alias("distinct_keys"),
        sum_money(money_column).alias("total_money"),
    )


def trace_fact_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source file and line of each published transaction, its account and its customer.

    Silver and gold are built a day after bronze to show that the bronze ingestion timestamps are
    preserved.
    """
    ingestion_warehouse = Archive(spark, folder, SourceFormat.LINES).warehouse
    load_bronze(ingestion_warehouse)
    next_day = ingestion_warehouse.settings.run_time + timedelta(days=1)
    warehouse = Warehouse(
        spark, replace(ingestion_warehouse.settings, run_time=next_day)
    )
    build_silver(warehouse)
    gold.build_gold(warehouse)
    _, accounts, fact = read_star_tables(warehouse).values()

    def read_lineage(entity: Entity, *extra_columns: str) -> DataFrame:
        prefix = entity.key.removesuffix("_id")
        return warehouse.silver.read(entity.silver).selectExpr(
            entity.key,
            f"file_name AS {prefix}_file",
            f"line_no AS {prefix}_line_no",
            f"ingestion_timestamp AS {prefix}_ingested_at",
            *extra_columns,
        )

    lineage_dfs = [
        read_lineage(TRANSACTIONS, "coordinates"),
        read_lineage(ACCOUNTS),
        read_lineage(CUSTOMERS),
    ]
    account_lineage = accounts.join(lineage_dfs[1], "account_id").join(
        lineage_dfs[2], "customer_id"
    )
    fact_lineage = fact.join(lineage_dfs[0], "transaction_id").join(
        account_lineage, "account_sk"
    )
    return fact_lineage.select(*(column for df in lineage_dfs for column in df.columns))
