"""Silver layer: typed, deduplicated and linked tables. Excluded rows are quarantined."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyloom import model
from tallyloom.functions.calendar import month_start
from tallyloom.operators.packed import packed_lookup
from tallyloom.operators.relational import fits_in_broadcast, spread_lookup, union_all
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from tallyloom.plans.quarantine import get_unreleased_rows
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.summary import issue_summary
from tallyloom.session import MAX_CONCURRENT_WRITERS, background
from tallyloom.sources.files import StoragePath
from tallyloom.sources.scratch import materialize, scratch_path

RecordReader = Callable[[Warehouse, Entity], DataFrame]

# Each task writes one file per month in its input, so it needs enough data to avoid small files.
_BYTES_PER_WRITER = 64 << 20

# The staging table assigns months round-robin to a few write groups (its ``lane`` partitions).
# One writer is reserved for excluded rows.
_WRITE_GROUPS = MAX_CONCURRENT_WRITERS - 1
_MONTH_INDEX_SQL = "nvl(year(transaction_date) * 12 + month(transaction_date), 0)"

# A month is rare if it has at most 1/N of all rows, as is typical of mistyped dates.
_RARE_SHARE_DIVISOR = 1000


def stored_bronze(warehouse: Warehouse, entity: Entity) -> DataFrame:
    return warehouse.bronze.read(entity.bronze)


def build_account_owners(accounts: DataFrame) -> DataFrame:
    """Build the link table mapping each silver account to its customer."""
    return accounts.select("account_id", col("customer_ref").alias("customer_id"))


def by_month(transactions: DataFrame) -> DataFrame:
    """Rebalance transactions by month for writing: one task per small month, many per large one."""
    return transactions.select("*", month_start()).hint("rebalance", "month_start")


def build_silver(
    warehouse: Warehouse,
    read: RecordReader = stored_bronze,
    through: Entity = TRANSACTIONS,
) -> None:
    """Overwrite the silver tables, the quarantine and the issue summary.

    Customers, accounts and transactions are processed in that order. Each is validated against its
    parent's loaded rows, so exclusions cascade. ``through`` is the last entity to process.

    Duplicates are resolved on a narrow projection and looked up by line number. Full records are
    shuffled at most once: for a join that cannot be broadcast, or otherwise to partition by month.
    Rules are evaluated once, into a staging table partitioned by exclusion status. Silver, the
    quarantine and the summary are all derived from that table.
    """
    entities = ENTITIES[: ENTITIES.index(through) + 1]
    parents = None
    can_broadcast_parents = True
    rule_results = []
    with background(warehouse.spark) as submit:
        dedup_futures = [
            submit(partial(_read_and_resolve_duplicates, warehouse, entity, read))
            for entity in entities
        ]
        for entity, future in zip(entities, dedup_futures, strict=True):
            records, resolved_df = future.result()
            needs_rebalance = (
                entity is TRANSACTIONS
                and can_broadcast_parents
                and resolved_df is not None
            )
            use_write_groups = entity is TRANSACTIONS and not needs_rebalance
            routed_df, size_bytes = _assess_and_materialize(
                warehouse,
                entity,
                records,
                resolved_df,
                parents,
                can_broadcast_parents,
                use_write_groups,
            )
            loaded, excluded = routed_df.filter("NOT excluded"), routed_df.filter(
                "excluded"
            )
            n_writers = math.ceil((size_bytes + 1) / _BYTES_PER_WRITER)
            if use_write_groups:
                partitioned_df = _split_by_write_group(loaded, n_writers)
            else:
                partitioned_df = (
                    by_month(loaded) if needs_rebalance else loaded.coalesce(n_writers)
                )
            submit(partial(warehouse.silver.write, entity.silver, partitioned_df))
            write_quarantine = partial(
                warehouse.bronze.replace_partitions, model.QUARANTINE
            )
            submit(
                partial(write_quarantine, [entity.name], excluded.coalesce(n_writers))
            )
            rule_results.append(_select_rule_results(entity, routed_df, "excluded"))
            if entity is CUSTOMERS:
                parents = loaded
            elif entity is ACCOUNTS:
                account_owners = build_account_owners(loaded)
                submit(
                    partial(
                        warehouse.silver.write,
                        model.ACCOUNT_CUSTOMER_LINK,
                        account_owners,
                    )
                )
                can_broadcast_parents = fits_in_broadcast(account_owners)
                parents = (
                    broadcast(account_owners)
                    if can_broadcast_parents
                    else account_owners
                )
        summary = issue_summary(union_all(rule_results), warehouse.settings.rules)
        warehouse.silver.write(model.ISSUE_SUMMARY, summary)


def summarise_issues(warehouse: Warehouse) -> None:
    """Recompute the issue summary for batch transactions after a merge has changed them."""
    silver = warehouse.silver
    loaded = silver.read(model.SILVER_TRANSACTIONS).filter("origin = 'batch'")
    dfs_by_excluded = {
        "false": loaded,
        "true": get_unreleased_rows(warehouse, TRANSACTIONS),
    }
    rule_results = union_all(
        _select_rule_results(TRANSACTIONS, df, excluded)
        for excluded, df in dfs_by_excluded.items()
    )
    other_summaries = silver.read(model.ISSUE_SUMMARY).filter(
        col("source_table") != TRANSACTIONS.name
    )
    summary = issue_summary(rule_results, warehouse.settings.rules)
    silver.write(model.ISSUE_SUMMARY, other_summaries.unionByName(summary))


def _read_and_resolve_duplicates(
    warehouse: Warehouse, entity: Entity, read: RecordReader
) -> tuple[DataFrame, DataFrame | None]:
    records = read(warehouse, entity)
    return records, warehouse.assessor(entity).settle_copies(records)


def _assess_and_materialize(
    warehouse: Warehouse,
    entity: Entity,
    records: DataFrame,
    resolved_df: DataFrame | None,
    parents: DataFrame | None,
    can_broadcast_parents: bool,
    use_write_groups: bool,
) -> tuple[DataFrame, int]:
    """Write the assessed records to a staging table and return it with its size in bytes."""
    spark = warehouse.spark
    evaluator = warehouse.assessor(entity)
    if not can_broadcast_parents:
        evaluator = evaluator.spreading(records)
    if resolved_df is None:
        duplicate_flags = materialize(evaluator.marks(records), "marks")
        routed_df = evaluator.routed(
            evaluator.assess_by_marks(records, duplicate_flags, parents)
        )
    else:
        join_fn = spread_lookup if can_broadcast_parents else packed_lookup
        routed_df = evaluator.routed(
            evaluator.assess_settled(resolved_df, parents, join_fn)
        )
    if use_write_groups:
        routed_df = routed_df.withColumn(
            "lane", expr(f"IF(excluded, 0, pmod({_MONTH_INDEX_SQL}, {_WRITE_GROUPS}))")
        )
    path = scratch_path(spark, entity.name)
    routed_df.write.parquet(
        path, partitionBy=["excluded", "lane"] if use_write_groups else "excluded"
    )
    return (
        spark.read.schema(routed_df.schema).parquet(path),
        StoragePath(spark, path).size(),
    )


def _split_by_write_group(loaded: DataFrame, n_writers: int) -> DataFrame:
    """Partition staged transactions for writing without a shuffle or a sort that could spill.

    Each task reads one write group, filtered to as many months as it can write concurrently.
    A write group's rare months are batched together, and only they may need a sort. One row per
    month is collected to the driver.
    """
    month_counts = loaded.groupBy("lane", expr(_MONTH_INDEX_SQL)).count().collect()
    total_rows = sum(n for _, _, n in month_counts)
    batch_dfs = []
    for write_group in range(_WRITE_GROUPS):
        row_counts = {
            month: n for group_id, month, n in month_counts if group_id == write_group
        }
        rare_months = [
            month
            for month, n in row_counts.items()
            if n * _RARE_SHARE_DIVISOR <= total_rows
        ]
        month_batches = [
            *batched(sorted(row_counts.keys() - rare_months), MAX_CONCURRENT_WRITERS),
            rare_months,
        ]
        for months in filter(None, month_batches):
            batch_df = loaded.filter(
                f"lane = {write_group} AND {_MONTH_INDEX_SQL} IN ({', '.join(map(str, months))})"
            )
            # Request at least two partitions: Spark runs a union of single partitions as one task.
            batch_dfs.append(
                batch_df.coalesce(
                    max(2, math.ceil(n_writers * sum(row_counts.values()) / total_rows))
                )
            )
    return union_all(batch_dfs or [loaded])


def _select_rule_results(entity: Entity, df: DataFrame, excluded: str) -> DataFrame:
    source_sql = f"'{entity.name}' AS source_table"
    return df.selectExpr(source_sql, *model.DQ_COLUMNS, f"{excluded} AS excluded")
