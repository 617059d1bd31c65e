"""Load transaction files incrementally, with the same result as a full rebuild.

The load updates the same tables that every other job reads. It uses bronze to track ingested
files, so it can continue from either a full run or an earlier incremental load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom import model
from tallyloom.functions.calendar import month_start
from tallyloom.functions.text import normalize_text
from tallyloom.operators.relational import create_literal_df
from tallyloom.plans.bronze import add_ingestion_timestamp
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.plans.silver import summarise_issues
from tallyloom.plans.warehouse import Warehouse
from tallyloom.sources.deliveries import POSITION_BITS
from tallyloom.sources.scratch import materialize

# Tracks the files of a load that has started but not yet completed.
_UNMERGED_FILES = model.Table("unmerged_files", {"file_name": "string"})

_KEY = TRANSACTIONS.key


def load_new_files(
    warehouse: Warehouse, candidate_files: DataFrame | None = None
) -> int:
    """Merge new files into bronze, silver and the quarantine, and return the file count.

    ``candidate_files`` optionally filters the source files by ``file_name``. All records for each
    id in the new files are re-evaluated, and the result replaces what was stored for that id. This
    is idempotent, so an interrupted load is completed by the next run.
    """
    spark, bronze = warehouse.spark, warehouse.bronze
    _recover_and_init_tables(warehouse)
    source = warehouse.settings.deliveries[TRANSACTIONS.name]
    history = bronze.read(model.BRONZE_TRANSACTIONS)
    candidate_files = (
        source.files(spark) if candidate_files is None else candidate_files
    ).select("file_name")
    new_files = materialize(
        candidate_files.subtract(history.select("file_name").distinct()), "new-files"
    )
    unmerged_files = bronze.append_new(_UNMERGED_FILES, new_files, "file_name")
    n_files = unmerged_files.count()
    if not n_files:
        return 0

    if not new_files.isEmpty():
        max_line_no = history.agg(F.max("line_no")).first()[0]
        file_index_offset = (
            0 if max_line_no is None else (max_line_no >> POSITION_BITS) + 1
        )
        records = source.records(
            spark, TRANSACTIONS.layout, new_files, file_index_offset
        )
        bronze_records = add_ingestion_timestamp(records, warehouse.settings.run_time)
        history = bronze.append(model.BRONZE_TRANSACTIONS, bronze_records)

    evaluator = warehouse.assessor(TRANSACTIONS)
    account_owners = warehouse.silver.read(model.ACCOUNT_CUSTOMER_LINK)
    evaluated = evaluator.assess(
        _find_merge_candidates(history, unmerged_files), account_owners
    )
    evaluated = materialize(evaluator.compact(evaluated), "load")
    _merge_quarantine(
        warehouse, evaluated.select("line_no"), evaluator.quarantined(evaluated)
    )
    _merge_silver(warehouse, evaluated, evaluator.loaded(evaluated))
    summarise_issues(warehouse)
    bronze.write(_UNMERGED_FILES, new_files.limit(0))
    return n_files


def _recover_and_init_tables(warehouse: Warehouse) -> None:
    """Complete any interrupted table swaps and create missing tables."""
    required_tables = {
        warehouse.bronze: (model.BRONZE_TRANSACTIONS, model.QUARANTINE),
        warehouse.silver: (model.SILVER_TRANSACTIONS,),
    }
    for layer, tables in required_tables.items():
        layer.swap.finish()
        for table in tables:
            if not layer.has(table):
                layer.write(
                    table, create_literal_df(warehouse.spark, [], table.columns)
                )


def _find_merge_candidates(history: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records in ``files`` and all others that share a normalized id with them.

    Matching reads only three columns. Full records are read from the lowest matching line onward.
    """
    ids = history.selectExpr(
        *model.LINEAGE_COLUMNS, f"{normalize_text(_KEY)} AS {_KEY}"
    )
    incoming_ids = materialize(ids.join(files, "file_name", "left_semi"), "arrivals")
    matching_lines = ids.join(incoming_ids, _KEY, "left_semi").select("line_no")
    candidate_lines = materialize(
        matching_lines.union(incoming_ids.select("line_no")).distinct(), "contenders"
    )
    min_line_no = lit(candidate_lines.agg(F.min("line_no")).first()[0])
    return history.filter(col("line_no") >= min_line_no).join(
        candidate_lines, "line_no", "left_semi"
    )


def _merge_quarantine(
    warehouse: Warehouse, lines: DataFrame, rejected: DataFrame
) -> None:
    """Set the quarantine rows for ``lines`` to ``rejected``, appending if no stored row changes."""
    bronze = warehouse.bronze
    partition = [TRANSACTIONS.name]
    existing = bronze.read(model.QUARANTINE, partition)
    previously_rejected = existing.join(lines, "line_no", "left_semi").select(
        *rejected.columns
    )
    if previously_rejected.subtract(rejected).isEmpty():
        bronze.append(
            model.QUARANTINE, rejected.join(previously_rejected, "line_no", "left_anti")
        )
    else:
        retained = existing.join(lines, "line_no", "left_anti")
        bronze.replace_partitions(
            model.QUARANTINE, partition, retained.unionByName(rejected)
        )


def _merge_silver(
    warehouse: Warehouse, evaluated: DataFrame, accepted: DataFrame
) -> None:
    """Overwrite the affected month partitions. Only an accepted record supersedes a live event."""
    silver = warehouse.silver
    merge_keys = evaluated.filter("NOT is_extra_copy").selectExpr(
        f"{_KEY} AS won", "excluded"
    )
    is_superseded = expr(f"{_KEY} = won AND (origin = 'batch' OR NOT excluded)")
    superseded = silver.read(model.SILVER_TRANSACTIONS).join(
        merge_keys, is_superseded, "left_semi"
    )
    affected_months = superseded.unionByName(accepted).select(month_start()).distinct()
    if months := [month for (month,) in affected_months.collect()]:
        retained = silver.read(model.SILVER_TRANSACTIONS, months).join(
            merge_keys, is_superseded, "left_anti"
        )
        silver.replace_partitions(
            model.SILVER_TRANSACTIONS, months, retained.unionByName(accepted)
        )
