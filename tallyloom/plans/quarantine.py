"""Read quarantined rows and release orphan transactions once their account exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from tallyloom import model
from tallyloom.operators.packed import packed_lookup
from tallyloom.operators.relational import fits_in_broadcast
from tallyloom.plans.entities import TRANSACTIONS, Entity
from tallyloom.plans.warehouse import Warehouse
from tallyloom.sources.scratch import materialize

# The quarantine is a log: a release appends a second row for the same line with this outcome.
RELEASED = "released"


def get_unreleased_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return an entity's quarantined rows that have not been released."""
    quarantine_df = warehouse.bronze.read(model.QUARANTINE).filter(
        col("source_table") == entity.name
    )
    releases = quarantine_df.filter(col("outcome") == RELEASED).select("line_no")
    return quarantine_df.join(releases, "line_no", "left_anti")


def restore_bronze_records(quarantine_df: DataFrame, entity: Entity) -> DataFrame:
    """Restore the original bronze columns of quarantined rows from ``raw_record``."""
    fields = from_json(
        expr("IF(malformed, NULL, raw_record)"), model.ddl(entity.layout.fields)
    )
    raw_line = expr("IF(malformed, raw_record, NULL)")
    restored_df = quarantine_df.withColumns({"_fields": fields, "raw_line": raw_line})
    return restored_df.select(
        *quarantine_df.drop("issues").columns, "_fields.*", "raw_line"
    )


def release_orphans(warehouse: Warehouse) -> DataFrame:
    """Load transactions quarantined solely for a missing account that now exists in silver.

    Returns the released rows. They are inserted into silver, if not already present, before the
    release is logged, so a failure between the two writes or a rerun creates no duplicates.
    """
    evaluator = warehouse.assessor(TRANSACTIONS)
    silver = warehouse.silver
    orphan_issues = [
        rule.issue_type for rule in evaluator.rules if rule.check == "unknown_parent"
    ]
    candidates = get_unreleased_rows(warehouse, TRANSACTIONS).filter(
        col("reasons").isin(orphan_issues) & (col("outcome") == "quarantine")
    )
    records = restore_bronze_records(candidates, TRANSACTIONS).withColumn(
        "is_extra_copy", lit(False)
    )
    account_owners = silver.read(model.ACCOUNT_CUSTOMER_LINK)
    if fits_in_broadcast(account_owners):
        assessed_df = evaluator.assess_marked(records, account_owners)
    else:
        pruned_df = records.drop("raw_record", "record_key")
        assessed_df = evaluator.assess_settled(pruned_df, account_owners, packed_lookup)
    released_df = materialize(evaluator.loaded(assessed_df), "released")

    silver.append_new(model.SILVER_TRANSACTIONS, released_df, "transaction_id")
    releases = candidates.join(released_df, "line_no", "left_semi").withColumns(
        {
            "outcome": lit(RELEASED),
            "handling_action": lit("RELEASED"),
            "ingestion_timestamp": lit(warehouse.settings.run_time),
        }
    )
    warehouse.bronze.append(model.QUARANTINE, releases)
    return released_df
