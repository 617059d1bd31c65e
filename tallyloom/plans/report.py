"""JSON data quality report for a run: source counts, detected issues and gold counts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tallyloom import model
from tallyloom.operators.relational import union_all
from tallyloom.plans.entities import ENTITIES
from tallyloom.plans.gold import STAR_TABLES
from tallyloom.plans.silver import RecordReader, stored_bronze
from tallyloom.plans.warehouse import Warehouse
from tallyloom.session import run_concurrently
from tallyloom.sources.files import Location, StoragePath

REPORT_FORMAT = "tallyloom/dq-report/v1"

_SUMMARY = ("total_records", "clean_records", "flagged_records")
_COUNT_SECTIONS = ("source_record_counts", "gold_layer_record_counts", "flag_counts")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named table in a single query."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def flag_counts(fact: DataFrame) -> DataFrame:
    """Return the ``record_count`` for each ``dq_flag``. Clean rows have a null flag."""
    return fact.groupBy("dq_flag").agg(count("*").alias("record_count"))


def build_report(
    warehouse: Warehouse, read: RecordReader = stored_bronze
) -> dict[str, Any]:
    """Build the report from the stored layers, collecting only one row per table, flag and issue."""
    sources = {f"{entity.name}_raw": read(warehouse, entity) for entity in ENTITIES}
    star_tables = {table.name: warehouse.gold.read(table) for table in STAR_TABLES}
    row_counts, counts_by_flag, issues = run_concurrently(
        warehouse.spark,
        lambda: dict(count_table_rows(sources | star_tables).collect()),
        lambda: dict(flag_counts(star_tables[model.FACT_TRANSACTIONS.name]).collect()),
        warehouse.silver.read(model.ISSUE_SUMMARY).collect,
    )
    clean_count = counts_by_flag.pop(None, 0)
    settings = warehouse.settings
    return {
        "$schema": REPORT_FORMAT,
        "run_timestamp": settings.run_time.astimezone(UTC).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        ),
        "stage": settings.stage,
        "source_record_counts": {name: row_counts[name] for name in sources},
        "dq_issues": [issue.asDict() for issue in sorted(issues)],
        "gold_layer_record_counts": {name: row_counts[name] for name in star_tables},
        "total_records": clean_count + sum(counts_by_flag.values()),
        "clean_records": clean_count,
        "flagged_records": sum(counts_by_flag.values()),
        "flag_counts": dict(sorted(counts_by_flag.items())),
        "execution_duration_seconds": round(warehouse.elapsed_seconds()),
    }


def write_json_document(
    spark: SparkSession, path: Location, document: Mapping[str, Any]
) -> None:
    """Write a report as a single JSON file, overwriting any existing file."""
    StoragePath(spark, path).write_text(
        json.dumps(document, indent=2, default=float) + "\n"
    )


def write_report(
    warehouse: Warehouse, read: RecordReader = stored_bronze
) -> dict[str, Any]:
    """Write the report to its configured path and return it."""
    report = build_report(warehouse, read)
    write_json_document(warehouse.spark, warehouse.settings.report_path, report)
    return report


def read_report_counts(spark: SparkSession, path: Location) -> DataFrame:
    """Read every count in a saved report as rows of ``section``, ``name`` and ``record_count``."""
    columns = {
        **dict.fromkeys(_COUNT_SECTIONS, "map<string,bigint>"),
        **dict.fromkeys(_SUMMARY, "bigint"),
        "dq_issues": "array<struct<source_table:string,issue_type:string,records_affected:bigint>>",
    }
    sections = spark.read.json(
        str(path), model.ddl(columns), multiLine=True
    ).selectExpr(
        *_COUNT_SECTIONS,
        f"map({', '.join(f'{name!r}, {name}' for name in _SUMMARY)}) AS summary",
        """map_from_entries(transform(dq_issues, issue ->
            (issue.source_table || '.' || issue.issue_type, issue.records_affected)
        )) AS dq_issues""",
    )
    return sections.unpivot([], None, "section", "counts").select(
        "section", explode("counts").alias("name", "record_count")
    )
