"""The command line: ``python -m tallyloom --config settings.yaml <command>``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

import yaml

from tallyloom import model
from tallyloom.plans import account_updates, gold, history, monthly_fact, run, wide
from tallyloom.plans.bronze import load_bronze, add_ingestion_timestamp
from tallyloom.plans.entities import ACCOUNTS, CUSTOMERS
from tallyloom.plans.incremental import load_new_files
from tallyloom.plans.reconciliation import audit_warehouse
from tallyloom.plans.report import write_report
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.quality.audits import load_expectations
from tallyloom.session import build_session
from tallyloom.settings import load_settings, parse_run_time
from tallyloom.streaming.audit import audit_stream

EXIT_FAILED = 1
EXIT_AUDIT_FINDINGS = 3

log = logging.getLogger(__name__)


def _run_pipeline(warehouse: Warehouse) -> None:
    """Run bronze, silver, gold and the quality report, then the streaming job if configured."""
    run.run_all(warehouse)


def _run_bronze(warehouse: Warehouse) -> None:
    """Ingest the source files into the bronze layer."""
    load_bronze(warehouse)


def _silver(warehouse: Warehouse) -> None:
    """Build the silver and quarantine tables from the bronze layer."""
    build_silver(warehouse)


def _run_gold(warehouse: Warehouse) -> None:
    """Build the star schema from the silver layer and write the data quality report."""
    gold.build_gold(warehouse)
    write_report(warehouse)


def _run_wide(warehouse: Warehouse) -> None:
    """Build the wide star schema and its validity report from the bronze layer."""
    wide.build_wide_star(warehouse)
    raw_records = warehouse.bronze.read(model.BRONZE_TRANSACTIONS)
    validated_records = wide.validate_transactions(
        raw_records, warehouse.settings.rules
    )
    wide.write_validity_report(
        validated_records, f"{warehouse.gold.root}/wide_validity.json"
    )


def _run_stream(warehouse: Warehouse) -> None:
    """Run the streaming job that updates the serving tables."""
    run.build_stream_job(warehouse).run()


def _load_new_files(warehouse: Warehouse) -> None:
    """Incrementally merge new transaction files into silver and refresh the star schema."""
    for layer in (warehouse.silver, warehouse.gold):
        layer.swap.finish()
    if not warehouse.silver.has(model.ISSUE_SUMMARY):
        load_bronze(warehouse, (CUSTOMERS, ACCOUNTS))
        build_silver(warehouse, through=ACCOUNTS)
    log.info("Loaded %d new files", load_new_files(warehouse))
    if warehouse.gold.has(model.FACT_TRANSACTIONS):
        account_updates.refresh_star(warehouse)
    else:
        gold.build_gold(warehouse)
    write_report(warehouse)


def _merge_accounts(warehouse: Warehouse, path: str) -> None:
    """Upsert daily account extracts, release resolved orphans and refresh the star schema."""
    settings = warehouse.settings
    extract_source = replace(settings.deliveries[ACCOUNTS.name], path=path)
    raw_records = extract_source.records(
        warehouse.spark, account_updates.ACCOUNT_UPDATES.layout
    )
    timestamped_records = add_ingestion_timestamp(raw_records, settings.run_time)
    released_transactions = account_updates.apply_daily_extracts(
        warehouse, timestamped_records
    )
    log.info("Released %d transactions", released_transactions.count())


def _merge_events(warehouse: Warehouse) -> None:
    """Merge accepted stream events into the silver transactions table."""
    history.merge_events(warehouse, run.build_stream_job(warehouse).accepted.read())


def _run_monthly_fact(warehouse: Warehouse, only: str | None) -> None:
    """Write the month-partitioned fact table from silver, or rebuild --only one month (yyyy-MM)."""
    if only:
        monthly_fact.refresh_month(warehouse, date.fromisoformat(f"{only}-01"))
    else:
        monthly_fact.publish_monthly_fact(
            warehouse, warehouse.silver.read(model.SILVER_TRANSACTIONS)
        )


def _run_audit(warehouse: Warehouse, expectations: str | None) -> int:
    """Audit the warehouse tables and print the failed checks."""
    audits = audit_warehouse(warehouse, load_expectations(expectations))
    if warehouse.settings.stream is not None:
        audits["stream"] = audit_stream(run.build_stream_job(warehouse))
    failures = [
        (name, row)
        for name, df in audits.items()
        for row in df.filter("NOT passed").collect()
    ]
    for name, row in failures:
        print(name, *(f"{column}={value}" for column, value in row.asDict().items()))
    return EXIT_AUDIT_FINDINGS if failures else 0


def _run_sql(warehouse: Warehouse, statement: str, output: str | None) -> None:
    """Query the star schema and streaming tables. Show a preview, or write to a new --output path."""
    warehouse.gold.expose(*gold.STAR_TABLES)
    if warehouse.settings.stream is not None:
        for view in run.build_stream_job(warehouse).views.values():
            view.read().createOrReplaceTempView(view.table.name)
    result = warehouse.spark.sql(statement)
    if output:
        result.write.parquet(output)
    else:
        result.show(100, truncate=False)


def _superseded(warehouse: Warehouse) -> None:
    """List the directories of superseded table versions that can be deleted."""
    layers = (warehouse.bronze, warehouse.silver, warehouse.gold)
    paths = [path for layer in layers for path in layer.swap.superseded()]
    if warehouse.settings.stream is not None:
        paths += run.build_stream_job(warehouse).superseded()
    for path in paths:
        print(path)


# Maps each command name to its handler and argument names.
_COMMANDS: dict[str, tuple[Callable[..., int | None], Sequence[str]]] = {
    "run": (_run_pipeline, ()),
    "bronze": (_run_bronze, ()),
    "silver": (_silver, ()),
    "gold": (_run_gold, ()),
    "wide": (_run_wide, ()),
    "stream": (_run_stream, ()),
    "load-new-files": (_load_new_files, ()),
    "merge-accounts": (_merge_accounts, ("path",)),
    "merge-events": (_merge_events, ()),
    "by-month": (_run_monthly_fact, ("--only",)),
    "audit": (_run_audit, ("--expectations",)),
    "sql": (_run_sql, ("statement", "--output")),
    "superseded": (_superseded, ()),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom")
    env_config = os.environ.get("PIPELINE_CONFIG")
    parser.add_argument(
        "--config",
        default=env_config,
        required=not env_config,
        help="default: $PIPELINE_CONFIG",
    )
    parser.add_argument(
        "--run-time", type=parse_run_time, help="overrides the configured time"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    config_path, run_time, job = map(args.pop, ("config", "run_time", "job"))
    try:
        settings = load_settings(config_path)
    except (OSError, KeyError, TypeError, ValueError, yaml.YAMLError) as exc:
        parser.error(f"cannot use {config_path}: {type(exc).__name__}: {exc}")
    settings = replace(settings, run_time=run_time or settings.run_time)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return job(Warehouse(build_session(**settings.spark), settings), **args) or 0
    except Exception:
        log.exception("The command failed")
        return EXIT_FAILED
