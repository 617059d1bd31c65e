"""Pipeline entry points: the daily batch, optionally followed by the streaming job."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from tallyloom import model
from tallyloom.plans.bronze import load_bronze
from tallyloom.plans.gold import build_gold
from tallyloom.plans.report import write_report
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.logs import FileLog, RefusedEvents
from tallyloom.streaming.monitors import MONITORS
from tallyloom.streaming.serving import CurrentBalances, RecentTransactions
from tallyloom.streaming.view import View

STANDARD_VIEWS = (CurrentBalances, RecentTransactions, RefusedEvents, FileLog)

log = logging.getLogger(__name__)


def run_batch(warehouse: Warehouse) -> dict[str, Any]:
    """Process the source files through bronze, silver and gold, then write and return the report."""
    for step in (load_bronze, build_silver, build_gold):
        step(warehouse)
        log.info("Finished %s after %.0f s", step.__name__, warehouse.elapsed_seconds())
    return write_report(warehouse)


def build_stream_job(
    warehouse: Warehouse, views: Sequence[type[View]] = STANDARD_VIEWS
) -> StreamJob:
    """Build the job that applies the configured event stream to the stored silver accounts."""
    settings = warehouse.settings
    if settings.stream is None:
        raise ValueError("The settings have no streaming section")
    unknown_monitors = set(settings.stream.monitors) - set(MONITORS)
    if unknown_monitors:
        raise ValueError(
            f"No monitors {sorted(unknown_monitors)}; choose from {sorted(MONITORS)}"
        )
    accounts = warehouse.silver.read(model.SILVER_ACCOUNTS)
    views = [*views, *(MONITORS[name] for name in settings.stream.monitors)]
    stream_settings = replace(settings.stream, table_format=settings.table_format)
    return StreamJob(warehouse.spark, stream_settings, accounts, settings.rules, views)


def run_all(warehouse: Warehouse) -> None:
    """Run the batch, then the streaming job if one is configured. Any failure aborts the run."""
    run_batch(warehouse)
    if warehouse.settings.stream is not None:
        build_stream_job(warehouse).run()
