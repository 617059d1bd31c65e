"""Audit logs for the streaming job: rejected events and processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tallyloom.functions.measures import signed_amount
from tallyloom.model import MONEY_TOTAL, Table
from tallyloom.streaming.admission import REJECTED_EVENTS
from tallyloom.streaming.view import LogView, MicroBatch


class RefusedEvents(LogView):
    """Log of every rejected event, with its rejection reason and raw content."""

    table = REJECTED_EVENTS

    def new_rows(self, batch: MicroBatch) -> DataFrame:
        return batch.refused()


class FileLog(LogView):
    """Log with one row per non-empty processed file, even if all its records were rejected."""

    table = Table(
        "processed_files",
        {
            "file_name": "string",
            "events": "bigint",
            "accepted": "bigint",
            "repaired": "bigint",
            "refused": "bigint",
            "accounts_touched": "bigint",
            "net_amount": MONEY_TOTAL,
        },
    )

    def new_rows(self, batch: MicroBatch) -> DataFrame:
        event_counts = batch.records.groupBy("file_name").agg(
            count_distinct("line_no").alias("events")
        )
        accepted_stats = batch.accepted.groupBy("file_name").agg(
            count("*").alias("accepted"),
            count("dq_flag").alias("repaired"),
            count_distinct("account_id").alias("accounts_touched"),
            F.sum(signed_amount(self.settings.signs)).alias("net_amount"),
        )
        file_stats = event_counts.join(accepted_stats, "file_name", "left").fillna(0)
        return file_stats.withColumn("refused", expr("events - accepted"))
