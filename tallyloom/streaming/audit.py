"""Audit the tables written by the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyloom.functions.measures import coalesce_amount, signed_amount
from tallyloom.functions.text import literal
from tallyloom.model import MONEY
from tallyloom.operators.dedup import latest_n
from tallyloom.operators.relational import union_all
from tallyloom.quality.audits import SchemaContract, audit_schema
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.logs import FileLog, RefusedEvents
from tallyloom.streaming.serving import (
    RECENCY_ORDER,
    CurrentBalances,
    RecentTransactions,
)
from tallyloom.streaming.view import View

_NULLABLE_COLUMNS = {CurrentBalances: (), RecentTransactions: ("channel",)}


def audit_stream(job: StreamJob) -> DataFrame:
    """Validate the serving tables' schemas and reconcile each table against the event logs.

    The incrementally merged tables are compared with a full recomputation from all logged events.
    """
    events = job.accepted.read()
    balances = (
        events.groupBy("account_id")
        .agg(
            F.sum(signed_amount(job.settings.signs)).alias("change"),
            F.max("transaction_timestamp").alias("last_transaction_timestamp"),
        )
        .join(job.accounts, "account_id", "left")
        .withColumn(
            "current_balance", coalesce_amount("current_balance") + col("change")
        )
        .filter(col("current_balance").try_cast(MONEY).isNotNull())
        .select("account_id", "current_balance", "last_transaction_timestamp")
    )
    recent_events = latest_n(
        events, ["account_id"], RECENCY_ORDER, job.settings.recent_limit
    )
    logged_events = events.select("file_name").union(
        job.read(RefusedEvents).select("file_name")
    )
    expected = {
        CurrentBalances: balances,
        RecentTransactions: recent_events.select(
            "account_id", *RECENCY_ORDER, "amount"
        ),
        FileLog: logged_events.groupBy("file_name").agg(count("*").alias("events")),
    }
    schema_audits = (
        audit_schema(job.read(view), SchemaContract(view.table, nullable, domains={}))
        for view, nullable in _NULLABLE_COLUMNS.items()
    )
    return union_all(
        [
            *schema_audits,
            *(_count_mismatches(job, view, df) for view, df in expected.items()),
        ]
    )


def _count_mismatches(
    job: StreamJob, view: type[View], expected_df: DataFrame
) -> DataFrame:
    """Count the rows that are stored but not expected, or expected but not stored."""
    actual_df = job.read(view).select(*expected_df.columns, lit(1).alias("side"))
    return (
        actual_df.unionByName(expected_df.withColumn("side", lit(-1)))
        .groupBy(*expected_df.columns)
        .agg(F.abs(F.sum("side")).alias("surplus"))
        .selectExpr(
            f"{literal(view.table.name)} AS table_name",
            "'*' AS column_name",
            "'matches_events' AS check_name",
            "coalesce(sum(surplus), 0) AS violations",
        )
        .withColumn("passed", col("violations") == 0)
    )
