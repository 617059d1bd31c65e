"""Monitoring views for transaction volume, limit breaches, debit velocity and sessions.

None of them uses a watermark, because each must account for arbitrarily late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
)

from tallyloom.functions.calendar import seconds_between
from tallyloom.functions.measures import coalesce_amount, signed_amount
from tallyloom.model import MONEY, MONEY_TOTAL, Table
from tallyloom.operators.ordered import look_back, sum_before
from tallyloom.operators.relational import lookup
from tallyloom.streaming.admission import EVENT_ORDER
from tallyloom.streaming.serving import CurrentBalances, with_opening_balance
from tallyloom.streaming.view import LogView, MergedView, MicroBatch


def _explode_windows(events: DataFrame, window_duration: str, every: str) -> DataFrame:
    """Return one row per event and time window containing it, with a ``window_start`` column."""
    windowed = events.withColumn(
        "window", F.window("transaction_timestamp", window_duration, every)
    )
    return windowed.withColumn("window_start", col("window.start"))


class WindowVolume(MergedView):
    """Event counts and amounts per five-minute tumbling window, channel and transaction type."""

    table = Table(
        "window_volume",
        {
            "window_start": "timestamp",
            "channel": "string",
            "transaction_type": "string",
            "event_count": "bigint",
            "total_amount": MONEY_TOTAL,
            "largest_amount": MONEY,
        },
    )
    keys = ("window_start", "channel", "transaction_type")

    def summarise(self, events: DataFrame) -> DataFrame:
        grouped = _explode_windows(events, "5 minutes", every="5 minutes").groupBy(
            *self.keys
        )
        return grouped.agg(
            F.count("*").alias("event_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )

    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        grouped = prior_state.unionByName(summary).groupBy(*self.keys)
        return grouped.agg(
            F.sum("event_count").alias("event_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("largest_amount").alias("largest_amount"),
        )


class VelocityAlerts(MergedView):
    """Accounts whose debit count or total reaches a threshold in a ten-minute sliding window.

    Windows below the thresholds are kept in state so that late events can still trigger an alert.
    """

    table = Table(
        "velocity_windows",
        {
            "account_id": "string",
            "window_start": "timestamp",
            "debit_count": "bigint",
            "debit_amount": MONEY_TOTAL,
            "is_alert": "boolean",
        },
    )
    keys = ("account_id", "window_start")

    def summarise(self, events: DataFrame) -> DataFrame:
        debits = events.filter("transaction_type = 'DEBIT'")
        grouped = _explode_windows(debits, "10 minutes", every="5 minutes").groupBy(
            *self.keys
        )
        return grouped.agg(
            F.count("*").alias("debit_count"), F.sum("amount").alias("debit_amount")
        )

    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        count = F.sum("debit_count")
        amount = F.sum("debit_amount")
        is_count_alert = count >= self.settings.velocity_count
        is_amount_alert = amount >= lit(str(self.settings.velocity_amount)).cast(
            MONEY_TOTAL
        )
        grouped = prior_state.drop("is_alert").unionByName(summary).groupBy(*self.keys)
        return grouped.agg(
            count.alias("debit_count"),
            amount.alias("debit_amount"),
            (is_count_alert | is_amount_alert).alias("is_alert"),
        )

    def read(self) -> DataFrame:
        return self.store.read().filter("is_alert").drop("is_alert")


class ActivitySessions(MergedView):
    """Gap-based activity sessions per account. A late event may extend a session or merge two.

    A batch writes only the sessions it changes. If a session is merged into an earlier one or its
    start moves earlier, its old row is overwritten with a tombstone (``event_count = 0``).
    """

    table = Table(
        "activity_sessions",
        {
            "account_id": "string",
            "session_start": "timestamp",
            "session_end": "timestamp",
            "event_count": "bigint",
            "net_amount": MONEY_TOTAL,
        },
    )
    keys = ("account_id",)
    within_key = ("session_start",)

    def summarise(self, events: DataFrame) -> DataFrame:
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating by
        # bucket bounds an account's row count by its time span, regardless of event volume.
        bucket_seconds = max(self.settings.session_gap_seconds, 1)
        time_bucket = floor(
            unix_seconds("transaction_timestamp") / bucket_seconds
        ).alias("cell")
        return (
            events.groupBy("account_id", time_bucket)
            .agg(
                F.min("transaction_timestamp").alias("session_start"),
                F.max("transaction_timestamp").alias("session_end"),
                F.count("*").alias("event_count"),
                F.sum(signed_amount(self.settings.signs)).alias("net_amount"),
            )
            .drop("cell")
        )

    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        window = Window.partitionBy("account_id").orderBy("session_start")
        max_prior_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            seconds_between(max_prior_end, "session_start")
            > self.settings.session_gap_seconds
        )
        sessions = (
            prior_state.filter("event_count > 0")
            .withColumn("is_new", lit(False))
            .unionByName(summary.withColumn("is_new", lit(True)))
            .withColumn("after_pause", exceeds_gap)
            .withColumn("session_no", count_if("after_pause").over(window))
            .groupBy("account_id", "session_no")
            .agg(
                F.min("session_start").alias("start"),
                F.max("session_end").alias("session_end"),
                F.sum("event_count").alias("event_count"),
                F.sum("net_amount").alias("net_amount"),
                expr("collect_list(IF(is_new, NULL, session_start)) AS stored_starts"),
                bool_or("is_new").alias("is_changed"),
            )
            .filter("is_changed")
        )
        starts = explode(array_union("stored_starts", array("start")))
        event_count = expr("IF(session_start = start, event_count, 0)")
        return sessions.withColumn("session_start", starts).withColumn(
            "event_count", event_count
        )

    def read(self) -> DataFrame:
        return self.store.read().filter("event_count > 0")


class LimitAlerts(LogView):
    """Events that take an account's balance below zero, or a credit account past its limit."""

    table = Table(
        "limit_alerts",
        {
            "transaction_id": "string",
            "account_id": "string",
            "transaction_timestamp": "timestamp",
            "balance_floor": MONEY,
            "balance_before": MONEY_TOTAL,
            "balance_after": MONEY_TOTAL,
        },
    )
    requires = (CurrentBalances,)

    def new_rows(self, batch: MicroBatch) -> DataFrame:
        balance_change = signed_amount(self.settings.signs).alias("change")
        events = batch.accepted.select(
            "transaction_id", "account_id", *EVENT_ORDER, balance_change
        )
        running_aggs = {"moved": sum_before(col("change"))}
        running_totals = look_back(events, ["account_id"], EVENT_ORDER, running_aggs)

        balance_store = CurrentBalances(self.spark, self.settings).store
        prior_state = balance_store.look_up(
            events, balance_store.buckets_of(events), through=batch.number - 1
        )
        credit_limit = coalesce_amount(
            expr("IF(account_type = 'CREDIT', credit_limit, NULL)")
        )
        accounts = with_opening_balance(
            events.select("account_id").distinct(), prior_state, batch.accounts
        ).select("account_id", "opening", (-credit_limit).alias("balance_floor"))
        return (
            lookup(running_totals, accounts, "account_id")
            .withColumn("balance_before", expr("opening + moved"))
            .withColumn("balance_after", expr("balance_before + change"))
            .filter("balance_before >= balance_floor AND balance_after < balance_floor")
        )


MONITORS = {
    "window_volume": WindowVolume,
    "velocity_alerts": VelocityAlerts,
    "activity_sessions": ActivitySessions,
    "limit_alerts": LimitAlerts,
}
