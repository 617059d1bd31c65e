"""Serving tables read by the app: current balances and recent transactions."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit

from tallyloom.functions.measures import coalesce_amount, signed_amount
from tallyloom.model import MONEY, MONEY_TOTAL, Table
from tallyloom.operators.dedup import latest_n
from tallyloom.session import run_concurrently
from tallyloom.sources.layers import Layer, conform_to_table
from tallyloom.streaming.view import MicroBatch, ServedView

RECENCY_ORDER = ("transaction_timestamp", "transaction_id")

CURRENT_BALANCES = Table(
    "current_balances",
    {
        "account_id": "string",
        "current_balance": MONEY,
        "last_transaction_timestamp": "timestamp",
        "updated_at": "timestamp",
    },
)
RECENT_TRANSACTIONS = Table(
    "recent_transactions",
    {
        "account_id": "string",
        "transaction_id": "string",
        "transaction_timestamp": "timestamp",
        "amount": MONEY,
        "transaction_type": "string",
        "channel": "string",
        "updated_at": "timestamp",
    },
)
RECENT_BACKFILL = Table(
    "recent_transactions", {**RECENT_TRANSACTIONS.columns, "recency_rank": "int"}
)
WITHHELD_BALANCES = Table(
    "withheld_balances",
    {
        "account_id": "string",
        "current_balance": MONEY_TOTAL,
        "reason": "string",
        "updated_at": "timestamp",
    },
)

_BALANCE_IN_RANGE_SQL = f"try_cast(current_balance AS {MONEY}) IS NOT NULL"

log = logging.getLogger(__name__)


def with_opening_balance(
    df: DataFrame, prior_state: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add each account's ``opening`` balance from prior state, falling back to the extract."""
    prior_balances = prior_state.selectExpr(
        "account_id",
        "current_balance AS running",
        "last_transaction_timestamp AS seen_until",
    )
    return (
        df.join(prior_balances, "account_id", "left")
        .join(accounts, "account_id", "left")
        .withColumn("opening", coalesce_amount(coalesce("running", "current_balance")))
    )


class CurrentBalances(ServedView):
    """Current balance of each account with at least one event.

    The state holds exact balances. While a balance overflows the published column type, its account
    is omitted, and each batch that updates the account logs it to the withheld balances table.
    """

    table = CURRENT_BALANCES
    state = Table(
        "balance_state", {**CURRENT_BALANCES.columns, "current_balance": MONEY_TOTAL}
    )
    keys = ("account_id",)

    def summarise(self, events: DataFrame) -> DataFrame:
        return events.groupBy("account_id").agg(
            F.sum(signed_amount(self.settings.signs)).alias("change"),
            F.max("transaction_timestamp").alias("latest"),
        )

    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        return with_opening_balance(summary, prior_state, batch.accounts).selectExpr(
            "account_id",
            "opening + change AS current_balance",
            "greatest(latest, seen_until) AS last_transaction_timestamp",
            "current_timestamp() AS updated_at",
        )

    def served(self, state: DataFrame) -> DataFrame:
        return conform_to_table(state.filter(_BALANCE_IN_RANGE_SQL), self.table)

    def publish(self, batch: MicroBatch) -> None:
        tasks = (super().publish, self._log_withheld)
        run_concurrently(self.spark, *(partial(task, batch) for task in tasks))

    def _log_withheld(self, batch: MicroBatch) -> None:
        overflows = self.store.read(self.store.changed_by(batch.number)).filter(
            f"NOT ({_BALANCE_IN_RANGE_SQL})"
        )
        batch_overflows = overflows.join(batch.accepted, "account_id", "left_semi")
        if not overflows.isEmpty():
            reason = f"The balance does not fit {MONEY}"
            entries = batch_overflows.withColumn("reason", lit(reason))
            self.layer.append_new(
                WITHHELD_BALANCES, entries, "account_id", "updated_at"
            )
            log.warning(
                "%s for some accounts; see %s",
                reason,
                self.layer.path(WITHHELD_BALANCES),
            )


class RecentTransactions(ServedView):
    """Latest events per account. Each merge evicts rows beyond ``recent_limit``."""

    table = RECENT_TRANSACTIONS
    state = replace(RECENT_TRANSACTIONS, name="recent_state")
    keys = ("account_id",)

    def summarise(self, events: DataFrame) -> DataFrame:
        return conform_to_table(
            events, self.table, {"updated_at": "current_timestamp()"}
        )

    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        return latest_n(
            prior_state.unionByName(summary),
            self.keys,
            RECENCY_ORDER,
            self.settings.recent_limit,
        )


def backfill_recent_transactions(
    layer: Layer, history: DataFrame, limit: int = 50
) -> DataFrame:
    """Overwrite the recent transactions table with each account's latest rows from ``history``."""
    latest = latest_n(
        history, ["account_id"], RECENCY_ORDER, limit, rank="recency_rank"
    )
    return layer.write(
        RECENT_BACKFILL, latest.withColumn("updated_at", current_timestamp())
    )
