"""Validate streaming events, check that their accounts exist, and deduplicate them by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from tallyloom import model
from tallyloom.functions.text import literal, normalize_text
from tallyloom.operators.dedup import dedup_earliest
from tallyloom.operators.relational import broadcast_if_fits
from tallyloom.plans.assessment import RuleEvaluator
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.plans.silver import build_account_owners
from tallyloom.quality.rules import RuleConfig
from tallyloom.sources.layers import conform_to_table

# The order in which events are applied. Deduplication keeps the first event for each ID.
EVENT_ORDER = ("file_name", "transaction_timestamp", "line_no")

ACCEPTED_EVENTS = model.Table(
    "accepted_events", {**model.SILVER_TRANSACTIONS.columns, "arrived_at": "timestamp"}
)
_EVENT_DETAILS = {
    **TRANSACTIONS.details,
    "origin": "'stream'",
    "ingestion_timestamp": "current_timestamp()",
}

REJECTED_EVENTS = model.Table(
    "quarantine",
    {
        **model.LINEAGE_COLUMNS,
        "transaction_id": "string",
        "account_id": "string",
        "reason": "string",
        "raw_record": "string",
    },
)


def get_distinct_keys(records: DataFrame, key: str) -> DataFrame:
    """Return a batch's distinct ``key`` values, normalized to match the stored tables."""
    return records.selectExpr(f"{normalize_text(key)} AS {key}").distinct()


class EventValidator:
    """Applies the batch pipeline's data quality rules to a micro-batch.

    The batch pipeline deduplicates before validating. The stream cannot wait for all duplicates,
    so it validates first and keeps the first valid event for each ID. Late events are not dropped:
    a watermark would lose financial transactions.
    """

    def __init__(
        self, records: DataFrame, accounts: DataFrame, rule_config: RuleConfig
    ):
        self._records = records
        self._assessor = RuleEvaluator(TRANSACTIONS, rule_config, rule_config.events)
        self._owners = build_account_owners(accounts)

    def accepted(self, seen_ids: DataFrame) -> DataFrame:
        """Return the first valid event for each ID, excluding previously accepted ``seen_ids``."""
        key = TRANSACTIONS.key
        deduped_df = dedup_earliest(
            self._check(self._records).filter("NOT excluded"), [key], EVENT_ORDER
        )
        return conform_to_table(
            deduped_df.join(seen_ids, key, "left_anti"), ACCEPTED_EVENTS, _EVENT_DETAILS
        )

    def refused(self, accepted_df: DataFrame) -> DataFrame:
        """Return each rejected event once, with its first rejection reason and raw record."""
        rules = self._assessor.rules
        duplicate_reason = next(
            rule.issue_type for rule in rules if rule.check == "extra_copy"
        )
        derived_columns = {
            "reason": f"coalesce({rules.first_reason()}, {literal(duplicate_reason)})",
            "raw_record": self._assessor.raw_record(),
        }
        return conform_to_table(
            self._check(self._others(accepted_df)), REJECTED_EVENTS, derived_columns
        )

    def _others(self, accepted_df: DataFrame) -> DataFrame:
        """Return the rejected records. Only lineage columns are shuffled to identify them."""
        lineage_cols = list(model.LINEAGE_COLUMNS)
        rejected_keys = self._records.select(*lineage_cols).join(
            accepted_df, lineage_cols, "left_anti"
        )
        lookup_df = broadcast_if_fits(
            rejected_keys.toDF(*(f"_{name}" for name in lineage_cols))
        )
        conditions = [equal_null(name, f"_{name}") for name in lineage_cols]
        return self._records.join(lookup_df, conditions, "left_semi").distinct()

    def _check(self, records: DataFrame) -> DataFrame:
        return self._assessor.assess_singly(records, self._owners)
