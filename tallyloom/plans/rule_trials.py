"""What-if analysis: evaluate several rule sets on the same transactions to compare policies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyloom.functions.measures import sum_money
from tallyloom.functions.text import literal
from tallyloom.model import MONEY, Table
from tallyloom.operators.relational import create_literal_df
from tallyloom.quality.rules import DISPOSITIONS, IGNORE, RuleSet
from tallyloom.sources.layers import conform_to_table

# A rule table is configuration that is compiled into SQL expressions, so it must stay small.
MAX_RULES = 10_000

ROUTED_TRANSACTIONS = Table(
    "routed_transactions",
    {
        "rule_set": "string",
        "line_no": "bigint",
        "transaction_id": "string",
        "account_id": "string",
        "transaction_timestamp": "timestamp",
        "transaction_type": "string",
        "amount": MONEY,
        "currency": "string",
        "channel": "string",
        "outcome": "string",
        "dq_flag": "string",
        "reasons": "string",
        "handling_action": "string",
        "route": "string",
    },
    partition_by="route",
)

_HANDLING_COLUMNS = ("dq_code", "precedence", "disposition", "handling_action")


def build_rule_sets(rule_table: DataFrame, base_rules: RuleSet) -> dict[str, RuleSet]:
    """Build each ``rule_set`` in the table by applying its overrides to the base rules.

    A rule set ignores an issue type if it has no rule for it or the disposition is unknown.
    """
    rows = rule_table.select("rule_set", "issue_type", *_HANDLING_COLUMNS).take(
        MAX_RULES + 1
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"A rule table may hold at most {MAX_RULES} rules")
    defaults = {rule.issue_type: {"disposition": IGNORE} for rule in base_rules}
    overrides = {row.rule_set: dict(defaults) for row in rows}
    for row in rows:
        if row.issue_type in defaults and row.disposition in DISPOSITIONS:
            overrides[row.rule_set][row.issue_type] = {
                name: row[name] for name in _HANDLING_COLUMNS
            }
    return {name: base_rules.changed(overrides[name]) for name in sorted(overrides)}


def route_by_rule_sets(
    assessed_df: DataFrame, rule_sets: Mapping[str, RuleSet]
) -> DataFrame:
    """Return one row per transaction and rule set, with ``route`` marking it loaded or excluded."""
    if not rule_sets:
        return create_literal_df(
            assessed_df.sparkSession, [], ROUTED_TRANSACTIONS.columns
        )
    structs_sql = ", ".join(
        _routing_struct_sql(name, rules) for name, rules in rule_sets.items()
    )
    routed_df = assessed_df.selectExpr(
        "* EXCEPT (dq_flag, excluded)", f"inline(array({structs_sql}))"
    )
    route_sql = "rule_set || IF(excluded, '-excluded', '-loaded')"
    return conform_to_table(routed_df, ROUTED_TRANSACTIONS, {"route": route_sql})


def summarise_routing(routed_df: DataFrame) -> DataFrame:
    """Return the record count and total amount by rule set, outcome and flag."""
    return routed_df.groupBy("rule_set", "outcome", "dq_flag").agg(
        count("*").alias("records"), sum_money("amount").alias("total_amount")
    )


def _routing_struct_sql(name: str, rules: RuleSet) -> str:
    return f"""struct(
        {literal(name)} AS rule_set,
        {rules.excluded()} AS excluded,
        {rules.outcome()} AS outcome,
        {rules.dq_flag()} AS dq_flag,
        {rules.reasons()} AS reasons,
        {rules.handling_action()} AS handling_action)"""
