"""Evaluate data quality rules on bronze records to decide which are loaded or excluded, and why.

An *evaluated* row has the typed and raw values of its record, one boolean column per rule, and
the ``issues``, ``dq_flag`` and ``excluded`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyloom import model
from tallyloom.functions.text import literal, normalize_text
from tallyloom.operators.dedup import (
    mark_duplicates_by_bitmap,
    mark_copies,
    build_dedup_bitmap,
    dedup_by_preference,
)
from tallyloom.operators.relational import find_hot_keys, derive, spread_lookup
from tallyloom.plans.entities import Entity
from tallyloom.quality.checks import raw, text
from tallyloom.quality.rules import Rule, RuleConfig, RuleSet
from tallyloom.sources.layers import conform_to_table

Lookup = Callable[..., DataFrame]


def _issue_alias(rule: Rule) -> str:
    return f"found_{rule.issue_type}"


@dataclass(frozen=True)
class RuleEvaluator:
    """Applies a rule set to the records of one entity.

    :meth:`spreading` and :meth:`settle_copies` trigger Spark actions. The other methods are lazy.
    """

    entity: Entity
    book: RuleConfig
    rules: RuleSet
    busy_parents: Sequence[str | None] = ()

    def __post_init__(self) -> None:
        self.rules.require_columns(self.entity.text_fields)
        self.rules.require_unique_key(self.entity.key)

    @classmethod
    def of(cls, entity: Entity, rule_config: RuleConfig) -> RuleEvaluator:
        return cls(entity, rule_config, rule_config.sources[entity.name])

    def spreading(self, records: DataFrame) -> RuleEvaluator:
        """Return an evaluator that salts hot parent keys, for parents too large to broadcast."""
        parent_key_expr = normalize_text(self.entity.parent.column)
        return replace(self, busy_parents=find_hot_keys(records, parent_key_expr))

    def assess(self, records: DataFrame, parents: DataFrame | None = None) -> DataFrame:
        """Evaluate every record, including duplicates."""
        marked = mark_copies(
            self.inspect(records), self.entity.key, self.entity.preference
        )
        return self.decide(self.link(marked, parents))

    def assess_winners(
        self, records: DataFrame, parents: DataFrame | None = None
    ) -> DataFrame:
        """Evaluate only the preferred record per key. Cheaper when duplicates aren't needed."""
        deduplicated = dedup_by_preference(
            self.inspect(records), self.entity.key, self.entity.preference
        )
        return self.decide(self.link(deduplicated, parents))

    def assess_singly(
        self, records: DataFrame, parents: DataFrame | None = None
    ) -> DataFrame:
        """Evaluate every record without checking for duplicate keys."""
        marked_unique = derive(
            records, {"has_copies": "false", "is_extra_copy": "false"}
        )
        return self.assess_marked(marked_unique, parents)

    def assess_marked(
        self, records: DataFrame, parents: DataFrame | None = None
    ) -> DataFrame:
        """Evaluate records that already have the ``has_copies`` and ``is_extra_copy`` flags."""
        return self.decide(self.link(self._inspect_once(records), parents))

    def settle_copies(self, records: DataFrame) -> DataFrame | None:
        """Flag duplicates without shuffling the records; return None if too many for a bitmap."""
        entity = self.entity
        bitmap = build_dedup_bitmap(
            entity.conform(records, self.book), entity.key, entity.preference
        )
        if bitmap is None:
            return None
        return mark_duplicates_by_bitmap(records, normalize_text(entity.key), bitmap)

    def assess_settled(
        self,
        marked: DataFrame,
        parents: DataFrame | None = None,
        join_fn: Lookup = spread_lookup,
    ) -> DataFrame:
        """Like :meth:`assess_marked`, but join before parsing so no value is shuffled twice."""
        foreign_key = self.entity.parent
        joined = (
            self.link(marked, parents, normalize_text(foreign_key.column), join_fn)
            if foreign_key
            else marked
        )
        return self.decide(self._inspect_once(joined))

    def marks(self, records: DataFrame) -> DataFrame:
        """Return only the ``line_no``, duplicate flags and foreign key of each record."""
        entity = self.entity
        marked = mark_copies(
            entity.conform(records, self.book), entity.key, entity.preference
        )
        foreign_key_columns = [entity.parent.column] if entity.parent else []
        return marked.select(
            "line_no", "has_copies", "is_extra_copy", *foreign_key_columns
        )

    def assess_by_marks(
        self,
        records: DataFrame,
        duplicate_flags: DataFrame,
        parents: DataFrame | None = None,
    ) -> DataFrame:
        """Evaluate every record, joining parents to :meth:`marks` so full rows are joined once."""
        joined = self.link(duplicate_flags, parents).drop(*self.entity.layout.fields)
        return self.decide(self._inspect_once(records.join(joined, "line_no")))

    def _inspect_once(self, records: DataFrame) -> DataFrame:
        # observe() reports a count to listeners and, like a shuffle, acts as a barrier in the plan.
        # Without it Spark pushes filters below the parsing, re-parses each value for every check,
        # and generates one method that is too large for the JVM to compile.
        record_count = count("*").alias("records")
        return self.inspect(records).observe(
            f"{self.entity.name}-{uuid4().hex}", record_count
        )

    def inspect(self, records: DataFrame) -> DataFrame:
        """Parse the records and run the value-level checks ahead of any shuffle."""
        value_checks = {
            _issue_alias(rule): rule.condition()
            for rule in self.rules
            if rule.reads_values
        }
        return derive(self.entity.conform(records, self.book), value_checks)

    def link(
        self,
        rows: DataFrame,
        parents: DataFrame | None,
        parent_key_expr: str = "",
        join_fn: Lookup = spread_lookup,
    ) -> DataFrame:
        """Join each row to its parent, adding ``parent_found`` and the inherited columns.

        Unparsed rows need ``parent_key_expr``, the SQL expression for their parent's key.
        """
        foreign_key = self.entity.parent
        if foreign_key is None:
            return rows
        parent_lookup = parents.selectExpr(
            f"{foreign_key.key} AS {foreign_key.column}",
            *foreign_key.inherited,
            "true AS parent_found",
        )
        parent_key_expr = parent_key_expr or foreign_key.column
        joined = join_fn(
            rows,
            parent_key_expr,
            parent_lookup,
            foreign_key.column,
            self.busy_parents,
            by="line_no",
        )
        return derive(joined, {"parent_named": parent_key_expr})

    def decide(self, rows: DataFrame) -> DataFrame:
        """Run duplicate and parent checks, then add ``issues``, ``dq_flag`` and ``excluded``."""
        issue_exprs: dict[str, str] = {}
        exclusion_guards: list[str] = []
        for rule in sorted(self.rules, key=lambda rule: not rule.exclusive):
            violation = _issue_alias(rule) if rule.reads_values else rule.condition()
            issue_exprs[rule.column] = " AND ".join([violation, *exclusion_guards])
            if rule.exclusive and rule.excludes:
                exclusion_guards.append(f"NOT {violation}")
        result_exprs = {
            "issues": self.rules.issues(),
            "dq_flag": self.rules.dq_flag(),
            "excluded": self.rules.excluded(),
        }
        return derive(derive(rows, issue_exprs), result_exprs)

    def loaded(self, evaluated: DataFrame) -> DataFrame:
        """Return the accepted rows in the silver schema."""
        return conform_to_table(
            evaluated.filter("NOT excluded"), self.entity.silver, self.entity.details
        )

    def raw_record(self) -> str:
        """Return SQL for the raw record: its fields as JSON, or the source line if malformed."""
        fields = ", ".join(
            f"{raw(name)} AS {name}" for name in self.entity.layout.fields
        )
        return f"coalesce(raw_line, to_json(struct({fields})))"

    def compact(self, evaluated: DataFrame) -> DataFrame:
        """Drop the intermediate evaluation columns before caching or writing."""
        temp_columns = [
            *map(text, self.entity.text_fields),
            *map(_issue_alias, self.rules),
        ]
        return evaluated.drop(*temp_columns, "parent_named", "parent_found")

    def quarantined(self, evaluated: DataFrame) -> DataFrame:
        """Return the excluded rows in the quarantine schema."""
        return conform_to_table(
            evaluated.filter("excluded"), model.QUARANTINE, self._refusal()
        )

    def routed(self, evaluated: DataFrame) -> DataFrame:
        """Return all rows with silver columns, plus quarantine columns populated if ``excluded``."""
        quarantine_exprs = {
            name: f"IF(excluded, {sql}, NULL)" for name, sql in self._refusal().items()
        }
        columns = {
            **self.entity.silver.columns,
            **model.QUARANTINE.columns,
            "excluded": "boolean",
        }
        return conform_to_table(
            evaluated,
            model.Table("routed", columns),
            self.entity.details | quarantine_exprs,
        )

    def _refusal(self) -> dict[str, str]:
        return {
            "source_table": literal(self.entity.name),
            "record_key": self.entity.key,
            "reasons": self.rules.reasons(),
            "outcome": self.rules.outcome(),
            "handling_action": self.rules.handling_action(),
            "raw_record": self.raw_record(),
        }
