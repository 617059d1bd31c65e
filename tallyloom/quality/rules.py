"""Configurable data quality rules that define issue types and how affected rows are handled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

from tallyloom.functions.text import literal
from tallyloom.model import DQ_CODES
from tallyloom.operators.relational import any_of
from tallyloom.quality import checks

# Row dispositions, ordered from most to least severe.
DISPOSITIONS = ("reject", "quarantine", "flag", "correct")
EXCLUDING_DISPOSITIONS = ("reject", "quarantine")
IGNORE = "ignore"
CLEAN = "clean"


@dataclass(frozen=True)
class Rule:
    """One issue. ``config/dq_rules.yaml`` explains the fields."""

    issue_type: str
    check: str
    disposition: str
    handling_action: str
    dq_code: str
    precedence: int
    columns: Sequence[str] = ()
    allowed: Mapping[str, Sequence] = field(default_factory=dict)
    exclusive: bool = False

    def __post_init__(self) -> None:
        if not self.issue_type.isidentifier():
            raise ValueError(f"Issue type {self.issue_type!r} must be a plain name")
        if self.check not in checks.CHECKS:
            raise ValueError(f"{self.issue_type}: unknown check {self.check!r}")
        if self.disposition not in (*DISPOSITIONS, IGNORE):
            raise ValueError(
                f"{self.issue_type}: unknown disposition {self.disposition!r}"
            )
        if self.reads_values and not (
            self.allowed if self.check == "domain" else self.columns
        ):
            raise ValueError(
                f"{self.issue_type}: check {self.check!r} has no columns to look at"
            )

    @property
    def column(self) -> str:
        """The name of the boolean column that flags rows with this issue."""
        return f"issue_{self.issue_type}"

    @property
    def excludes(self) -> bool:
        return self.disposition in EXCLUDING_DISPOSITIONS

    @property
    def reads_values(self) -> bool:
        """Whether the check depends only on a row's own values, and not on other rows."""
        return self.check not in checks.FLAG_CHECKS

    def condition(self) -> str:
        """Return a SQL predicate that matches rows with this issue."""
        if self.check in checks.FLAG_CHECKS:
            return checks.FLAG_CHECKS[self.check]
        return any_of(self.column_conditions().values())

    def column_conditions(self) -> dict[str, str]:
        """Map each checked column to a SQL predicate that matches its invalid values."""
        if self.check == "domain":
            return {
                name: checks.is_outside_domain(name, values)
                for name, values in self.allowed.items()
            }
        return {name: checks.COLUMN_CHECKS[self.check](name) for name in self.columns}


@dataclass(frozen=True)
class RuleSet:
    """The rules for one source. Its SQL expressions read the rules' boolean issue columns."""

    rules: tuple[Rule, ...]

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    @property
    def active(self) -> list[Rule]:
        return [rule for rule in self if rule.disposition != IGNORE]

    @property
    def excluding(self) -> list[Rule]:
        return [rule for rule in self if rule.excludes]

    def changed(self, overrides: Mapping[str, Mapping[str, Any]]) -> RuleSet:
        """Return a copy with the given field overrides, keyed by issue type."""
        unknown = set(overrides) - {rule.issue_type for rule in self}
        if unknown:
            raise ValueError(f"No rule to change for {sorted(unknown)}")
        return RuleSet(
            tuple(replace(rule, **overrides.get(rule.issue_type, {})) for rule in self)
        )

    def require_columns(self, source_columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if a rule references a column missing from the source."""
        for rule in self:
            unknown = {*rule.columns, *rule.allowed} - set(source_columns)
            if unknown:
                raise ValueError(
                    f"{rule.issue_type}: unknown columns {sorted(unknown)}"
                )

    def require_unique_key(self, key: str) -> None:
        """Raise ``ValueError`` unless the rules exclude missing and duplicate ``key`` values."""
        if not any(
            rule.check == "required" and key in rule.columns for rule in self.excluding
        ):
            raise ValueError(f"A rule must exclude rows without {key}")
        if not any(rule.check == "extra_copy" for rule in self.excluding):
            raise ValueError(f"A rule must exclude the extra copies of a {key}")

    def excluded(self) -> str:
        return any_of(rule.column for rule in self.excluding)

    def outcome(self) -> str:
        """Return SQL for the most severe disposition among a row's issues, or ``clean``."""
        return _first_match_sql(
            self._by_severity(), "disposition", otherwise=literal(CLEAN)
        )

    def handling_action(self) -> str:
        """Return SQL for the handling action of the rule that determines a row's outcome."""
        return _first_match_sql(self._by_severity(), "handling_action")

    def dq_flag(self) -> str:
        """Return SQL for the DQ code with the lowest precedence value, or null for a clean row."""
        return _first_match_sql(
            sorted(self.active, key=lambda r: (r.precedence, r.dq_code)), "dq_code"
        )

    def issues(self) -> str:
        """Return SQL for a row's issues, sorted and comma-separated, or null if it has none."""
        return _concat_matches_sql(self.active)

    def reasons(self) -> str:
        """Return SQL for a row's exclusion reasons, sorted and comma-separated, or null if none."""
        return _concat_matches_sql(self.excluding)

    def first_reason(self) -> str:
        """Return SQL for a row's first exclusion reason, in configured order."""
        return _first_match_sql(self.excluding, "issue_type")

    def _by_severity(self) -> list[Rule]:
        return sorted(
            self.active, key=lambda r: (DISPOSITIONS.index(r.disposition), r.precedence)
        )


def _first_match_sql(
    rules: Iterable[Rule], attribute: str, otherwise: str = "CAST(NULL AS string)"
) -> str:
    cases = [
        f"WHEN {rule.column} THEN {literal(getattr(rule, attribute))}" for rule in rules
    ]
    return f"CASE {' '.join(cases)} ELSE {otherwise} END" if cases else otherwise


def _concat_matches_sql(rules: Iterable[Rule]) -> str:
    sorted_rules = sorted(rules, key=lambda rule: rule.issue_type)
    issue_exprs = [
        f"IF({rule.column}, {literal(rule.issue_type)}, NULL)" for rule in sorted_rules
    ]
    concat_expr = f"concat_ws({', '.join([literal(','), *issue_exprs])})"
    return f"IF({any_of(rule.column for rule in sorted_rules)}, {concat_expr}, NULL)"


@dataclass(frozen=True)
class RuleConfig:
    """The parsed contents of a rule file."""

    currency: str
    currency_aliases: Sequence[str]
    sources: Mapping[str, RuleSet]
    event_changes: Mapping[str, Mapping[str, Any]]

    @property
    def events(self) -> RuleSet:
        """The transaction rules with the overrides for streaming events applied."""
        return self.sources["transactions"].changed(self.event_changes)

    def with_rule(self, source: str, issue_type: str, **overrides: Any) -> RuleConfig:
        """Return a copy of the config with the given fields of one rule overridden."""
        updated_rules = self.sources[source].changed({issue_type: overrides})
        return replace(self, sources={**self.sources, source: updated_rules})


def parse_rules(text: str) -> RuleConfig:
    document = yaml.safe_load(text)
    sources = {
        source: RuleSet(
            tuple(Rule(name, **rule) for name, rule in document[source].items())
        )
        for source in ("customers", "accounts", "transactions")
    }
    unknown_codes = {
        rule.dq_code for rules in sources.values() for rule in rules
    } - set(DQ_CODES)
    if unknown_codes:
        raise ValueError(f"The fact may not carry the flags {sorted(unknown_codes)}")
    return RuleConfig(
        currency=document["currency"]["target"],
        currency_aliases=[
            str(alias) for alias in document["currency"].get("aliases", [])
        ],
        sources=sources,
        event_changes=document.get("events") or {},
    )


def load_rules(path: str | Path) -> RuleConfig:
    return parse_rules(Path(path).read_text(encoding="utf-8"))


@cache
def default_rules() -> RuleConfig:
    """The rules shipped in ``config/dq_rules.yaml``."""
    return parse_rules(
        (resources.files("tallyloom") / "config/dq_rules.yaml").read_text("utf-8")
    )
