"""Checks that rules can reference. Each is a SQL predicate that is true for an affected row.

Checks run on conformed rows, which have three columns per field ``x``: the source value
(``raw_x``), cleaned text (``text_x``) and the typed value (``x``). Checks never evaluate to null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from tallyloom.functions.dates import has_iso_date_format
from tallyloom.functions.text import is_quoted, is_one_of


def raw(name: str) -> str:
    """Return the name of the column holding a field's raw source value."""
    return f"raw_{name}"


def text(name: str) -> str:
    """Return the name of the column holding a field's cleaned text."""
    return f"text_{name}"


def is_missing(name: str) -> str:
    """Match source values that are absent, only spaces, or an empty JSON string."""
    return f"({text(name)} IS NULL)"


def is_unreadable(name: str) -> str:
    """Match values that are present but cannot be parsed as the column's type."""
    return f"({name} IS NULL AND NOT {is_missing(name)})"


def is_quoted_number(name: str) -> str:
    """Match parseable numbers encoded as JSON strings in the source."""
    return f"({name} IS NOT NULL AND {is_quoted(raw(name))})"


def is_non_iso_date(name: str) -> str:
    """Match parseable dates whose source format is not yyyy-MM-dd."""
    return f"({name} IS NOT NULL AND NOT {has_iso_date_format(text(name))})"


def is_respelled(name: str) -> str:
    """Match recognised values whose source spelling differs from the canonical form."""
    return f"({name} IS NOT NULL AND {name} != {raw(name)})"


def is_outside_domain(name: str, allowed: Collection[str | int]) -> str:
    """Match non-null values that are not in the allowed set."""
    return f"({name} IS NOT NULL AND NOT {is_one_of(name, allowed)})"


COLUMN_CHECKS: Mapping[str, Callable[[str], str]] = {
    "required": is_missing,
    "unreadable": is_unreadable,
    "quoted_number": is_quoted_number,
    "date_format": is_non_iso_date,
    "spelling": is_respelled,
}

# These checks read the flag columns added by parsing, deduplication and the parent lookup.
FLAG_CHECKS: Mapping[str, str] = {
    "malformed": "malformed",
    "extra_copy": "is_extra_copy",
    "has_copies": "has_copies",
    "unknown_parent": "(parent_named IS NOT NULL AND parent_found IS NULL)",
    "no_parent": "(parent_found IS NULL)",
}

CHECKS = (*COLUMN_CHECKS, "domain", *FLAG_CHECKS)
