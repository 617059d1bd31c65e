"""SQL expression builders for cleaning raw strings."""

from __future__ import annotations

import re
from collections.abc import Iterable


def literal(value: str | int) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    # Also escape braces to prevent Spark's ${...} variable substitution.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_one_of(value: str, allowed: Iterable[str | int]) -> str:
    """Check whether a value is in ``allowed``. This generates far less code than ``IN``."""
    return f"array_contains(array({', '.join(map(literal, allowed))}), {value})"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def _null_if_empty(text: str) -> str:
    return f"IF({text} = '', NULL, {text})"


def normalize_text(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return _null_if_empty(f"trim({text})")


def normalize_code(text: str) -> str:
    """Normalize a code to upper case."""
    return f"upper({text})"


def normalize_currency(text: str, target: str, aliases: Iterable[str]) -> str:
    """Map ``target`` and its aliases to ``target``. Other currencies are nulled, not relabelled."""
    is_target = is_one_of(
        normalize_code(text), (alias.upper() for alias in (target, *aliases))
    )
    return f"IF({is_target}, {literal(target)}, NULL)"


def strip_whitespace(text: str) -> str:
    """Remove all ASCII whitespace, returning null if the result is empty."""
    return _null_if_empty(rf"regexp_replace({text}, r'\s', '')")


def is_quoted(token: str) -> str:
    """Check whether a JSON token is a quoted string, such as ``"12.50"``."""
    return f"""(trim({token}) LIKE '"%"')"""


def unquote(token: str) -> str:
    """Trim a JSON token and remove its enclosing quotes, if any."""
    text = f"trim({token})"
    return f"IF({is_quoted(token)}, substring({text}, 2, length({text}) - 2), {text})"


def split_codes(text: str, separator: str) -> str:
    """Split a delimited string into a sorted array of distinct, non-empty codes."""
    parts = rf"split({text}, r'\Q{separator}\E')"
    codes = f"transform({parts}, piece -> {normalize_code(normalize_text('piece'))})"
    return f"sort_array(array_distinct(array_compact({codes})))"
