"""Shared column expressions for strings and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[\p{L}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def tokenize_words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens. Null gives an empty array."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(_ALPHANUMERIC_WORD_PATTERN), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside an array lambda is re-evaluated for every element, and the
    optimizer may inline even a separate column there. A lambda argument is never inlined, and
    aggregating an empty array binds the value to one without copying the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def index_range(count: Column, step: int = 1) -> Column:
    """Return an array column equivalent to ``range(0, count, step)``."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())
