"""Column expressions for months, hours and ages. All times are in UTC."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_seconds,
    when,
    year,
)

from tallyloom.functions.dates import SECONDS_PER_DAY


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 3600).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with both floored to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def month_start(date_col: Column | str = "transaction_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increments by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def age_in_mean_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in whole years, assuming 365.25 days per year."""
    return floor(datediff(lit(as_of), birth_date) / 365.25).cast("int")


def calendar_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in years, incrementing on the birthday. Negative if ``as_of`` is before birth."""
    before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - before_birthday.cast("int")


def age_band(age: Column, bands: Mapping[str, int], below: str | None = None) -> Column:
    """Return the age band label, or null for a null age. ``bands`` maps labels to minimum ages."""
    label = when(age < min(bands.values()), lit(below))
    for name in sorted(bands, key=bands.get, reverse=True):
        label = label.when(age >= bands[name], name)
    return label
