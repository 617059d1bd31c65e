"""SQL expressions that parse dates and times from raw strings. All times are in UTC."""

from __future__ import annotations

from tallyloom.functions.text import is_full_match

SECONDS_PER_DAY = 86_400

# Supported source formats: yyyy-MM-dd, dd/MM/yyyy, Unix epoch seconds, HH:mm:ss.
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_PATTERN = r"([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"
_EPOCH_PATTERN = r"-?[0-9]{1,10}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def has_iso_date_format(text: str) -> str:
    """Check whether the text matches yyyy-MM-dd, without validating the date."""
    return is_full_match(text, _ISO_DATE_PATTERN)


def parse_iso_date(text: str) -> str:
    """Parse a date in yyyy-MM-dd format."""
    return f"IF({has_iso_date_format(text)}, try_cast({text} AS date), NULL)"


def parse_mixed_date(text: str) -> str:
    """Parse a date from yyyy-MM-dd, dd/MM/yyyy or Unix epoch seconds."""
    return f"""CASE
        WHEN {has_iso_date_format(text)} THEN try_cast({text} AS date)
        WHEN {is_full_match(text, _DAY_FIRST_PATTERN)}
            THEN try_cast(regexp_replace({text}, r'{_DAY_FIRST_PATTERN}', '$3-$2-$1') AS date)
        WHEN {is_full_match(text, _EPOCH_PATTERN)}
            THEN date_from_unix_date(int(floor(bigint({text}) / {SECONDS_PER_DAY})))
    END"""


def date_form(text: str, parsed_date: str) -> str:
    """Classify a raw date's format as missing, unreadable, iso, day_first or epoch."""
    return f"""CASE
        WHEN {text} IS NULL THEN 'missing'
        WHEN {parsed_date} IS NULL THEN 'unreadable'
        WHEN {has_iso_date_format(text)} THEN 'iso'
        WHEN contains({text}, '/') THEN 'day_first'
        ELSE 'epoch'
    END"""


def parse_time(text: str) -> str:
    """Parse an HH:mm:ss time into seconds since midnight."""
    hours, minutes, seconds = (
        f"int(substring({text}, {start}, 2))" for start in (1, 4, 7)
    )
    return f"IF({is_full_match(text, _TIME_PATTERN)}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def combine_timestamp(date_expr: str, second_of_day: str) -> str:
    """Combine a date and seconds since midnight into a timestamp, or null if either is null."""
    return f"timestamp_seconds(bigint(unix_date({date_expr})) * {SECONDS_PER_DAY} + {second_of_day})"
