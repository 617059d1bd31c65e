"""SQL expression builders for parsing numbers from raw strings."""

from __future__ import annotations

from tallyloom.functions.text import is_full_match
from tallyloom.model import MONEY

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_FIXED_POINT_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DECIMAL_PATTERN = _FIXED_POINT_PATTERN + r"(?:[eE][+-]?[0-9]+)?"


def parse_integer(text: str) -> str:
    """Parse an optional sign followed by digits as a 32-bit integer."""
    return f"IF({is_full_match(text, _INTEGER_PATTERN)}, try_cast({text} AS int), NULL)"


def parse_double(text: str) -> str:
    """Parse a decimal string as a finite double. Unlike a cast, return null for values like NaN."""
    value = f"try_cast({text} AS double)"
    return f"IF({is_full_match(text, _DECIMAL_PATTERN)} AND abs({value}) < double('inf'), {value}, NULL)"


def parse_money(text: str) -> str:
    """Parse a decimal string as a monetary amount, rounded half away from zero to cents."""
    # Even try_cast fails on an extreme exponent such as 1e-999999999, so check the magnitude first.
    magnitude = f"abs(CAST({text} AS double))"
    return f"""try_cast(CASE
        WHEN {is_full_match(text, _FIXED_POINT_PATTERN)} THEN {text}
        WHEN NOT {is_full_match(text, _DECIMAL_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-3 THEN '0'
        WHEN {magnitude} < 1e17 THEN {text}
    END AS {MONEY})"""


def split_coordinates(text: str) -> tuple[str, str]:
    """Parse ``"lat,lon"`` into latitude and longitude. Each is independently null if invalid."""
    parts = f"split({text}, ',')"
    return parse_double(f"trim(get({parts}, 0))"), parse_double(
        f"trim(get({parts}, 1))"
    )
