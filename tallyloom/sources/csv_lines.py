"""Parse CSV lines into string columns."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    concat,
    expr,
    from_csv,
    lit,
    raise_error,
    size,
    split,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.text import is_full_match

# Matches a quoted field (embedded quotes are doubled) or an unquoted field without commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def column_names(header: str) -> list[str]:
    return next(csv.reader([header]))


def parse_csv_lines(lines: DataFrame, header: str) -> DataFrame:
    """Replace the ``line`` column with the raw string fields named in ``header``.

    Blank lines and header lines are skipped, and empty fields become null. A record with the wrong
    field count is flagged ``malformed``: its fields are null and ``raw_line`` preserves its text.
    """
    names = column_names(header)
    line = col("line")
    malformed = col("malformed")
    is_well_formed = expr(
        is_full_match(
            "line", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(names) - 1}}}"
        )
    )
    schema = StructType([StructField(name, StringType()) for name in names]).json()
    return (
        lines.filter((trim(line) != "") & (line != header))
        .withColumn("malformed", ~is_well_formed)
        .withColumn(
            "_fields", from_csv(when(~malformed, line), schema, {"escape": '"'})
        )
        .select(
            *(name for name in lines.columns if name != "line"),
            "_fields.*",
            malformed,
            when(malformed, line).alias("raw_line"),
        )
    )


def validate_header(lines: DataFrame, header: str) -> DataFrame:
    """Fail on a header line that differs from ``header``, to avoid misparsing the rows after it."""
    names, line = column_names(header), col("line")
    tokens = split(translate(line, '"', ""), ",")
    looks_like_header = size(array_intersect(tokens, lit(names))) > len(names) / 2
    is_header_mismatch = line.contains(names[0]) & (line != header) & looks_like_header
    mismatch_error = raise_error(
        concat("file_name", lit(" has another header than the first file"))
    )
    return lines.withColumn(
        "line", when(is_header_mismatch, mismatch_error).otherwise(line)
    )
