"""Parse JSON Lines against a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.functions.text import literal, is_one_of
from tallyloom.model import ddl
from tallyloom.operators.relational import derive

# Spark's JSON parsers stop after the first value and ignore trailing content. To detect that, each
# line is wrapped in an envelope ending with the line's hash (the ``seal`` field). A line is valid
# only if the parser finds exactly one object followed by the matching hash.
_WRAP_ENVELOPE_SQL = (
    """concat('{"content":[', line, '],"seal":', xxhash64(line), '}')"""
)
_UNWRAP_ENVELOPE_SQL = """IF(
    _parsed.seal = xxhash64(line) AND size(_parsed.content) = 1, get(_parsed.content, 0), NULL)"""

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'refused')"""

_TOKEN_TYPE_SQL = """CASE substring_index(coalesce(schema_of_variant(token), 'VOID'), '<', 1)
    WHEN 'STRING' THEN 'string'
    WHEN 'VOID' THEN 'null'
    WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array'
    WHEN 'BOOLEAN' THEN 'boolean'
    ELSE 'number'
END"""


def parse_json_lines(
    lines: DataFrame, fields: Mapping[str, str], token_fields: Collection[str] = ()
) -> DataFrame:
    """Replace the ``line`` column with the declared ``fields`` parsed from it.

    Missing keys become null and unknown keys are ignored. Fields in ``token_fields`` keep their raw
    JSON token, including quotes for strings. Blank lines are skipped. A line that is not exactly one
    complete object is flagged ``malformed``: its fields are null and ``raw_line`` holds its text.
    """
    schema = _envelope_schema(
        f"struct<{ddl({**fields, **dict.fromkeys(token_fields, 'variant')})}>"
    )
    # from_json is much faster, but it rejects a line for a single type mismatch just as it does for
    # invalid syntax. The few rejected lines fall back to the exact variant parser.
    fallback_sql = _parse_variant_sql(schema)
    steps = (
        {
            "_quick": f"from_json({_WRAP_ENVELOPE_SQL}, '{schema}, refused string', {_STRICT_JSON_OPTIONS})"
        },
        {
            "_parsed": f"IF(_quick.refused IS NULL, struct(_quick.content, _quick.seal), {fallback_sql})"
        },
        {"_record": _UNWRAP_ENVELOPE_SQL},
        *map(_token_parts, token_fields),
    )
    return reduce(derive, steps, lines.filter("trim(line) != ''")).selectExpr(
        *(name for name in lines.columns if name != "line"),
        *(
            _token_text(name) if name in token_fields else f"_record.{name}"
            for name in fields
        ),
        "_record IS NULL AS malformed",
        "IF(_record IS NULL, line, NULL) AS raw_line",
    )


def profile_schema_drift(
    lines: DataFrame, expected_fields: Collection[str]
) -> DataFrame:
    """Count well-formed objects by ``file_name``, top-level key and JSON type.

    A missing key from ``expected_fields`` is counted under the type ``absent``. Objects are first
    aggregated by shape, of which a file has few, so keys are exploded only once per shape.
    """
    parsed = derive(
        lines, {"_parsed": _parse_variant_sql(_envelope_schema("map<string,variant>"))}
    )
    shape_sql = f"map_entries(transform_values({_UNWRAP_ENVELOPE_SQL}, (name, token) -> {_TOKEN_TYPE_SQL})) AS shape"
    absent_sql = f"""transform(
        array_except(array({", ".join(map(literal, expected_fields))}), shape.key),
        name -> struct(name AS key, 'absent' AS value))"""
    return (
        parsed.groupBy("file_name", expr(shape_sql))
        .count()
        .selectExpr(
            "file_name",
            f"inline(shape || {absent_sql}) AS (field_name, token_kind)",
            "count",
        )
        .withColumn("expected", expr(is_one_of("field_name", expected_fields)))
        .groupBy("file_name", "field_name", "token_kind", "expected")
        .agg(F.sum("count").alias("records"))
    )


def _envelope_schema(content_type: str) -> str:
    return f"content array<{content_type}>, seal bigint"


def _parse_variant_sql(schema: str) -> str:
    return f"try_variant_get(try_parse_json({_WRAP_ENVELOPE_SQL}), '$', 'struct<{schema}>')"


def _token_parts(name: str) -> dict[str, str]:
    number_pattern = rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    return {
        f"_{name}_value": f"try_cast(_record.{name} AS string)",
        f"_{name}_spelling": f"regexp_extract(line, r'{number_pattern}')",
    }


def _token_text(name: str) -> str:
    """Build SQL that restores the string quotes or original number formatting lost in parsing."""
    value_col, raw_col = _token_parts(name)
    return f"""CASE
        WHEN schema_of_variant(_record.{name}) = 'STRING' THEN concat('"', {value_col}, '"')
        WHEN try_cast({raw_col} AS double) = try_cast({value_col} AS double) THEN {raw_col}
        ELSE {value_col}
    END AS {name}"""
