"""Reusable DataFrame helpers for projections, joins and skew handling."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
)

from tallyloom.functions.measures import percentage
from tallyloom.functions.text import is_one_of
from tallyloom.model import ddl
from tallyloom.session import get_broadcast_threshold
from tallyloom.sources.scratch import materialize

# Estimated size in bytes of a narrow row in a broadcast table, excluding string data.
_ROW_OVERHEAD = 64

# A key is hot if its count in the sample exceeds the target sample size divided by this divisor.
_HOT_KEY_SHARE_DIVISOR = 200
_SKEW_SAMPLE_SIZE = 20_000


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. The expression is false if there are no conditions."""
    return f"({' OR '.join(conditions) or 'false'})"


def derive(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add new columns defined by SQL expressions."""
    return rows.selectExpr(
        "*", *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal values without starting Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(
        lit(rows_json), f"array<struct<{ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def align_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast ``columns`` by name, filling missing ones with null and dropping extras."""
    existing_columns = set(rows.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return rows.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def flatten_struct(rows: DataFrame, *struct_columns: str) -> DataFrame:
    """Flatten each given struct into columns named ``<struct>_<field>``."""
    exprs = []
    for column in rows.schema:
        name = column.name
        if name in struct_columns:
            exprs += [
                f"`{name}`.`{field}` AS `{name}_{field}`"
                for field in column.dataType.names
            ]
        else:
            exprs.append(f"`{name}`")
    return rows.selectExpr(*exprs)


def force_shuffle_key(key: str) -> Column:
    """Return an expression equal to ``key`` that hides its existing partitioning from Spark."""
    return greatest(key, key)


def prepare_lookup_table(rows: DataFrame, key: str) -> DataFrame:
    """Prepare a computed lookup table, with one row per key, for a potentially skewed join.

    Spark broadcasts the lookup if it is small, and otherwise splits hot keys across tasks. That
    split requires both sides to come directly from a shuffle, which Spark would skip for data
    just grouped by the join key. Materialized tables don't need this.
    """
    return rows.withColumn(key, force_shuffle_key(key))


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a computed lookup table using :func:`prepare_lookup_table`."""
    return rows.join(prepare_lookup_table(table, key), key, how)


def find_hot_keys(stored_df: DataFrame, key: str) -> list[str | None]:
    """Sample the rows to find hot values of the SQL expression ``key``, including null."""
    fraction = min(1.0, _SKEW_SAMPLE_SIZE / max(stored_df.count(), 1))
    key_counts = (
        stored_df.selectExpr(f"{key} AS key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    return [
        row.key
        for row in key_counts.filter(
            col("count") > _SKEW_SAMPLE_SIZE / _HOT_KEY_SHARE_DIVISOR
        ).collect()
    ]


def spread_lookup(
    rows: DataFrame,
    named: str,
    table: DataFrame,
    key: str,
    busy: Sequence[str | None],
    by: str,
) -> DataFrame:
    """Left join the non-key columns of ``table``, matching ``key`` to the SQL expression ``named``.

    The hot keys in ``busy`` are salted by a hash of column ``by``, which doesn't change the result.
    Spark detects skew only by compressed size, so it can leave millions of narrow rows in one task.
    """
    table = table.withColumnRenamed(key, "_key")
    join_condition = f"{named} = _key"
    if busy:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_keys = [value for value in busy if value is not None]
        salts = f"sequence(0, IF({is_one_of('_key', hot_keys)}, {n_partitions - 1}, 0))"
        table = table.withColumn("_salt", explode(expr(salts)))
        needs_salt = f"{named} IS NULL OR {is_one_of(named, hot_keys)}"
        join_condition += (
            f" AND IF({needs_salt}, pmod(hash({by}), {n_partitions}), 0) = _salt"
        )
    return rows.join(table, expr(join_condition), "left").drop("_key", "_salt")


def fits_in_broadcast(stored_df: DataFrame, array_bytes: int = 0) -> bool:
    """Measure a materialized DataFrame and return whether it is within the broadcast threshold.

    Spark's static estimate only accepts files of a few megabytes, and by the time it has measured
    a larger side, it has also shuffled the other. ``array_bytes`` is the size of a row's arrays.
    """
    threshold = get_broadcast_threshold(stored_df.sparkSession)
    string_columns = (name for name, dtype in stored_df.dtypes if dtype == "string")
    fixed_bytes = str(_ROW_OVERHEAD + array_bytes)
    row_bytes = " + ".join(
        [fixed_bytes, *(f"nvl(octet_length({c}), 0)" for c in string_columns)]
    )
    return (
        threshold >= 0
        and (stored_df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= threshold
    )


def broadcast_if_fits(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, to avoid shuffling the other side."""
    return broadcast(stored_df) if fits_in_broadcast(stored_df) else stored_df


def exclude_existing_keys(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in a much larger ``history``.

    A plain anti join would shuffle the entire history. Semi joining it first needs only a scan,
    provided the new keys are small enough to broadcast. The matching keys are materialized and
    broadcast if they fit, so ``rows`` is not shuffled either.
    """
    existing_keys = history.select(*keys).join(
        rows.select(*keys), list(keys), "left_semi"
    )
    return rows.join(
        broadcast_if_fits(materialize(existing_keys, "known")), list(keys), "left_anti"
    )


def split_by_key_presence(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those with no null key columns and those with at least one."""
    has_null_key = expr(any_of(f"`{key}` IS NULL" for key in keys))
    return rows.filter(~has_null_key), rows.filter(has_null_key)


def share_of_total(count_column: str, *partition_by: str) -> Column:
    """Return each row's percentage of its group total. Reports only: each group runs in one task."""
    return percentage(
        col(count_column), F.sum(count_column).over(Window.partitionBy(*partition_by))
    )
