"""Running aggregates and as-of joins for tables with skewed keys.

A plain window sends all rows of a key to one task. Here a bounded number of split points, sampled
by hash, divide the large keys into consecutive slices, and each slice is its own window partition.
The preceding slices of a key are aggregated separately and carried in. Because the split points
come from the data, this works however a key's rows are distributed in time, and results are exact.

These operators read their input several times, so pass a materialized table or a cheap view of one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

_SLICES_PER_PARTITION = 16

# Capping the split points bounds the size of both tables that are broadcast below.
_MAX_SPLIT_POINTS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows with the same key.

    ``over_window`` aggregates values in order, ``over_slice`` aggregates a slice's values given
    their sort keys, and ``combine`` merges the current slice's result with the preceding slices'.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate that sums ``value`` over the preceding rows, or is 0 if there are none."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_slice=lambda values, _sort_key: F.sum(values),
        combine=lambda in_slice, carry: coalesce(in_slice, lit(0))
        + coalesce(carry, lit(0)),
    )


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate that takes the last non-null ``value`` from the preceding rows."""
    return RunningAggregate(
        value,
        over_window=lambda values: last(values, ignorenulls=True),
        over_slice=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``aggregates`` over the preceding rows of each key, sorted ascending by ``order_by``."""
    sliced_df = _with_slices(df.withColumn("_key", struct(*keys)), order_by)
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = Window.partitionBy("_key").orderBy("_slice").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "_slice").orderBy(*order_by).rowsBetween(*frame)
    )

    slice_aggs, carry_cols, result_cols = [], [], {}
    for name, agg in aggregates.items():
        slice_aggs.append(agg.over_slice(agg.value, struct(*order_by)).alias(name))
        carry_cols.append(agg.over_window(col(name)).over(preceding_slices).alias(name))
        in_slice = agg.over_window(agg.value).over(preceding_rows)
        result_cols[name] = agg.combine(in_slice, col("_carry")[name])

    # Each split point is a row in its own slice, so slice numbers are gapless array indices.
    carries = (
        sliced_df.filter("_is_cut")
        .groupBy("_key", "_slice")
        .agg(*slice_aggs)
        .select("_key", struct("_slice", *carry_cols).alias("_carry"))
        .groupBy("_key")
        .agg(sort_array(collect_list("_carry")).alias("_carries"))
    )
    return (
        sliced_df.join(broadcast(carries), "_key", "left")
        .select(*df.columns, "_slice", get("_carries", col("_slice")).alias("_carry"))
        .withColumns(result_cols)
        .drop("_slice", "_carry")
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
) -> DataFrame:
    """Match each left row to the latest strictly earlier right row with the same key.

    The ``match`` struct holds the right row's ``time_col`` and ``id_col``, or is null if unmatched.
    Ties go to the greatest id. Both sides are unioned into one sequence, so there is no join
    fan-out however many candidates a left row has.
    """
    candidates = right_df.select(*keys, time_col, id_col, lit(True).alias("_offered"))
    combined_df = left_df.withColumn("_offered", lit(False)).unionByName(
        candidates.filter(isnotnull(time_col)), allowMissingColumns=True
    )
    latest_match = last_before(when(col("_offered"), struct(time_col, id_col)))
    matched_df = look_back(
        combined_df, keys, [time_col, "_offered", id_col], {"match": latest_match}
    )
    return matched_df.filter(~col("_offered")).drop("_offered")


def _with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_is_cut`` (the key is split) and ``_slice`` (the number of preceding split points)."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_splits = min(n_partitions * _SLICES_PER_PARTITION, _MAX_SPLIT_POINTS)
    sort_key = struct(*order_by)

    uniform_hash = xxhash64("_key", "_cut") / 2.0**64 + 0.5
    split_points = (
        df.select("_key", sort_key.alias("_cut"))
        .filter(uniform_hash < max_splits / max(df.count(), 1))
        .orderBy(uniform_hash, "_key", "_cut")
        .limit(max_splits)
        .groupBy("_key")
        .agg(sort_array(collect_set("_cut")).alias("_cuts"))
    )

    # Binary search, unrolled so that it stays in generated code and never copies the split points.
    sliced_df = df.join(broadcast(split_points), "_key", "left").select(
        "*",
        sort_key.alias("_at"),
        isnotnull("_cuts").alias("_is_cut"),
        lit(0).alias("_slice"),
    )
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        next_slice_sql = (
            f"_slice + IF(get(_cuts, _slice + {step - 1}) < _at, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", expr(next_slice_sql))
    return sliced_df.drop("_cuts", "_at")
