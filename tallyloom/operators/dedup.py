"""Deduplication and top-N per key, without sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    pmod,
    xxhash64,
)

from tallyloom.operators.relational import fits_in_broadcast, lookup, force_shuffle_key
from tallyloom.sources.scratch import materialize

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024

# Each bitmap row covers a block of 512 line numbers, stored as eight 64-bit words.
_WORDS_PER_BLOCK = 8
_BLOCK_INDEX_SQL = "shiftright(line_no, 9)"
_WORD_INDEX_SQL = "int(shiftright(line_no, 6) & 7)"
_BIT_MASK_SQL = "shiftleft(1L, int(line_no & 63))"
_BITMAP_BYTES = 160


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with an optional ``rank`` column.

    Spark applies a small limit before the shuffle, so a hot key sends at most ``n`` rows from each
    task. If the limit is too large for that, it is first applied within salted groups instead.
    """

    def limit_per_group(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("_position", row_number).filter(
            col("_position") <= n
        )

    if n >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = limit_per_group(
            df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))]
        )
    # Force a shuffle: after a join on the keys, Spark would skip both it and the pre-shuffle limit.
    ranked_df = limit_per_group(df, [force_shuffle_key(key) for key in keys])
    return (
        ranked_df.withColumnRenamed("_position", rank)
        if rank
        else ranked_df.drop("_position")
    )


def latest_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the latest ``n`` rows per key by the ``order_by`` columns. Nulls sort last."""
    return top_n(df, keys, [desc_nulls_last(name) for name in order_by], n, rank)


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns. Nulls sort last."""
    return latest_n(df, keys, order_by, 1)


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by the ``order_by`` columns. Nulls sort last."""
    return top_n(df, keys, [asc_nulls_last(name) for name in order_by], 1)


def mark_copies(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Flag rows with a duplicate key as ``has_copies``, and non-survivors as ``is_extra_copy``.

    The survivor is the row that sorts first by the ``order_by`` SQL expressions, which must not tie
    within a key. Rows with a null key are never duplicates. Survivors come from an aggregate over a
    few narrow columns, and only those of duplicate keys are joined back.
    """
    sort_key = _sort_key_sql(order_by)
    survivors = (
        df.groupBy(key)
        .agg(F.expr(f"min({sort_key}) AS _winner"), F.expr("count(*) AS _copies"))
        .filter(f"{key} IS NOT NULL AND _copies > 1")
    )
    # Use a sort-merge join: survivors grow with the data, and a hash table could not spill.
    return lookup(df, survivors.hint("merge"), key, "left").selectExpr(
        "* EXCEPT (_winner, _copies)",
        "_winner IS NOT NULL AS has_copies",
        f"_winner IS NOT NULL AND _winner != {sort_key} AS is_extra_copy",
    )


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'{expr} AS by_{i}' for i, expr in enumerate(order_by))})"
    )


def build_dedup_bitmap(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame | None:
    """Return the :func:`mark_copies` flags as a bitmap, or None if it is too large to broadcast.

    ``line_no`` must be unique. Each row takes two bits: whether it is the survivor, and whether it
    is a survivor with duplicates.
    """
    survivors = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr(f"min({_sort_key_sql([*order_by, 'line_no'])}) AS best"),
            count("*").alias("n"),
        )
        .selectExpr(f"best.by_{len(order_by)} AS line_no", "n")
    )

    def pack_bits(condition: str) -> Column:
        words = (
            f"bit_or(IF({condition} AND {_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0))"
            for i in range(_WORDS_PER_BLOCK)
        )
        return array(*map(F.expr, words))

    blocks = survivors.groupBy(F.expr(_BLOCK_INDEX_SQL).alias("_block"))
    bitmap = blocks.agg(
        pack_bits("true").alias("_won"), pack_bits("n > 1").alias("_contested")
    )
    bitmap = materialize(bitmap, "winners")
    return bitmap if fits_in_broadcast(bitmap, _BITMAP_BYTES) else None


def mark_duplicates_by_bitmap(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Add the :func:`mark_copies` flags from a :func:`build_dedup_bitmap` result.

    The bitmap is broadcast to avoid a shuffle. ``key`` may be a SQL expression.
    """
    is_survivor, has_duplicates = (
        f"(nvl({column}[{_WORD_INDEX_SQL}], 0) & {_BIT_MASK_SQL}) != 0"
        for column in ("_won", "_contested")
    )
    is_duplicate = f"{key} IS NOT NULL AND NOT {is_survivor}"
    return df.join(
        broadcast(bitmap), F.expr(f"{_BLOCK_INDEX_SQL} = _block"), "left"
    ).selectExpr(
        "* EXCEPT (_block, _won, _contested)",
        f"{is_duplicate} OR {has_duplicates} AS has_copies",
        f"{is_duplicate} AS is_extra_copy",
    )


def dedup_by_preference(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the :func:`mark_copies` survivors with non-null keys, in one scan and one shuffle.

    The top two rows per key are enough to pick the survivor and detect duplicates, so each task
    shuffles no more than those.
    """
    window_sql = f"OVER (PARTITION BY {key} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"row_number() {window_sql} AS _place")
        .filter(f"{key} IS NOT NULL AND _place <= 2")
        .selectExpr("*", f"lead({key}) {window_sql} IS NOT NULL AS has_copies")
        .filter("_place = 1")
        .selectExpr("* EXCEPT (_place)", "false AS is_extra_copy")
    )
