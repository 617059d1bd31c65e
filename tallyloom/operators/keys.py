"""Deterministic surrogate keys, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    split,
    substring,
    when,
)

from tallyloom.sources.scratch import materialize

# monotonically_increasing_id() holds a row's position within its partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def position_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def add_sequence_key(
    df: DataFrame, key_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a gapless sequence from ``after + 1``, sorted by ``order_by``, which must be unique.

    Each range partition is numbered by its own task, then offset by the sizes of the preceding
    partitions. Spark resamples the range bounds on each evaluation, so the numbered rows are
    materialized before they are counted. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), key_col: position_in_partition()}
        ),
        key_col,
    )
    partition_sizes = dict(numbered_df.groupBy("_range").count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_csv = ",".join(map(str, accumulate(preceding_sizes, initial=after + 1)))
    offsets = split(lit(offsets_csv), ",").cast("array<bigint>")
    return numbered_df.withColumn(key_col, offsets[col("_range")] + col(key_col)).drop(
        "_range"
    )


def hash_key(natural_key: Column | str, digits: int = 15, skip: int = 0) -> Column:
    """Return ``digits`` SHA-256 hex digits, from offset ``skip``, as a non-negative integer."""
    return conv(substring(sha2(natural_key, 256), skip + 1, digits), 16, 10).cast(
        "bigint"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur more than once in a column."""
    return df.groupBy(column).count().filter(col("count") > 1).select(column)


def find_key_collisions(df: DataFrame, key_col: str, natural_key: str) -> DataFrame:
    """Return the surrogate keys in ``key_col`` that map to more than one natural key.

    Natural keys are compared by their fallback hash, so only two numbers per row are shuffled.
    """
    grouped = df.select(
        key_col, hash_key(natural_key, skip=15).alias("_holder")
    ).groupBy(key_col)
    has_collision = F.min("_holder") != F.max("_holder")
    return grouped.agg(has_collision.alias("_differ")).filter("_differ").select(key_col)


def add_unique_hash_key(
    df: DataFrame,
    key_col: str,
    natural_key: str,
    existing_keys: DataFrame | None = None,
    digits: int = 15,
) -> DataFrame:
    """Add a surrogate key by hashing the unique natural key, which avoids a global sort.

    Among billions of rows a few hashes do collide, with each other or with the ``key_col`` values
    in ``existing_keys``. Those rows get a negative fallback key from the next 60 bits of their
    digest instead. ``df`` is read several times and should be materialized.
    """
    hashed_key = hash_key(natural_key, digits).alias(key_col)
    used_keys = df.select(hashed_key)
    if existing_keys is not None:
        used_keys = used_keys.union(
            existing_keys.select(key_col).join(used_keys, key_col, "left_semi")
        )
    collisions = materialize(find_duplicate_values(used_keys, key_col), "collisions")
    fallback_key = -1 - hash_key(natural_key, skip=digits)
    return (
        df.select("*", hashed_key)
        .join(collisions.withColumn("_collides", lit(True)), key_col, "left")
        .withColumn(
            key_col, when(col("_collides"), fallback_key).otherwise(col(key_col))
        )
        .drop("_collides")
    )
