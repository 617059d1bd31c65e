"""Helpers for intermediate tables, size-aware broadcasts, deduplication and bounded sampling."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.llm.expressions import null_to_empty
from tallyloom.operators.keys import find_duplicate_values
from tallyloom.session import get_broadcast_threshold
from tallyloom.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB, unless the caller has already configured a size.

    Each batch has several copies in memory, in the JVM and in a Python worker that does not release
    its memory afterwards. Tasks process less than this at a time, so larger batches would not help.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch directory and clean up its shuffle files.

    Downstream steps read the table, so they survive executor loss, and only one step's shuffle
    files are on disk at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_broadcastable(stored_df: DataFrame, row_bytes: int | str = 64) -> bool:
    """Return whether a materialized table fits within the broadcast threshold.

    ``row_bytes`` is the size of a row, as a constant or a SQL expression.
    """
    total_bytes = stored_df.selectExpr(f"sum({row_bytes})").first()[0] or 0
    return total_bytes <= get_broadcast_threshold(stored_df.sparkSession)


def broadcast_if_small(stored_df: DataFrame, row_bytes: int | str = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough.

    Larger tables use a shuffle join, where Spark splits skewed partitions.
    """
    return broadcast(stored_df) if is_broadcastable(stored_df, row_bytes) else stored_df


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and keep one row per ``doc_id``, choosing the text that sorts last."""
    valid_df = documents.filter("doc_id IS NOT NULL")
    if find_duplicate_values(valid_df.select("doc_id"), "doc_id").isEmpty():
        return valid_df
    keyed_df = valid_df.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return keyed_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample rows with distinct texts, in text hash order, until either limit is reached.

    Texts larger than a quarter of ``max_bytes`` are skipped.
    """
    hashed_df = df.select(
        xxhash64("text").alias("draw"),
        octet_length(null_to_empty("text")).alias("size"),
        struct("*").alias("row"),
    ).filter(col("size") <= max_bytes // 4)
    candidates = (
        hashed_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    hashes = [
        row.draw
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    selected_df = (
        hashed_df.filter(col("draw") <= hashes[-1]) if hashes else hashed_df.limit(0)
    )
    sample_df = (
        selected_df.groupBy("draw")
        .agg(F.max("row").alias("row"))
        .select("draw", "row.*")
    )
    return sample_df.toArrow().sort_by("draw").drop_columns("draw")
