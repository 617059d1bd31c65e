"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]

_MAX_CONCURRENT_ACTIONS = 16

# A task that opens more partition writers than this sorts its remaining rows before writing them.
MAX_CONCURRENT_WRITERS = 7

_JOB_DEFAULTS = {
    # Split skewed join partitions at a lower threshold, even if the next step groups by that key.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs make up much of every table, and Snappy cannot compress them.
    "spark.sql.parquet.compression.codec": "zstd",
    # Use concurrent writers to avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_CONCURRENT_WRITERS + 1),
}

_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_BROADCAST_BYTES = 64 << 20

# Building a broadcast takes several times its size in memory, and concurrent jobs each build one.
_HEAP_TO_BROADCAST_RATIO = 20

_NEW_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every cloned session (e.g. a stream's) recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyloom",
    master: str | None = None,
    conf: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_NEW_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default job configuration without overriding values set by the caller."""
    for key, value in _JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if not any(spark.conf.get(key, None) for key in (_BROADCAST, _ADAPTIVE_BROADCAST)):
        # Spark's size estimate covers only the rows, not the roughly 25% hash table overhead.
        spark.conf.set(_ADAPTIVE_BROADCAST, get_broadcast_threshold(spark) * 3 // 4)
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, reduced for small heaps, or -1 if broadcasts are off."""
    if spark.conf.get(_BROADCAST).startswith("-"):
        return -1
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(_MAX_BROADCAST_BYTES, max_heap_bytes // _HEAP_TO_BROADCAST_RATIO)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits actions asynchronously to improve cluster utilisation.

    On exit, wait for all actions to finish, then raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Action) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
