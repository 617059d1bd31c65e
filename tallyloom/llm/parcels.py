"""Batch large numbers of tiny records, such as one per word of a corpus, for efficient shuffling.

Stored as its own row, such a record takes several times the size of its payload. Each task
therefore packs all its records for a ``bucket`` into a single row (a parcel) with one array per
field. Spark shuffles and groups the packed rows, and the receiving task unpacks the fields into
flat arrays. The bucket count scales with the input size, so per-task memory stays bounded.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod

from tallyloom.llm.arrays import mark_run_starts, get_run_offsets

_ROW_OVERHEAD = 64


def pack_by_bucket(buckets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Table:
    """Pack records into one row per non-empty bucket, preserving their order within the bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = get_run_offsets(mark_run_starts(buckets[order]))
    columns = {
        name: to_list_array(pa.array(values).take(order), offsets)
        for name, values in fields.items()
    }
    return pa.table(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **columns}
    )


def unpack_fields(packed: pa.Table, *fields: str) -> list[np.ndarray]:
    """Flatten the given numeric fields of the packed rows into one NumPy array per field."""
    return [pc.list_flatten(packed[name]).to_numpy() for name in fields]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def shard_documents(documents: DataFrame, shard_bytes: int) -> tuple[GroupedData, int]:
    """Return documents grouped into shards of about ``shard_bytes`` of text, and the shard count.

    A document's ``bucket`` is its id modulo the shard count, so any task can route records to it.
    The count is prime, which avoids skew when ids increase by a fixed stride.
    """
    total_bytes = documents.selectExpr(
        f"sum(nvl(octet_length(text), 0) + {_ROW_OVERHEAD})"
    ).first()[0]
    min_shards = max(3, math.ceil((total_bytes or 0) / shard_bytes))
    n_shards = next(
        n for n in count(min_shards) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
    bucket = pmod("doc_id", lit(n_shards)).cast("bigint").alias("bucket")
    bucketed_df = documents.select(bucket, col("doc_id").cast("bigint"), "text")
    return bucketed_df.groupBy("bucket"), n_shards
