"""Join wide rows to a lookup table that is too large to broadcast, with a much smaller shuffle.

Spark shuffles row by row, which takes two to three times the space of the same rows in Parquet,
and then sorts them. Here each task packs its rows for a target partition into compressed columnar
batches (the ``parcel`` column), and only those packed batches are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, equal_null, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.text import is_one_of
from tallyloom.operators.relational import (
    find_hot_keys,
    fits_in_broadcast,
    spread_lookup,
)

# Target rows per task for each side. A task holds its lookup rows and one probe chunk in memory.
_ROWS_PER_TASK = 500_000
_CHUNK_BYTES = 32 << 20

# A chunk split into more batches than this compresses poorly, and a plain join performs better.
_MAX_PACKED_BATCHES = 512


def join_wide_lookup(
    rows: DataFrame, table: DataFrame, key: str, skewed: bool = False
) -> DataFrame:
    """Left join on ``key``, broadcasting ``table`` if it fits, else using :func:`packed_lookup`.

    If ``skewed`` is set, hot keys in ``rows`` are detected and salted across all tasks.
    Both sides are read more than once, so pass materialized tables or cheap views of them.
    """
    if fits_in_broadcast(table):
        return rows.join(broadcast(table), key, "left")
    hot_keys = find_hot_keys(rows, key) if skewed else ()
    all_columns_sql = ", ".join(f"`{name}`" for name in rows.columns)
    joined_df = packed_lookup(rows, key, table, key, hot_keys, by=all_columns_sql)
    return joined_df.select(key, *joined_df.drop(key).columns)


def packed_lookup(
    rows: DataFrame,
    named: str,
    table: DataFrame,
    key: str,
    busy: Sequence[str | None],
    by: str,
) -> DataFrame:
    """Join like :func:`spread_lookup`, but shuffle both sides as packed batches.

    ``named`` is the SQL join key of ``rows``, ``busy`` lists the hot keys, and ``by`` is the SQL
    hashed to salt them. Both sides are counted first, so they should be materialized.

    Spark cannot prune unused columns from a packed batch, so select the required ones first.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        parallelism, math.ceil(max(rows.count(), table.count()) / _ROWS_PER_TASK)
    )
    probe_df = rows.withColumn("_key", expr(named))
    lookup_df = table.withColumnRenamed(key, "_key")
    if (
        n_tasks > _MAX_PACKED_BATCHES
        or probe_df.schema["_key"].dataType != lookup_df.schema["_key"].dataType
    ):
        return spread_lookup(rows, named, table, key, busy, by)

    is_hot_key = is_one_of("_key", [value for value in busy if value is not None])
    key_task, salted_task = (
        f"int(pmod(xxhash64({value}), {n_tasks}))" for value in ("_key", by)
    )
    probe_task = f"IF(_key IS NULL OR {is_hot_key}, {salted_task}, {key_task})"
    lookup_tasks = (
        f"explode(IF({is_hot_key}, sequence(0, {n_tasks - 1}), array({key_task})))"
    )
    probe_df = probe_df.withColumn("_task", expr(probe_task))
    lookup_df = lookup_df.where("_key IS NOT NULL").withColumn(
        "_task", expr(lookup_tasks)
    )
    if (key, dict(probe_df.dtypes)["_key"]) not in rows.dtypes:
        return _join_packed_batches(probe_df, lookup_df, n_tasks).drop("_key")

    # Shuffle the probe side's original key value only where it differs from the join key.
    compact_key_cols = {
        key: expr(f"nullif({key}, _key)"),
        "_same": equal_null(key, "_key"),
    }
    joined_df = _join_packed_batches(
        probe_df.withColumns(compact_key_cols), lookup_df, n_tasks
    )
    return joined_df.withColumn(key, expr(f"IF(_same, _key, {key})")).drop(
        "_key", "_same"
    )


def _join_packed_batches(rows: DataFrame, table: DataFrame, n_tasks: int) -> DataFrame:
    """Partition both sides by ``_task``, and left join them on ``_key`` within each partition."""
    empty_lookup = to_arrow_schema(_payload_schema(table)).empty_table()
    chunk_bytes = _CHUNK_BYTES
    # This column name keeps the shuffled columns visible in the query plan.
    payload_col = f"parcel({', '.join(_payload_schema(rows).names)})"

    # Nested functions are pickled by value, so the executors do not need this package installed.
    def iter_chunks(arrow_tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for arrow_table in arrow_tables:
            buffer.append(arrow_table)
            buffered_bytes += arrow_table.nbytes
            if buffered_bytes >= chunk_bytes:
                yield pa.concat_tables(buffer).combine_chunks()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_tables(buffer).combine_chunks()

    def pack(
        schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        options = {
            "compression": "zstd",
            "write_statistics": False,
            "store_schema": False,
        }
        for chunk in iter_chunks(map(pa.table, batches)):
            tasks = chunk["_task"].to_numpy()
            data = chunk.drop_columns("_task").cast(schema)
            target_tasks, payloads = np.unique(tasks), []
            for task in target_tasks:
                sink = pa.BufferOutputStream()
                pq.write_table(
                    data.take(np.flatnonzero(tasks == task)), sink, **options
                )
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.record_batch(
                {"task": target_tasks, "parcel": pa.array(payloads, pa.binary())}
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
        for batch in batches:
            for is_lookup, payload in zip(
                batch["is_table"], batch[payload_col], strict=True
            ):
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield is_lookup.as_py(), parquet_file.read(use_threads=False)

    def index_keys(side: pa.Table, index_col: str) -> pa.Table:
        return pa.table({"_key": side["_key"], index_col: np.arange(len(side))})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_table = empty_lookup
        for is_lookup, group in groupby(unpack(batches), key=lambda item: item[0]):
            arrow_tables = (arrow_table for _, arrow_table in group)
            if is_lookup:
                lookup_table = pa.concat_tables(arrow_tables).combine_chunks()
                continue
            for chunk in iter_chunks(arrow_tables):
                index_pairs = index_keys(chunk, "row").join(
                    index_keys(lookup_table, "match"),
                    "_key",
                    join_type="left outer",
                    use_threads=False,
                )
                left = chunk.take(index_pairs["row"])
                right = lookup_table.drop_columns("_key").take(index_pairs["match"])
                names = left.column_names + right.column_names
                yield from pa.table(left.columns + right.columns, names).to_batches(
                    10_000
                )

    def pack_side(df: DataFrame, is_lookup: bool) -> DataFrame:
        schema = to_arrow_schema(_payload_schema(df))
        packed_df = df.mapInArrow(partial(pack, schema), "task int, parcel binary")
        return packed_df.withColumn("is_table", lit(is_lookup))

    lookup_fields = (field for field in _payload_schema(table) if field.name != "_key")
    return (
        pack_side(table, is_lookup=True)
        .union(pack_side(rows, is_lookup=False))
        .withColumnRenamed("parcel", payload_col)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(desc("is_table"))
        .mapInArrow(join, StructType([*_payload_schema(rows), *lookup_fields]))
    )


def _payload_schema(df: DataFrame) -> StructType:
    return df.drop("_task").schema.toNullable()
