"""Parquet tables versioned by batch ID, so replaying a batch is idempotent.

Each batch writes to its own directory, which is committed only once Spark adds ``_SUCCESS``.
Readers therefore never see a partial batch. A retry moves any failed output to ``_superseded``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, equal_null, lit, pmod, split, xxhash64

from tallyloom.model import Table
from tallyloom.operators.relational import broadcast_if_fits, create_literal_df
from tallyloom.sources.files import Location, StoragePath
from tallyloom.sources.layers import conform_to_table
from tallyloom.sources.swap import TableSwapper

_BUCKET_SEGMENT_PATTERN = re.compile(r"piece=([0-9]+)-of-([0-9]+)-since-([0-9]+)")


class BatchedTable:
    """A table stored as committed batches. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, root: Location, table: Table):
        self.spark = spark
        self.table = table
        self._swap = TableSwapper(StoragePath(spark, root))
        self.folder = self._swap.root / table.name
        # Batches are sequential, so every batch before the latest directory is committed.
        batch_dirs = (name for name in self.folder.names() if name.startswith("batch-"))
        self._last = (
            max((int(name.removeprefix("batch-")) for name in batch_dirs), default=0)
            - 1
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        last_id = self._last
        while self._marker(last_id + 1).exists():
            last_id += 1
        self._last = last_id
        return last_id

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:08d}"

    def _marker(self, batch_id: int) -> StoragePath:
        return StoragePath(self.spark, f"{self._path(batch_id)}/_SUCCESS")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, adding each row's batch ID as ``batch``."""
        if not paths:
            return create_literal_df(
                self.spark, [], {**self.table.columns, "batch": "bigint"}
            ).limit(0)
        df = self.spark.read.schema(self.table.ddl).parquet(*paths)
        batch_id_sql = (
            "split_part(substring_index(_metadata.file_path, '/batch-', -1), '/', 1)"
        )
        return df.selectExpr("*", f"bigint({batch_id_sql}) AS batch")

    def _write(self, batch_id: int, writer: DataFrameWriter) -> None:
        self._swap.retire(StoragePath(self.spark, self._path(batch_id)))
        writer.parquet(self._path(batch_id))
        if self.last_batch() != batch_id:
            raise RuntimeError(
                f"{self._path(batch_id)} lacks the _SUCCESS file that commits it"
            )


class AppendTable(BatchedTable):
    """An append-only table written in batches."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless it is already committed."""
        if batch_id > self.last_batch():
            self._write(batch_id, conform_to_table(df, self.table).write)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or a single committed batch."""
        df = (
            self.read_with_batch()
            if batch_id is None
            else self._scan([self._path(batch_id)])
        )
        return df.drop("batch")

    def read_with_batch(self) -> DataFrame:
        """Read all rows, with a ``batch`` column identifying the batch that appended each."""
        return self._scan(
            [self._path(batch_id) for batch_id in range(self.last_batch() + 1)]
        )


class _BucketSegment(NamedTuple):
    """A directory holding one bucket's changes from batches ``since`` through ``batch``."""

    since: int
    batch: int
    path: str


class UpsertTable(BatchedTable):
    """A table in which each batch upserts rows by key.

    Keys are hashed into buckets and sorted within files. A batch reads only the buckets for its
    keys and adds a segment to each containing just the changed rows. A new segment is compacted
    with earlier ones that span a similar number of batches, so both the segment count per bucket
    and write amplification are logarithmic.

    A key may have multiple rows, as long as they fit in one task. They are replaced together, or
    individually if ``sub_keys`` names the columns that identify a row within its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        table: Table,
        keys: Sequence[str],
        n_buckets: int = 16,
        sub_keys: Sequence[str] = (),
    ):
        super().__init__(spark, root, table)
        self.keys = list(keys)
        self._identity = [*keys, *sub_keys]
        self._n_buckets = n_buckets
        self._pieces: dict[int, list[_BucketSegment]] = {}
        self._listed = -1

    def bucket(self) -> Column:
        """Return the bucket ID expression. A non-empty table keeps its original bucket count."""
        self._list_new_batches()
        return pmod(xxhash64(*self.keys), lit(self._n_buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the non-empty buckets that the keys in ``df`` hash to."""
        bucket_col = self.bucket()
        bucket_rows = df.select(bucket_col).distinct().collect() if self._pieces else ()
        return [bucket_id for (bucket_id,) in bucket_rows if bucket_id in self._pieces]

    def changed_by(self, batch_id: int) -> list[int]:
        """Return the buckets written by ``batch_id``, which must be the latest batch."""
        self._list_new_batches()
        return [
            bucket_id
            for bucket_id, segments in self._pieces.items()
            if segments[-1].batch == batch_id
        ]

    def read(
        self, buckets: Collection[int] | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or one as of batch ``through``, limited to ``buckets`` if set."""
        live_segments = self._live(buckets, through)
        return self._newest(self._scan_pieces(live_segments), live_segments)

    def read_divided(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets with one shuffle that clusters each into a few partitions."""
        return self._newest_by_bucket(self._scan_pieces(self._live(buckets)))

    def look_up(
        self, keys: DataFrame, buckets: Collection[int], through: int
    ) -> DataFrame:
        """Look up ``keys`` as of batch ``through``, using ``buckets`` from :meth:`buckets_of`."""
        live_segments = self._live(buckets, through)
        lookup_df = keys.select(
            *(col(key).alias(f"_{key}") for key in self.keys)
        ).distinct()
        if len(live_segments) > 1:
            lookup_df = broadcast_if_fits(lookup_df)
        conditions = [equal_null(key, f"_{key}") for key in self.keys]
        return self._newest(
            self._scan_pieces(live_segments).join(lookup_df, conditions, "left_semi"),
            live_segments,
        )

    def upsert(self, batch_id: int, df: DataFrame, buckets: Collection[int]) -> None:
        """Upsert ``df`` and compact the given buckets, unless the batch is already committed."""
        if batch_id <= self.last_batch():
            return
        live_segments = self._live(buckets)
        to_compact = {}
        start_ids = [batch_id] * self._n_buckets
        for bucket_id, segments in live_segments.items():
            while segments and segments[-1].batch - segments[-1].since < 2 * (
                batch_id - start_ids[bucket_id] + 1
            ):
                start_ids[bucket_id] = segments[-1].since
                to_compact.setdefault(bucket_id, []).append(segments.pop())

        df = conform_to_table(df, self.table)
        if to_compact:
            combined_df = df.withColumn("batch", lit(batch_id)).union(
                self._scan_pieces(to_compact)
            )
            df = self._newest_by_bucket(combined_df)
        bucket_col = self.bucket()
        start_ids_col = split(lit(",".join(map(str, start_ids))), ",")
        segment_col = concat(
            bucket_col, lit(f"-of-{self._n_buckets}-since-"), start_ids_col[bucket_col]
        )
        df = df.withColumn("piece", segment_col)
        partitioned_df = df if to_compact else df.hint("rebalance", "piece")
        sorted_df = partitioned_df.sortWithinPartitions("piece", *self.keys)
        self._write(batch_id, sorted_df.write.partitionBy("piece"))

    def superseded(self) -> list[str]:
        """List directories no longer needed for reads or replay, for a retention job to delete."""
        prev_batch_id = self.last_batch() - 1
        live_segments = self._live(through=prev_batch_id)
        return [
            segment.path
            for bucket_id, segments in sorted(self._pieces.items())
            for segment in segments
            if segment.batch <= prev_batch_id
            and segment not in live_segments[bucket_id]
        ]

    def _list_new_batches(self) -> None:
        for batch_id in range(self._listed + 1, self.last_batch() + 1):
            batch_dir = StoragePath(self.spark, self._path(batch_id))
            for match in filter(
                None, map(_BUCKET_SEGMENT_PATTERN.fullmatch, batch_dir.names())
            ):
                bucket_id, self._n_buckets, start_id = map(int, match.groups())
                segment = _BucketSegment(start_id, batch_id, f"{batch_dir}/{match[0]}")
                self._pieces.setdefault(bucket_id, []).append(segment)
            self._listed = batch_id

    def _live(
        self, buckets: Collection[int] | None = None, through: int | None = None
    ) -> dict[int, list[_BucketSegment]]:
        """Return each bucket's segments not yet superseded by compaction, oldest first."""
        self._list_new_batches()
        segments = {}
        for bucket_id in self._pieces if buckets is None else buckets:
            segments[bucket_id] = []
            for segment in self._pieces.get(bucket_id, ()):
                if through is None or segment.batch <= through:
                    segments[bucket_id] = [
                        *(s for s in segments[bucket_id] if s.batch < segment.since),
                        segment,
                    ]
        return segments

    def _scan_pieces(
        self, bucket_segments: Mapping[int, list[_BucketSegment]]
    ) -> DataFrame:
        return self._scan(
            [
                segment.path
                for segments in bucket_segments.values()
                for segment in segments
            ]
        )

    def _newest_by_bucket(self, df: DataFrame) -> DataFrame:
        """Drop superseded rows, partitioning by bucket, or by sub-bucket if buckets are too few."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_sub_buckets = self._n_buckets * math.ceil(n_partitions / self._n_buckets)
        bucketed_df = df.withColumn(
            "_share", pmod(xxhash64(*self.keys), lit(n_sub_buckets))
        )
        latest_batch = F.max("batch").over(
            Window.partitionBy(*self._identity, "_share")
        )
        partitioned_df = bucketed_df.repartition("_share").withColumn(
            "_newest", latest_batch
        )
        return partitioned_df.filter("batch = _newest").drop(
            "batch", "_newest", "_share"
        )

    def _newest(
        self, df: DataFrame, live_segments: Mapping[int, list[_BucketSegment]]
    ) -> DataFrame:
        """Drop rows superseded by a later batch. A bucket with a single live segment has none."""
        if any(len(segments) > 1 for segments in live_segments.values()):
            latest_batch = F.max("batch").over(Window.partitionBy(*self._identity))
            df = df.withColumn("_newest", latest_batch).filter("batch = _newest")
        return df.drop("batch", "_newest")
