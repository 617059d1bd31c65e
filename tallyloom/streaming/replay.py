"""Replay an archived feed as files, to rebuild its tables or test a change."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.sources.deliveries import SourceExtract, SourceFormat
from tallyloom.sources.files import HIVE_DEFAULT_PARTITION, StoragePath
from tallyloom.sources.scratch import scratch_path


class Replay:
    """Delivers archived files to a landing directory, unchanged and in ``file_name`` order.

    The archive is staged in a single distributed write, with one partition per source file.
    Landing a file then only requires renaming its partition directory.
    """

    def __init__(self, archive: DataFrame, source_format: SourceFormat):
        spark = archive.sparkSession
        root = StoragePath(spark, scratch_path(spark, "replay"))
        self._waiting = root / "waiting"
        self._landing = root / "landing"
        self._landing.make_folder()
        if source_format is SourceFormat.TEXT:
            writer = archive.select("file_name", "line").write.partitionBy("file_name")
            writer.text(str(self._waiting))
        else:
            writer = archive.withColumn("file", col("file_name")).write.partitionBy(
                "file"
            )
            writer.parquet(str(self._waiting))

        partition_dirs = (name for name in self._waiting.names() if "=" in name)
        self._folders = {
            _parse_file_name(dir_name): dir_name for dir_name in partition_dirs
        }
        self.feed = SourceExtract(str(self._landing), source_format)
        self.pending = sorted(self._folders)
        self.landed_millis: dict[str, int] = {}

    def land(self, n_files: int) -> None:
        """Move the next ``n_files`` pending files to the landing directory."""
        for file_name in self.pending[:n_files]:
            partition_dir = self._folders[file_name]
            (self._waiting / partition_dir).move_to(self._landing / partition_dir)
            self.landed_millis[file_name] = time.time_ns() // 1_000_000
        del self.pending[:n_files]

    def waves(self, max_batches: int) -> Iterator[None]:
        """Land the pending files in at most ``max_batches`` even batches, one per iteration."""
        batch_size = math.ceil(len(self.pending) / max_batches)
        while self.pending:
            self.land(batch_size)
            yield


def _parse_file_name(partition_dir: str) -> str:
    return unquote(partition_dir.partition("=")[2].replace(HIVE_DEFAULT_PARTITION, ""))
