"""Read a directory of transaction files as a stream of micro-batches."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    shiftleft,
    split_part,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyloom import model
from tallyloom.functions.calendar import from_utc_ntz
from tallyloom.operators.relational import align_schema
from tallyloom.sources.deliveries import (
    LINE_COLUMNS,
    POSITION_BITS,
    TRANSACTION_JSON,
    SourceExtract,
    SourceFormat,
    add_line_numbers,
    percent_decode,
)
from tallyloom.sources.files import HIVE_DEFAULT_PARTITION

EVENT_COLUMNS = {**TRANSACTION_JSON.record_columns, "arrived_at": "timestamp"}
ARCHIVE_COLUMNS = {
    **model.LINEAGE_COLUMNS,
    "arrived_at": "timestamp_ntz",
    **model.TRANSACTION_FIELDS,
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """File stream that passes each new file to a handler once, as parsed records with a batch ID.

    The checkpoint tracks processed files. After a failure, the handler receives the same files
    with the same batch ID. A micro-batch always includes all pending files, because Spark's own
    per-trigger limit would select them by modification time rather than by name.
    """

    spark: SparkSession
    source: SourceExtract
    checkpoint_path: str

    def drain(self, handler: BatchHandler) -> None:
        """Process all currently available files, then return."""
        self._start(handler, availableNow=True).awaitTermination()

    def poll(
        self, handler: BatchHandler, poll_seconds: float, idle_seconds: float
    ) -> None:
        """Process files as they arrive, until the stream has been idle for ``idle_seconds``."""
        idle_since = time.monotonic()

        def handle_and_reset_idle_timer(records: DataFrame, batch_id: int) -> None:
            nonlocal idle_since
            idle_since = math.inf
            handler(records, batch_id)
            idle_since = time.monotonic()

        def is_idle() -> bool:
            return time.monotonic() - idle_since >= idle_seconds

        interval = f"{round(poll_seconds * 1000)} milliseconds"
        query = self._start(handle_and_reset_idle_timer, processingTime=interval)
        try:
            while not query.awaitTermination(poll_seconds):
                if is_idle():
                    # Finish processing any newly discovered files before stopping the query.
                    query.processAllAvailable()
                    if is_idle():
                        break
        finally:
            query.stop()

    def _start(self, handler: BatchHandler, **trigger_options) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(self._records(batch_df), batch_id)

        writer = (
            self._files()
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        return writer.option("checkpointLocation", self.checkpoint_path).start()

    def _files(self) -> DataFrame:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        path = self.source.path
        source_format = self.source.form
        if source_format is SourceFormat.FIELDS:
            archive = reader.schema(model.ddl(ARCHIVE_COLUMNS)).parquet(path)
            return archive.withColumn("arrived_at", from_utc_ntz(col("arrived_at")))
        if source_format is SourceFormat.LINES:
            lines = reader.schema(model.ddl(LINE_COLUMNS)).parquet(path)
        else:
            lines = reader.text(path)
        arrived_at_sql = "_metadata.file_modification_time AS arrived_at"
        return lines.selectExpr("*", "_metadata AS file", arrived_at_sql)

    def _records(self, df: DataFrame) -> DataFrame:
        if self.source.form is SourceFormat.FIELDS:
            return align_schema(df.withColumn("malformed", lit(False)), EVENT_COLUMNS)
        lines = (
            _merge_file_parts(add_line_numbers(df))
            if self.source.form is SourceFormat.TEXT
            else df
        )
        return align_schema(TRANSACTION_JSON.parse(lines), EVENT_COLUMNS)


def _merge_file_parts(lines: DataFrame) -> DataFrame:
    """Treat the part files in a ``file_name=...`` partition as one logical file with that name."""
    uri = col("file.file_path")
    partition_prefix = "/file_name="
    partition_value = substring_index(
        substring_index(uri, partition_prefix, -1), "/", 1
    )
    part_index = split_part("file_name", lit("-"), lit(2)).try_cast("bigint")
    lineage_overrides = {
        "file_name": percent_decode(
            percent_decode(replace(partition_value, lit(HIVE_DEFAULT_PARTITION)))
        ),
        "line_no": shiftleft(part_index, POSITION_BITS) + col("line_no"),
    }
    return lines.withColumns(
        {
            name: coalesce(when(uri.contains(partition_prefix), value), name)
            for name, value in lineage_overrides.items()
        }
    )
