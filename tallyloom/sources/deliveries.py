"""Source extract locations, formats and record readers.

Every format produces the same record schema: ``line_no`` (the position in delivery order, with
gaps), ``file_name``, the extract's fields as strings, ``malformed`` and ``raw_line``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    raise_error,
    replace,
    shiftleft,
    substring_index,
    url_decode,
    when,
)

from tallyloom import model
from tallyloom.operators.keys import position_in_partition, add_sequence_key
from tallyloom.operators.relational import align_schema, derive, fits_in_broadcast
from tallyloom.sources.csv_lines import column_names, parse_csv_lines, validate_header
from tallyloom.sources.files import StoragePath
from tallyloom.sources.json_lines import parse_json_lines

LINE_COLUMNS = model.LINEAGE_COLUMNS | {"line": "string"}

# For text files, line_no packs the file rank into the high bits and the position into the low 40.
POSITION_BITS = 40
_MAX_FILES = 1 << (63 - POSITION_BITS)

# Repartitioning is only worth the shuffle at this task count multiple and input size per task.
_MIN_PARALLELISM_GAIN = 4
_MIN_TASK_BYTES = 256 << 10


class SourceFormat(StrEnum):
    TEXT = "text"
    """Raw CSV or JSON Lines files from the supplier."""
    LINES = "lines"
    """A Parquet archive of the raw lines: ``line_no``, ``file_name`` and ``line``."""
    FIELDS = "fields"
    """A Parquet archive of parsed records: ``line_no`` and the extract's fields."""


@dataclass(frozen=True)
class SourceLayout:
    """The schema and line format (CSV or JSON) of an extract."""

    fields: Mapping[str, str]
    is_csv: bool

    @property
    def record_columns(self) -> dict[str, str]:
        return {**model.LINEAGE_COLUMNS, **self.fields, **model.PARSING_COLUMNS}

    def parse(self, lines: DataFrame, header: str | None = None) -> DataFrame:
        """Parse lines into records. Without a ``header``, CSV uses the declared field order."""
        if self.is_csv:
            return parse_csv_lines(lines, header or ",".join(self.fields))
        return parse_json_lines(lines, self.fields, model.TOKEN_FIELDS)


CUSTOMER_CSV = SourceLayout(model.CUSTOMER_FIELDS, is_csv=True)
ACCOUNT_CSV = SourceLayout(model.ACCOUNT_FIELDS, is_csv=True)
TRANSACTION_JSON = SourceLayout(model.TRANSACTION_FIELDS, is_csv=False)


@dataclass(frozen=True)
class SourceExtract:
    """A file, directory or glob containing one extract. Text files are ordered by name."""

    path: str
    form: SourceFormat = SourceFormat.TEXT

    def files(self, spark: SparkSession) -> DataFrame:
        """List the ``file_name`` of each source file, plus the ``uri`` for text files."""
        if self.form is not SourceFormat.TEXT:
            return (
                spark.read.schema("file_name string")
                .parquet(self.path)
                .dropna()
                .distinct()
            )
        uris = spark.read.load(self.path, "binaryFile").selectExpr(
            "_metadata.file_path AS uri"
        )
        return uris.withColumn(
            "file_name", percent_decode(substring_index("uri", "/", -1))
        )

    def records(
        self,
        spark: SparkSession,
        layout: SourceLayout,
        file_filter: DataFrame | None = None,
        rank_offset: int = 0,
    ) -> DataFrame:
        """Read records from all files, or only those named in ``file_filter``.

        ``file_filter`` must be materialized. ``rank_offset`` is the number of preceding files.
        """
        if self.form is SourceFormat.TEXT:
            records = self._text_records(spark, layout, file_filter, rank_offset)
        elif self.form is SourceFormat.LINES:
            records = layout.parse(self._archive(spark, LINE_COLUMNS, file_filter))
        else:
            archive = self._archive(
                spark, {**model.LINEAGE_COLUMNS, **layout.fields}, file_filter
            )
            records = archive.withColumn("malformed", lit(False))
        return align_schema(records, layout.record_columns)

    def _archive(
        self,
        spark: SparkSession,
        columns: Mapping[str, str],
        file_filter: DataFrame | None,
    ) -> DataFrame:
        df = repartition_if_needed(
            spark.read.schema(model.ddl(columns)).parquet(self.path)
        )
        if file_filter is None:
            return df
        # The lower bound is pushed down to the scan, which skips the row groups of earlier files.
        min_name = lit(file_filter.agg(F.min("file_name")).first()[0])
        return df.filter(col("file_name") >= min_name).join(
            file_filter, "file_name", "left_semi"
        )

    def _text_records(
        self,
        spark: SparkSession,
        layout: SourceLayout,
        file_filter: DataFrame | None,
        rank_offset: int,
    ) -> DataFrame:
        files, paths = self.files(spark), [self.path]
        if file_filter is not None:
            files = files.join(file_filter, "file_name", "left_semi")
            paths = [unquote(file.uri) for file in files.collect()]
        n_files, n_names, first_uri = files.selectExpr(
            "count(*)", "count(DISTINCT file_name)", "min_by(uri, file_name)"
        ).first()
        if n_names < n_files:
            raise ValueError(
                f"The files of {self.path} need different names to have an order"
            )
        if rank_offset + n_files > _MAX_FILES:
            raise ValueError(f"Cannot number the lines of more than {_MAX_FILES} files")

        lines = add_line_numbers(
            spark.read.text(paths).selectExpr("value", "_metadata AS file")
        )
        header = (
            _read_csv_header(spark, unquote(first_uri), layout)
            if layout.is_csv and first_uri
            else None
        )
        if header:
            lines = validate_header(lines, header)
        ranked = (
            _with_file_rank(lines, files)
            if n_files > 1
            else derive(lines, {"_rank": "0L"})
        )
        line_no = shiftleft(col("_rank") + rank_offset, POSITION_BITS) + col("line_no")
        return layout.parse(ranked.withColumn("line_no", line_no), header)


def _with_file_rank(lines: DataFrame, files: DataFrame) -> DataFrame:
    ranks = add_sequence_key(
        files.select("file_name"), "_rank", ["file_name"], after=-1
    )
    ranks = broadcast(ranks) if fits_in_broadcast(ranks) else ranks
    return lines.join(ranks, "file_name", "left")


def repartition_if_needed(archive: DataFrame) -> DataFrame:
    """Repartition an archive if it has too few row groups to use the available cores."""
    spark = archive.sparkSession
    files = archive.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(files) * _MIN_PARALLELISM_GAIN > n_cores:
        return archive
    total_bytes = sum(StoragePath(spark, unquote(uri)).size() for uri in files)
    n_tasks = min(n_cores, total_bytes // _MIN_TASK_BYTES)
    if n_tasks < _MIN_PARALLELISM_GAIN:
        return archive
    # Counting non-empty partitions reads only the files' row counts, not column data.
    n_nonempty = len(
        archive.select(position_in_partition().alias("at")).filter("at = 0").collect()
    )
    return (
        archive.repartition(n_tasks, "line_no")
        if n_nonempty * _MIN_PARALLELISM_GAIN <= n_tasks
        else archive
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``file_name`` to a text scan whose metadata is selected as ``file``.

    Numbers increase monotonically within each file without a shuffle or a second scan. Each split
    numbers its lines from its byte offset and has no more lines than bytes, so ranges never overlap.
    """
    offset = col("file.file_block_start")
    length = col("file.file_block_length")
    position = col("_position")
    exceeds_split = (position >= length) & (offset + length < col("file.file_size"))
    error = raise_error(
        "Lines cannot be numbered under spark.sql.files.maxPartitionNum"
    )
    return (
        text_df.withColumn("_position", position_in_partition())
        .withColumn(
            "line_no", when(exceeds_split, error).otherwise(offset + position + 1)
        )
        .withColumn(
            "file_name", percent_decode(substring_index("file.file_path", "/", -1))
        )
        .withColumnRenamed("value", "line")
    )


def percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def restore_files(lines: DataFrame, path: str) -> SourceExtract:
    """Write archived lines to a new directory as text files whose names sort in line order."""
    lines.orderBy("line_no").select("line").write.text(path)
    return SourceExtract(path)


def _read_csv_header(
    spark: SparkSession, path: str, layout: SourceLayout
) -> str | None:
    """Return the file's first non-blank line if it contains any expected column name."""
    row = spark.read.text(path).filter("trim(value) != ''").first()
    return (
        row.value if row and set(column_names(row.value)) & set(layout.fields) else None
    )
