"""A warehouse layer: a root directory with one subdirectory per table."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, trunc

from tallyloom.model import Table
from tallyloom.operators.relational import exclude_existing_keys
from tallyloom.sources.files import HIVE_DEFAULT_PARTITION, Location, StoragePath
from tallyloom.sources.swap import OverwriteScope, TableSwapper

Partitions = Collection[str | date | None]

_BUCKET_FILE_PATTERN = re.compile(r"bucket-([0-9]+)-.*")


def conform_to_table(
    df: DataFrame, table: Table, derived_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to the table schema. ``derived_columns`` maps names to SQL."""
    exprs = {name: f"`{name}`" for name in table.columns} | dict(derived_columns or {})
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
    )


@dataclass(frozen=True)
class Layer:
    """Reads and writes declared tables as ``parquet``, ``orc`` or, if installed, ``delta``.

    A table remains intact and readable until a write completes, so a write may read from the table
    it replaces.
    """

    spark: SparkSession
    root: Location
    table_format: str = "parquet"

    @cached_property
    def swap(self) -> TableSwapper:
        return TableSwapper(StoragePath(self.spark, self.root))

    def path(self, table: Table) -> str:
        return f"{self.swap.root}/{table.name}"

    def has(self, table: Table) -> bool:
        return StoragePath(self.spark, self.path(table)).exists()

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or selected partitions, using the declared schema to skip inference."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.path(table)} is missing; build it first")
        reader = self.spark.read.format(self.table_format)
        if self.table_format != "delta":
            reader = reader.schema(table.stored_ddl)
        df = reader.load(self.path(table))
        if partitions is not None:
            column = col(table.partition_by)
            df = df.filter(
                column.isin(list(partitions)) | column.isNull() & (None in partitions)
            )
        return df.selectExpr(*table.columns) if table.partition_by else df

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table using the schema stored in its files."""
        return self.spark.read.format(self.table_format).load(self.path(table))

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return it as read back from storage."""
        self._commit(table, self._writer(table, df), OverwriteScope.TABLE)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return the full table."""
        self._commit(table, self._writer(table, df), OverwriteScope.NOTHING)
        return self.read(table)

    def append_new(self, table: Table, df: DataFrame, *keys: str) -> DataFrame:
        """Append only rows whose keys are not yet in the table, making the write idempotent."""
        self.swap.finish()
        if self.has(table):
            df = exclude_existing_keys(df, self.read(table), keys)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, partitions: Partitions, df: DataFrame
    ) -> None:
        """Overwrite the given partitions, even with no rows, leaving the others untouched."""
        writer = self._writer(table, df)
        if self.table_format == "delta":
            values = ", ".join(f"'{value}'" for value in partitions)
            writer = writer.option(
                "replaceWhere", f"{table.partition_by} IN ({values})"
            )
        self._commit(table, writer, OverwriteScope.PARTITIONS, partitions)

    def replace_buckets(
        self,
        table: Table,
        bucket_col: Column,
        buckets: Collection[int],
        df: DataFrame,
        divided: bool = False,
    ) -> None:
        """Overwrite the given buckets of a Parquet or ORC table written only by this method.

        Bucket IDs appear only in file names, so readers see a flat directory with just the table's
        columns. If the renames are interrupted, retry the call. Set ``divided`` to skip the shuffle
        when ``df`` is already partitioned by bucket.
        """
        staging_dir = self.swap.incoming(table.name)
        table_dir = self.swap.root / table.name
        bucketed_df = conform_to_table(df, table).withColumn("bucket", bucket_col)
        bucketed_df = (
            bucketed_df if divided else bucketed_df.hint("rebalance", "bucket")
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", bucketed_df.columns[0])
        sorted_df.write.save(str(staging_dir), self.table_format, partitionBy="bucket")
        matches = filter(None, map(_BUCKET_FILE_PATTERN.fullmatch, table_dir.names()))
        stale_files: dict[int, list[str]] = {bucket_id: [] for bucket_id in buckets}
        for match in matches:
            stale_files.get(int(match[1]), []).append(match[0])
        for bucket_id, names in stale_files.items():
            bucket_dir = staging_dir / f"bucket={bucket_id}"
            for name in names:
                self.swap.retire(table_dir / name)
            for name in bucket_dir.names():
                (bucket_dir / name).move_to(table_dir / f"bucket-{bucket_id}-{name}")
        self.swap.retire(staging_dir)
        if not table_dir.names():
            self.write(table, df.limit(0))

    def expose(self, *tables: Table) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        df = conform_to_table(df, table)
        if table.month_of:
            df = df.withColumn(table.partition_by, trunc(table.month_of, "month"))
        writer = df.write.format(self.table_format)
        return writer.partitionBy(table.partition_by) if table.partition_by else writer

    def _commit(
        self,
        table: Table,
        writer: DataFrameWriter,
        scope: OverwriteScope,
        partitions: Partitions = (),
    ) -> None:
        if self.table_format == "delta":
            mode = "append" if scope is OverwriteScope.NOTHING else "overwrite"
            writer.save(self.path(table), mode=mode, partitionOverwriteMode="static")
            return
        staging_dir = self.swap.incoming(table.name)
        writer.save(str(staging_dir))
        for value in partitions:
            (
                staging_dir / f"{table.partition_by}={value or HIVE_DEFAULT_PARTITION}"
            ).make_folder()
        self.swap.commit(staging_dir, table.name, scope)
