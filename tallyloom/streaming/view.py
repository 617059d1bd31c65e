"""Base classes for the materialized views maintained by the streaming job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.model import Table
from tallyloom.settings import StreamSettings
from tallyloom.sources.layers import Layer
from tallyloom.sources.versioned import AppendTable, UpsertTable


@dataclass(frozen=True)
class MicroBatch:
    """A batch's input ``records``, its accepted and rejected events, and the silver accounts."""

    number: int
    records: DataFrame
    accepted: DataFrame
    refused: Callable[[], DataFrame]
    accounts: DataFrame


class View(ABC):
    """An incrementally updated materialized view. Each batch is committed at most once."""

    table: ClassVar[Table]
    requires: ClassVar[Sequence[type[View]]] = ()
    store: AppendTable | UpsertTable

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Commit the batch's changes to the table."""

    def publish(self, batch: MicroBatch) -> None:
        """Make a committed batch visible to external readers. Called again after a failure."""

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.store.read()


class LogView(View):
    """An append-only view."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.store = AppendTable(spark, settings.output_path, self.table)

    @abstractmethod
    def new_rows(self, batch: MicroBatch) -> DataFrame:
        """Return the rows to append for the batch."""

    def apply(self, batch: MicroBatch) -> None:
        self.store.append(batch.number, self.new_rows(batch))


class MergedView(View):
    """A view that merges each batch with the prior state of its ``keys`` and upserts the result."""

    keys: ClassVar[Sequence[str]]
    within_key: ClassVar[Sequence[str]] = ()
    state: ClassVar[Table | None] = None

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.store = UpsertTable(
            spark,
            settings.output_path,
            self.state or self.table,
            self.keys,
            settings.state_buckets,
            self.within_key,
        )

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Reduce accepted events to the input that ``merge`` needs, before any joins."""

    @abstractmethod
    def merge(
        self, summary: DataFrame, prior_state: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Return the rows to upsert: all rows for each affected key, unless ``within_key`` is set."""

    def apply(self, batch: MicroBatch) -> None:
        summary = self.summarise(batch.accepted)
        buckets = self.store.buckets_of(summary)
        prior_state = self.store.look_up(summary, buckets, through=batch.number - 1)
        self.store.upsert(
            batch.number, self.merge(summary, prior_state, batch), buckets
        )


class ServedView(MergedView):
    """A view whose current rows are also published as a serving table that any engine can read."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.layer = Layer(spark, settings.output_path, settings.table_format)
        self._receipts = self.store.folder / "_published"

    def served(self, state: DataFrame) -> DataFrame:
        """Convert state rows to serving table rows."""
        return state

    def read(self) -> DataFrame:
        return self.served(self.store.read())

    def publish(self, batch: MicroBatch) -> None:
        """Rewrite the buckets changed by the batch, or the whole table when using Delta."""
        if self.layer.table_format == "delta":
            self.layer.write(self.table, self.read())
        else:
            buckets = self.store.changed_by(batch.number)
            df = self.served(self.store.read_divided(buckets))
            self.layer.replace_buckets(
                self.table, self.store.bucket(), buckets, df, divided=True
            )
        (self._receipts / str(batch.number)).write_text("")

    def publication_times(self) -> dict[int, int]:
        """Map each batch ID to its publication time, in Unix milliseconds."""
        return {
            int(n): (self._receipts / n).modified_millis()
            for n in self._receipts.names()
        }
