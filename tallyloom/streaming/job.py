"""Streaming job that validates each micro-batch once and applies it to every view."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyloom.model import Table
from tallyloom.operators.keys import add_sequence_key
from tallyloom.operators.relational import broadcast_if_fits, fits_in_broadcast
from tallyloom.quality.rules import RuleConfig
from tallyloom.session import run_concurrently, configure_session
from tallyloom.settings import StreamSettings
from tallyloom.sources.deliveries import SourceFormat
from tallyloom.sources.files import StoragePath
from tallyloom.sources.scratch import WorkingTable
from tallyloom.sources.swap import TableSwapper
from tallyloom.sources.versioned import AppendTable, UpsertTable
from tallyloom.streaming.admission import (
    ACCEPTED_EVENTS,
    EventValidator,
    get_distinct_keys,
)
from tallyloom.streaming.feed import EVENT_COLUMNS, Feed
from tallyloom.streaming.view import MicroBatch, ServedView, View

_ACCOUNT_COLUMNS = (
    "account_id",
    "customer_ref",
    "account_type",
    "credit_limit",
    "current_balance",
)
_ACCOUNTS_PER_BUCKET = 100_000

_RECEIVED_EVENTS = Table("received_events", EVENT_COLUMNS)
_ACCEPTED_IDS = Table("accepted_ids", {"transaction_id": "string"})

log = logging.getLogger(__name__)


class StreamJob:
    """Applies a feed to a set of views, persisting all state under the output path.

    A batch's accepted events are committed first. The deduplication state (accepted IDs) and each
    view then commit independently, reading only state from earlier batches. Retries are therefore
    idempotent: after a failure at any point, the replayed batch performs only the missing writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        accounts: DataFrame,
        rule_config: RuleConfig,
        views: Sequence[type[View]],
    ):
        self.spark = configure_session(spark)
        n_buckets = (
            settings.state_buckets or 1 + accounts.count() // _ACCOUNTS_PER_BUCKET
        )
        self.settings = settings = replace(settings, state_buckets=n_buckets)
        output_path = settings.output_path
        self.accepted = AppendTable(spark, output_path, ACCEPTED_EVENTS)
        self.ids = UpsertTable(
            spark, output_path, _ACCEPTED_IDS, ["transaction_id"], n_buckets
        )
        self._received = AppendTable(spark, output_path, _RECEIVED_EVENTS)
        view_classes = dict.fromkeys(
            view_cls for view in views for view_cls in (*view.requires, view)
        )
        self.views = {view_cls: view_cls(spark, settings) for view_cls in view_classes}
        self.accounts = accounts.select(*_ACCOUNT_COLUMNS)
        self._named_accounts = WorkingTable("batch-accounts")
        self._repeats = WorkingTable("batch-repeats")
        self._book = rule_config

        self._output = StoragePath(spark, output_path)
        checkpoint = self._output / "_checkpoint"
        if self.accepted.last_batch() >= 0 and not checkpoint.exists():
            raise RuntimeError(
                f"{checkpoint} is gone; replay the feed into a new output path"
            )
        self._feed = Feed(spark, settings.feed, str(checkpoint))

    def read(self, view_cls: type[View]) -> DataFrame:
        return self.views[view_cls].read()

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions, for a retention job to delete."""
        stores = [self.ids, *(view.store for view in self.views.values())]
        versioned_stores = [
            TableSwapper(self._output),
            *(s for s in stores if isinstance(s, UpsertTable)),
        ]
        return [path for store in versioned_stores for path in store.superseded()]

    def run(self, after_batch: Callable[[], None] = lambda: None) -> None:
        """Process pending files and, if ``idle_seconds`` is set, poll until the feed is idle."""

        def process_source_batch(source_df: DataFrame, source_batch_id: int) -> None:
            for batch_id, records in self._batches(source_df, source_batch_id):
                if batch_id >= self.accepted.last_batch():
                    self._apply(records, batch_id)
                    log.info("Applied micro-batch %d", batch_id)
                    after_batch()

        if self.settings.idle_seconds is None:
            self._feed.drain(process_source_batch)
        else:
            self._feed.poll(
                process_source_batch,
                self.settings.poll_seconds,
                self.settings.idle_seconds,
            )
        for view in self.views.values():
            if isinstance(view, ServedView) and not view.layer.has(view.table):
                view.layer.write(view.table, view.read())

    def _batches(
        self, source_df: DataFrame, source_batch_id: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Split one Spark source batch into ``(batch_id, records)`` pairs, in file name order."""
        if (
            self.settings.feed.form is not SourceFormat.FIELDS
            or self.settings.max_files_per_batch
        ):
            # Stage the records so that text is parsed only once, line numbers stay stable if a
            # replay splits the files differently, and each batch can skip other batches' rows.
            self._received.append(source_batch_id, source_df)
            source_df = self._received.read(source_batch_id)
        first_batch_id, boundaries = self._cuts(source_df, source_batch_id)
        file_name = col("file_name")
        for batch_id, (start, end) in enumerate(
            pairwise([None, *boundaries, None]), first_batch_id
        ):
            records = (
                source_df if start is None else source_df.filter(file_name >= start)
            )
            yield batch_id, (
                records
                if end is None
                else records.filter((file_name < end) | file_name.isNull())
            )

    def _cuts(
        self, source_df: DataFrame, source_batch_id: int
    ) -> tuple[int, list[str]]:
        """Return the first batch ID and the first file name of each subsequent batch.

        These are persisted before any batch is applied, so a replay uses the same boundaries even
        if the settings have changed.
        """
        manifest_path = self._output / f"_batches/{source_batch_id}.json"
        if not manifest_path.exists():
            boundaries = []
            batch_size = self.settings.max_files_per_batch
            if batch_size:
                file_names = source_df.select("file_name").dropna().distinct()
                ranked = add_sequence_key(file_names, "before", ["file_name"], after=-1)
                boundary_files = ranked.filter(
                    f"before > 0 AND before % {batch_size} = 0"
                ).orderBy("before")
                boundaries = [row.file_name for row in boundary_files.collect()]
            temp_path = self._output / f"_batches/{source_batch_id}.draft"
            temp_path.write_text(
                json.dumps([self.accepted.last_batch() + 1, boundaries])
            )
            temp_path.move_to(manifest_path)
        return tuple(json.loads(manifest_path.read_text()))

    def _apply(self, records: DataFrame, batch_id: int) -> None:
        stale_views = [
            v.table.name
            for v in self.views.values()
            if v.store.last_batch() < batch_id - 1
        ]
        if stale_views:
            raise RuntimeError(
                f"{stale_views} missed earlier batches; replay the feed into a new path"
            )
        accounts = self._accounts_for(records)
        validator = EventValidator(records, accounts, self._book)
        incoming_ids = get_distinct_keys(records, "transaction_id")
        id_buckets = self.ids.buckets_of(incoming_ids)
        duplicate_ids = self.ids.look_up(incoming_ids, id_buckets, through=batch_id - 1)
        if id_buckets:
            duplicate_ids = broadcast_if_fits(self._repeats.replace(duplicate_ids))
        self.accepted.append(batch_id, validator.accepted(duplicate_ids))

        accepted = self.accepted.read(batch_id)
        get_rejected = partial(validator.refused, accepted)
        batch = MicroBatch(batch_id, records, accepted, get_rejected, accounts)

        def update_view(view: View) -> None:
            if view.store.last_batch() < batch_id:
                view.apply(batch)
            view.publish(batch)

        writes = [partial(self.ids.upsert, batch_id, accepted, id_buckets)]
        writes += [partial(update_view, view) for view in self.views.values()]
        if self.settings.parallel_writes:
            run_concurrently(self.spark, *writes)
        else:
            for write in writes:
                write()

    def _accounts_for(self, records: DataFrame) -> DataFrame:
        """Return the accounts a batch needs, to avoid shuffling the full table for every batch.

        If the batch's keys fit in a broadcast, a large accounts table only needs to be scanned.
        """
        if self._accounts_are_few:
            return broadcast(self.accounts)
        account_ids = broadcast_if_fits(get_distinct_keys(records, "account_id"))
        batch_accounts = self.accounts.join(account_ids, "account_id", "left_semi")
        return broadcast_if_fits(self._named_accounts.replace(batch_accounts))

    @cached_property
    def _accounts_are_few(self) -> bool:
        return fits_in_broadcast(self.accounts)
