"""Queries that replay the archived feed through the streaming job and read its output tables."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tallyloom.functions.measures import sum_money
from tallyloom.model import MONEY_TOTAL, Table
from tallyloom.plans.run import STANDARD_VIEWS, build_stream_job
from tallyloom.queries.archive import Archive
from tallyloom.session import run_concurrently
from tallyloom.sources.deliveries import SourceFormat
from tallyloom.sources.versioned import AppendTable
from tallyloom.streaming import freshness, ingest, monitors
from tallyloom.streaming.audit import audit_stream
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.logs import FileLog, RefusedEvents
from tallyloom.streaming.replay import Replay
from tallyloom.streaming.serving import CurrentBalances, RecentTransactions
from tallyloom.streaming.view import MicroBatch, View

# Number of micro-batches per replay. Results do not depend on this value.
WAVES = 2

SERVING_VIEWS = (CurrentBalances, RecentTransactions)

_READER_SNAPSHOTS = Table(
    "readings",
    {
        "file_name": "string",
        "table_name": "string",
        "row_count": "bigint",
        "account_count": "bigint",
        "total_money": MONEY_TOTAL,
        "newest_event": "timestamp",
    },
)


def prepare_replay(archive: Archive, **options) -> Replay:
    """Write the accounts table and stage the feed for replay. ``options`` are stream settings."""
    _, replay = run_concurrently(
        archive.spark, archive.store_accounts, lambda: archive.replay_feed(**options)
    )
    return replay


def replay_into(
    archive: Archive, *views: type[View], num_batches: int = WAVES
) -> StreamJob:
    """Replay the whole feed in batches, applying each batch to the views."""
    replay = prepare_replay(archive)
    job = build_stream_job(archive.warehouse, views)
    for _ in replay.waves(num_batches):
        job.run()
    return job


def _replay_and_read_view(
    spark: SparkSession, folder: str, view: type[View]
) -> DataFrame:
    return replay_into(Archive(spark, folder), view).read(view)


def stream_accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted stream events: valid, matched to a known account and deduplicated by ID."""
    accepted = replay_into(Archive(spark, folder)).accepted.read()
    return accepted.select(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "transaction_type",
        "amount",
        "channel",
        "dq_flag",
        "file_name",
        "line_no",
    )


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected stream events with their rejection reasons."""
    return _replay_and_read_view(spark, folder, RefusedEvents).drop("raw_record")


def stream_current_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current balance of each account updated by the feed."""
    return _replay_and_read_view(spark, folder, CurrentBalances).drop("updated_at")


def stream_recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's 50 most recent stream events."""
    return _replay_and_read_view(spark, folder, RecentTransactions).drop("updated_at")


def stream_publish_for_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Process a backlog, reading the serving tables by path to record metrics after each file."""
    archive = Archive(spark, folder)
    replay = prepare_replay(archive, max_files_per_batch=1)
    file_names = iter(list(replay.pending))
    replay.land(len(replay.pending))
    settings = archive.settings
    snapshots = AppendTable(spark, archive.output, _READER_SNAPSHOTS)

    def summarise_table(
        file_name: str, table: str, money_column: str, time_column: str
    ) -> DataFrame:
        df = spark.read.load(
            f"{settings.stream.output_path}/{table}", settings.table_format
        )
        return df.agg(
            lit(file_name),
            lit(table),
            count("*"),
            count_distinct("account_id"),
            sum_money(money_column),
            F.max(time_column),
        ).toDF(*_READER_SNAPSHOTS.columns)

    def record_snapshot() -> None:
        file_name = next(file_names)
        time_column = "transaction_timestamp"
        balances = summarise_table(
            file_name, "current_balances", "current_balance", f"last_{time_column}"
        )
        recent = summarise_table(
            file_name, "recent_transactions", "amount", time_column
        )
        snapshots.append(snapshots.last_batch() + 1, balances.union(recent))

    build_stream_job(archive.warehouse, SERVING_VIEWS).run(after_batch=record_snapshot)
    return snapshots.read()


def stream_window_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return stream transaction volume by five-minute window, channel and type."""
    return _replay_and_read_view(spark, folder, monitors.WindowVolume)


def stream_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return stream events that overdraw an account or breach its credit limit."""
    return _replay_and_read_view(spark, folder, monitors.LimitAlerts)


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten-minute windows where an account's debit count or amount triggers an alert."""
    return _replay_and_read_view(spark, folder, monitors.VelocityAlerts)


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's stream activity grouped into sessions."""
    return _replay_and_read_view(spark, folder, monitors.ActivitySessions)


def stream_freshness_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare event and serving row freshness to the five-minute target, by feed arrival time."""
    return freshness.freshness_on_arrival(
        replay_into(Archive(spark, folder), *SERVING_VIEWS)
    )


def audit_stream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full streaming job and audit its tables against their schemas and the event logs."""
    archive = Archive(spark, folder)
    return audit_stream(replay_into(archive, *STANDARD_VIEWS))


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the transaction files as text, stream them into bronze, and summarise each file."""
    archive = Archive(spark, folder)
    replay = Replay(archive.table("transaction_lines"), SourceFormat.TEXT)
    bronze = ingest.BronzeStream(spark, replay.feed, archive.settings.bronze_path)
    for _ in replay.waves(WAVES):
        bronze.run()
    return ingest.summarise_files(bronze.table.read())


def _run_polling_job(archive: Archive, *views: type[View]) -> tuple[StreamJob, Replay]:
    """Run a polling job until its idle timeout, landing more files after each micro-batch."""
    replay = prepare_replay(archive, poll_seconds=0.1, idle_seconds=0.5)
    job = build_stream_job(archive.warehouse, views)
    batches = replay.waves(WAVES)
    next(batches, None)
    job.run(after_batch=lambda: next(batches, None))
    return job, replay


def stream_poll_until_idle(spark: SparkSession, folder: str) -> DataFrame:
    """Update both serving tables as files arrive, and return the log of processed files."""
    job, _ = _run_polling_job(Archive(spark, folder), *SERVING_VIEWS, FileLog)
    return job.read(FileLog)


def stream_live_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure a running job's latency from event arrival until both serving tables are readable."""
    job, replay = _run_polling_job(Archive(spark, folder), *SERVING_VIEWS)
    return freshness.measure_latency(job, replay.landed_millis)


class _FailingRecentTransactions(RecentTransactions):
    """The table of recent transactions while its storage is down."""

    message = "Recovery drill: the table of recent transactions cannot be written"

    def apply(self, batch: MicroBatch) -> None:
        raise OSError(self.message)


def stream_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: stop halfway, fail between the two table writes, resume, then rerun.

    Each run creates a new job, so the runs share state only through storage.
    """
    archive = Archive(spark, folder)
    replay = prepare_replay(archive, parallel_writes=False)

    def run_new_job(*views: type[View]) -> StreamJob:
        job = build_stream_job(archive.warehouse, views)
        job.run()
        return job

    replay.land(len(replay.pending) // 2)
    balances_at_stop = run_new_job(*SERVING_VIEWS).read(CurrentBalances)
    replay.land(len(replay.pending))
    try:
        run_new_job(CurrentBalances, _FailingRecentTransactions)
    except StreamingQueryException as exc:
        if _FailingRecentTransactions.message not in str(exc):
            raise
    run_new_job(*SERVING_VIEWS)
    final_job = run_new_job(*SERVING_VIEWS)

    recent_totals = (
        final_job.read(RecentTransactions)
        .groupBy("account_id")
        .agg(
            count("*").alias("recent_rows"), sum_money("amount").alias("recent_amount")
        )
    )
    return (
        balances_at_stop.selectExpr("account_id", "current_balance AS balance_at_stop")
        .join(final_job.read(CurrentBalances).drop("updated_at"), "account_id", "right")
        .join(recent_totals, "account_id", "left")
    )
