"""Tests for the streaming job, using real JSON Lines files and a replayed archive."""

from __future__ import annotations

import os
import threading
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans import history
from tallyloom.plans.bronze import delivered
from tallyloom.plans.entities import ACCOUNTS
from tallyloom.plans.run import STANDARD_VIEWS, build_stream_job
from tallyloom.plans.silver import build_silver
from tallyloom.plans.warehouse import Warehouse
from tallyloom.queries.archive import Archive
from tallyloom.queries.streams import prepare_replay, stream_live_latency
from tallyloom.settings import StreamSettings
from tallyloom.sources.deliveries import SourceExtract, SourceFormat
from tallyloom.streaming import freshness, monitors
from tallyloom.streaming.audit import audit_stream
from tallyloom.streaming.ingest import BronzeStream, summarise_files
from tallyloom.streaming.logs import FileLog, RefusedEvents
from tallyloom.streaming.replay import Replay
from tallyloom.streaming.serving import CurrentBalances, RecentTransactions
from tests.support import (
    NO_BROADCAST_CONF,
    account,
    to_multiset,
    collect_by_key,
    session_conf,
    run_reference_sql,
    create_warehouse_with_text_sources,
    transaction,
    write_jsonl,
)


@pytest.fixture(scope="module")
def batch_side(spark, tmp_path_factory):
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path_factory.mktemp("accounts")
    )
    build_silver(warehouse, delivered, through=ACCOUNTS)
    return warehouse.settings


@pytest.fixture
def feed(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def new_job(spark, batch_side, feed, tmp_path):
    """Return a job factory; each call simulates a restart. Account A1 starts at 100.00."""

    def create_job(views=STANDARD_VIEWS, **options):
        stream_settings = StreamSettings(
            SourceExtract(str(feed)), str(tmp_path / "out"), **options
        )
        return build_stream_job(
            Warehouse(spark, replace(batch_side, stream=stream_settings)), views
        )

    return create_job


def make_event(
    transaction_id: str, transaction_type: str, amount: int, time: str, **overrides
) -> dict:
    fields = {
        "transaction_type": transaction_type,
        "amount": str(amount),
        "transaction_time": f"{time}:00",
    }
    return transaction(transaction_id, **fields | overrides)


def get_current_balance(job) -> Decimal:
    return job.read(CurrentBalances).first().current_balance


def test_handles_late_duplicate_evicted_and_orphaned_events(new_job, feed):
    first = make_event("t1", "CREDIT", 50, "10:00")
    second = make_event("t2", "DEBIT", 20, "10:01")
    steps = [
        ([first, second], 130, {"t1", "t2"}),
        (
            [make_event("t3", "FEE", 5, "10:05", channel=None), second],
            125,
            {"t2", "t3"},
        ),
        (
            [
                make_event("t4", "REVERSAL", 20, "09:00"),
                make_event("t1", "FEE", 9, "11:00"),
            ],
            145,
            {"t2", "t3"},
        ),
        (
            [make_event("t5", "FEE", 1, "12:00", account_id="A9"), "made-up junk"],
            145,
            {"t2", "t3"},
        ),
    ]
    update_times = []
    for batch_id, (events, expected_balance, expected_recent) in enumerate(steps):
        write_jsonl(feed / f"{batch_id}.jsonl", events)
        job = new_job(recent_limit=2)
        job.run()
        update_times.append(
            collect_by_key(job.read(RecentTransactions), "transaction_id", "updated_at")
        )
        assert (get_current_balance(job), set(update_times[-1])) == (
            expected_balance,
            expected_recent,
        )

    assert update_times[0]["t2"] == update_times[-1]["t2"] < update_times[-1]["t3"]
    assert job.read(CurrentBalances).first()[2] == datetime(2025, 3, 10, 10, 5)
    assert to_multiset(
        job.read(RefusedEvents).select("file_name", "line_no", "reason")
    ) == to_multiset(
        [
            ("1.jsonl", 2, "duplicate_transactions"),
            ("2.jsonl", 2, "duplicate_transactions"),
            ("3.jsonl", 1, "orphaned_transactions"),
            ("3.jsonl", 2, "malformed_record"),
        ]
    )
    job.run()
    assert {view.store.last_batch() for view in job.views.values()} == {3}


def test_backlog_is_ordered_by_file_name_not_arrival_time(new_job, feed):
    write_jsonl(feed / "2.jsonl", [make_event("t1", "CREDIT", 2, "09:00")])
    write_jsonl(feed / "1.jsonl", [make_event("t1", "CREDIT", 1, "10:00")])
    job = new_job([CurrentBalances], signs={"CREDIT": -1})
    job.run()
    assert get_current_balance(job) == 99


def test_events_apply_exactly_once_after_failure_between_view_writes(
    new_job, feed, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    write_jsonl(feed / "1.jsonl", [make_event("t1", "CREDIT", 50, "10:00")])
    failing_job = new_job()
    monkeypatch.setattr(
        failing_job.views[RecentTransactions], "apply", raise_storage_error
    )
    with pytest.raises(StreamingQueryException):
        failing_job.run()
    assert (
        get_current_balance(new_job()),
        new_job().read(RecentTransactions).count(),
    ) == (150, 0)

    next_events = [
        make_event("t1", "CREDIT", 50, "10:00"),
        make_event("t2", "FEE", 1, "10:00"),
    ]
    write_jsonl(feed / "2.jsonl", next_events)
    job = new_job()
    job.run()
    assert (get_current_balance(job), job.read(RecentTransactions).count()) == (149, 2)


def test_rejects_view_with_missing_batches(new_job, feed):
    write_jsonl(feed / "1.jsonl", [make_event("t1", "CREDIT", 1, "10:00")])
    new_job([]).run()
    write_jsonl(feed / "2.jsonl", [make_event("t2", "CREDIT", 1, "10:00")])
    with pytest.raises(StreamingQueryException, match="missed earlier batches"):
        new_job([CurrentBalances]).run()


def test_rejects_existing_tables_without_checkpoint(new_job, tmp_path):
    write_jsonl(
        tmp_path / "out" / "accepted_events" / "batch-00000000" / "_SUCCESS", []
    )
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        new_job()


def test_backlog_respects_max_files_per_batch(new_job, feed):
    for name in "abc":
        write_jsonl(feed / name, [make_event(name, "CREDIT", 1, "10:00")])
    job = new_job([CurrentBalances], max_files_per_batch=2)
    job.run()
    assert (job.accepted.last_batch(), get_current_balance(job)) == (1, 103)


@pytest.mark.parametrize("files_per_batch", [None, 1, 2])
def test_files_are_processed_in_name_order_for_any_batch_size(
    new_job, feed, files_per_batch
):
    events_per_file = [
        [make_event("t1", "DEBIT", 10, "10:00")],
        [
            make_event(" t1 ", "DEBIT", 70, "09:00"),
            make_event("t2", "DEBIT", 95, "10:01"),
        ],
        [make_event("t3", "CREDIT", 50, "08:00")],
    ]
    for i, events in enumerate(events_per_file):
        os.utime(write_jsonl(feed / f"{i}.jsonl", events), (0, 2_000_000 - 1000 * i))
    job = new_job(
        [RecentTransactions, monitors.LimitAlerts], max_files_per_batch=files_per_batch
    )
    job.run()

    expected_amounts = {"t1": 10, "t2": 95, "t3": 50}
    assert (
        collect_by_key(job.accepted.read(), "transaction_id", "amount")
        == expected_amounts
    )
    assert (
        collect_by_key(job.read(RecentTransactions), "transaction_id", "amount")
        == expected_amounts
    )
    assert get_current_balance(job) == 45
    assert collect_by_key(
        job.read(monitors.LimitAlerts), "transaction_id", "balance_after"
    ) == {"t2": -5}


def test_history_merge_deduplicates_whitespace_padded_ids(spark, feed, tmp_path):
    stream_settings = StreamSettings(SourceExtract(str(feed)), str(tmp_path / "out"))
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path, transactions=[transaction("t1 ")], stream=stream_settings
    )
    build_silver(warehouse, delivered)
    write_jsonl(feed / "1.jsonl", [transaction(" t1"), transaction(" t2 ")])
    job = build_stream_job(warehouse, [])
    job.run()
    merged_df = history.merge_events(warehouse, job.accepted.read())
    assert collect_by_key(merged_df, "transaction_id", "origin") == {
        "t1": "batch",
        "t2": "stream",
    }


def test_interrupted_backlog_keeps_batch_boundaries_after_restart(new_job, feed):
    for name in "abc":
        write_jsonl(feed / name, [make_event(name, "CREDIT", 1, "10:00")])
    with pytest.raises(StreamingQueryException):
        new_job([CurrentBalances], max_files_per_batch=1).run(after_batch=[None].pop)
    job = new_job([CurrentBalances])
    job.run()
    assert (job.accepted.last_batch(), get_current_balance(job)) == (2, 103)


@pytest.fixture(scope="module")
def many_accounts(spark, tmp_path_factory):
    accounts = [account(f"A{n}") for n in range(20)]
    warehouse = create_warehouse_with_text_sources(
        spark, tmp_path_factory.mktemp("many"), accounts=accounts
    )
    build_silver(warehouse, delivered, through=ACCOUNTS)
    return warehouse.settings


@pytest.fixture
def serve(spark, many_accounts, feed, tmp_path):
    """Return a function that adds a feed file and runs a new job over accounts A0 to A19."""

    def ingest_events(*events):
        write_jsonl(feed / f"{len(os.listdir(feed))}.jsonl", events)
        stream_settings = StreamSettings(
            SourceExtract(str(feed)), str(tmp_path / "out"), state_buckets=4
        )
        warehouse = Warehouse(spark, replace(many_accounts, stream=stream_settings))
        job = build_stream_job(warehouse, [CurrentBalances, RecentTransactions])
        job.run()
        return job

    return ingest_events


def credit(transaction_id: str, account_id: str, amount="1") -> dict:
    return make_event(transaction_id, "CREDIT", amount, "10:00", account_id=account_id)


def test_published_tables_have_one_row_per_key_in_spark_and_duckdb(
    spark, serve, tmp_path
):
    for batch_id in range(3):
        serve(*(credit(f"t{batch_id}-{n}", f"A{n}") for n in range(batch_id, 6)))
    balances_dir, recent_dir = (
        tmp_path / "out" / t for t in ("current_balances", "recent_transactions")
    )
    expected = [("A0", 101), ("A1", 102), *((f"A{n}", 103) for n in range(2, 6))]

    assert spark.read.parquet(str(balances_dir)).columns == list(
        CurrentBalances.table.columns
    )
    assert spark.read.parquet(str(recent_dir)).columns == list(
        RecentTransactions.table.columns
    )
    assert to_multiset(
        row[:2] for row in spark.read.parquet(str(balances_dir)).collect()
    ) == to_multiset(expected)
    duckdb_result = duckdb.sql(
        f"SELECT account_id, current_balance FROM '{balances_dir}/**/*.parquet'"
    )
    assert to_multiset(duckdb_result.fetchall()) == to_multiset(expected)
    count_sql = f"SELECT count(*), count(DISTINCT transaction_id) FROM '{recent_dir}/**/*.parquet'"
    assert duckdb.sql(count_sql).fetchall() == [(15, 15)]


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, serve, tmp_path):
    job = serve(*(credit(f"t{n}", f"A{n}") for n in range(20)))
    keys_df = spark.sql(
        "VALUES ('t0', 'A0'), ('new', 'A0') AS (transaction_id, account_id)"
    )
    for store in (job.ids, *(view.store for view in job.views.values())):
        unaffected_buckets = set(range(4)) - set(store.buckets_of(keys_df))
        unaffected_files = store.read(unaffected_buckets).inputFiles()
        assert unaffected_files
        for file in unaffected_files:
            Path(file.removeprefix("file:")).write_text(
                "spoilt on purpose, so reading it fails"
            )
    balances_dir = tmp_path / "out" / "current_balances"
    files_before = set(balances_dir.glob("*.parquet"))

    serve(credit("t0", "A0", "500"), credit("new", "A0"))
    assert (
        len(files_before) == 4
        and len(files_before - set(balances_dir.glob("*.parquet"))) == 1
    )
    balances = collect_by_key(
        spark.read.parquet(str(balances_dir)), "account_id", "current_balance"
    )
    assert balances == {f"A{n}": 101 for n in range(20)} | {"A0": 102}


def test_overflowing_balance_is_withheld_without_blocking_other_accounts(
    spark, serve, tmp_path
):
    def read_published_balances() -> dict:
        balances_df = spark.read.parquet(str(tmp_path / "out" / "current_balances"))
        return collect_by_key(balances_df, "account_id", "current_balance")

    max_amount = "9999999999999999.99"
    serve(credit("t1", "A1", max_amount), credit("t2", "A2"))
    assert read_published_balances() == {"A2": 101}
    (withheld_row,) = spark.read.parquet(
        str(tmp_path / "out" / "withheld_balances")
    ).collect()
    assert withheld_row[:3] == (
        "A1",
        Decimal(max_amount) + 100,
        "The balance does not fit decimal(18,2)",
    )

    serve(make_event("t3", "DEBIT", max_amount, "10:01"), credit("t4", "A2"))
    assert read_published_balances() == {"A1": 100, "A2": 102}


def test_polling_ingests_new_files_within_latency_target(new_job, feed):
    def write_feed_file(name: str) -> None:
        now = datetime.now()
        time_fields = {
            "transaction_date": f"{now:%Y-%m-%d}",
            "transaction_time": f"{now:%H:%M:%S}",
        }
        Path(
            write_jsonl(feed / ".arriving", [transaction(name, **time_fields)])
        ).rename(feed / name)

    pending_timers = [threading.Timer(0.3, write_feed_file, ["second"])]
    write_feed_file("first")
    job = new_job(poll_seconds=0.1, idle_seconds=3)
    job.run(after_batch=lambda: pending_timers and pending_timers.pop().start())

    assert collect_by_key(job.read(FileLog), "file_name", "accepted") == {
        "first": 1,
        "second": 1,
    }
    assert not job.spark.streams.active
    for metrics in freshness.measure_latency(job).collect():
        assert metrics.target_met and metrics.events == metrics.up_to_300 == 2
        assert 0 < metrics.max_processing_seconds <= metrics.max_latency_seconds + 0.1


def test_bronze_ingests_each_file_once(spark, feed, tmp_path):
    for names in ("a", "ab", "ab"):
        for name in names:
            write_jsonl(
                feed / name,
                [transaction(name), transaction(name), "made-up broken line"],
            )
        bronze = BronzeStream(spark, SourceExtract(str(feed)), str(tmp_path / "bronze"))
        bronze.run()
    ingested_df = bronze.table.read().filter("ingestion_timestamp IS NOT NULL")
    assert to_multiset(ingested_df.select("file_name", "raw_line")) == to_multiset(
        (name, line) for name in "ab" for line in (None, None, "made-up broken line")
    )


def test_replayed_line_archive_matches_reference_ingest_summary(
    spark, awkward, tmp_path
):
    replay = Replay(
        Archive(spark, awkward).table("transaction_lines"), SourceFormat.LINES
    )
    replay.land(len(replay.pending))
    bronze = BronzeStream(spark, replay.feed, str(tmp_path))
    bronze.run()
    assert to_multiset(summarise_files(bronze.table.read())) == to_multiset(
        run_reference_sql(awkward, "stream_ingest_files")[1]
    )


@pytest.fixture(scope="module")
def file_by_file(spark, awkward):
    """Return a job with all views, run on the edge-case feed file by file with broadcasts off."""
    archive = Archive(spark, awkward)
    replay = prepare_replay(archive, monitors=list(monitors.MONITORS), state_buckets=2)
    job = build_stream_job(archive.warehouse)
    with session_conf(spark, NO_BROADCAST_CONF):
        for _ in replay.waves(len(replay.pending)):
            job.run()
    return job


@pytest.mark.parametrize(
    "view, query",
    [
        (CurrentBalances, "stream_current_balances"),
        (RecentTransactions, "stream_recent_transactions"),
        (RefusedEvents, "stream_quarantine"),
        (FileLog, "stream_poll_until_idle"),
        (monitors.WindowVolume, "stream_window_volume"),
        (monitors.LimitAlerts, "stream_limit_alerts"),
        (monitors.VelocityAlerts, "stream_velocity_alerts"),
        (monitors.ActivitySessions, "stream_activity_sessions"),
    ],
)
def test_views_are_independent_of_batch_boundaries(file_by_file, awkward, view, query):
    columns, expected = run_reference_sql(awkward, query)
    assert file_by_file.accepted.last_batch() == 4
    assert to_multiset(file_by_file.read(view).select(*columns)) == to_multiset(
        expected
    )


def test_stream_audit_passes_valid_tables_and_detects_one_cent_mismatch(
    file_by_file, monkeypatch
):
    assert audit_stream(file_by_file).filter("NOT passed").collect() == []
    balances_df = file_by_file.read(CurrentBalances)
    discrepancy = (balances_df.account_id == "busy").cast("decimal(1,0)") / 100
    corrupted_df = balances_df.withColumn(
        "current_balance",
        (balances_df.current_balance + discrepancy).cast("decimal(18,2)"),
    )
    monkeypatch.setattr(
        file_by_file.views[CurrentBalances], "read", lambda: corrupted_df
    )
    assert audit_stream(file_by_file).filter("NOT passed").collect() == [
        ("current_balances", "*", "matches_events", 2, False)
    ]


def test_measured_latency_includes_source_delay_and_processing_time(spark, awkward):
    _, reference_rows = run_reference_sql(awkward, "stream_freshness_buckets")
    bucket_counts = {
        bucket: count
        for subject, bucket, count, _ in reference_rows
        if subject == "events"
    }
    for metrics in stream_live_latency(spark, awkward).collect():
        assert metrics.up_to_300 + metrics.up_to_600 + metrics.over_600 == sum(
            bucket_counts.values()
        )
        late_count = metrics.late_on_arrival + metrics.late_through_processing
        assert late_count == metrics.events - metrics.up_to_300
        assert (
            metrics.late_through_processing > 0
            and metrics.up_to_300 < bucket_counts["up_to_300"]
        )
        assert not metrics.target_met
