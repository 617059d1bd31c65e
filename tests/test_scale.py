"""Scalability tests for skew handling, column pruning and shuffle volume."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyloom.operators import dedup, ordered
from tallyloom.operators.relational import fits_in_broadcast, lookup
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.queries import audits, quality, reports, steps
from tallyloom.queries.archive import Archive
from tallyloom.session import configure_session
from tallyloom.sources import scratch
from tallyloom.sources.deliveries import repartition_if_needed
from tallyloom.sources.scratch import materialize
from tests.support import NO_BROADCAST_CONF, get_query_plan, session_conf

ROW_COUNT = 120_000

# Lower Spark's size thresholds so that a small table is planned like a large one.
LARGE_SCALE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame where a third of the rows share a key and time, and a third have null keys."""
    df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN md5(string(id DIV 6)) END AS key",
        "IF(id % 3 = 0, 0, id) AS time",
    )
    return materialize(df, "skewed")


def _join_totals(rows):
    return lookup(rows, rows.groupBy("key").count(), "key", "left")


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: dedup.mark_copies(rows, "key", ["time", "id"]),
        lambda rows: ordered.asof_join(rows, rows, ["key"], "time", "id"),
        lambda rows: ordered.look_back(
            rows, ["key"], ["time", "id"], {"before": ordered.sum_before(lit(1))}
        ),
        _join_totals,
    ],
    ids=["mark_copies", "asof_join", "look_back", "lookup"],
)
def test_hot_key_is_spread_across_partitions(spark, skewed, operator):
    with session_conf(spark, LARGE_SCALE_CONF):
        result_df = materialize(
            operator(skewed).withColumn("task", spark_partition_id()), "tasks"
        )
    partition_sizes = dict(result_df.groupBy("task").count().collect()).values()
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < ROW_COUNT / 8


def test_dedup_and_latest_n_apply_group_limit_before_shuffle(skewed):
    for df in (
        dedup.dedup_by_preference(skewed, "key", ["id"]),
        dedup.latest_n(skewed, ["key"], ["id"], 50),
        dedup.latest_n(
            skewed.join(skewed.select("key").hint("merge"), "key"), ["key"], ["id"], 50
        ),
    ):
        pre_shuffle_plan = get_query_plan(df).split("Exchange")[1]
        assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_broadcast_requires_measured_size_below_threshold(spark):
    assert fits_in_broadcast(spark.range(1000).selectExpr("string(id) AS id"))
    assert not fits_in_broadcast(
        spark.range(1000).selectExpr("repeat(string(id), 30000) AS id")
    )
    assert not fits_in_broadcast(spark.range(2_000_000))


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    conf = configure_session(session).conf
    assert conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


@pytest.mark.parametrize("files, shuffled", [(1, True), (64, False)])
def test_repartitions_only_archives_with_too_few_partitions(spark, files, shuffled):
    ids_df = spark.range(60_000, numPartitions=files)
    lines_df = ids_df.selectExpr("id AS line_no", "md5(string(id)) AS line")
    has_enough_cores = spark.sparkContext.defaultParallelism >= 4
    plan = get_query_plan(repartition_if_needed(materialize(lines_df, "archive")))
    assert ("Exchange" in plan) == (shuffled and has_enough_cores)


def test_configure_session_leaves_advisory_partition_size_unset(spark):
    conf = configure_session(spark.newSession()).conf
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None


def test_read_only_queries_need_no_scratch_directory(spark, awkward, monkeypatch):
    monkeypatch.delattr(scratch, "_shared_root")
    assert steps.normalize_text(spark, awkward).count()
    assert audits.volume_by_type(spark, awkward).count()


def test_silver_shuffles_full_rows_once_without_forcing_hash_join(spark, awkward):
    archive = Archive(spark, awkward)
    assessor = archive.warehouse.assessor(TRANSACTIONS)
    records_df = archive.records(TRANSACTIONS)
    with session_conf(spark, NO_BROADCAST_CONF):
        assessed_df = assessor.assess_by_marks(
            records_df, assessor.marks(records_df), archive.owners
        )
        plan = get_query_plan(assessor.routed(assessed_df), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("merchant_subcategory" in columns for columns in shuffle_inputs) == 1
    assert "HashJoin" not in plan


def test_report_prunes_unused_columns(spark, supplied):
    plan = get_query_plan(audits.volume_by_type(spark, supplied), "formatted")
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert "amount" in read_schemas
    assert not re.search(
        "location|metadata|merchant|first_name|dob|current_balance", read_schemas
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_transaction_issues,
        reports.account_running_balance,
        reports.account_monthly_statement,
        reports.customer_summary,
        reports.product_pairs,
        reports.retry_double_charges,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, awkward, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_query_plan(query(spark, awkward))
    )


def test_cleaning_codegen_stays_within_jit_method_limit(spark, supplied):
    archive = Archive(spark, supplied)
    assessor = archive.warehouse.assessor(TRANSACTIONS)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            archive.transactions,
            assessor.compact(archive.assessed(TRANSACTIONS)),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
