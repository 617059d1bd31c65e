"""Tests for shuffle volume, write cost and per-task data size."""

from __future__ import annotations

import re
import time
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom import model
from tallyloom.operators import dedup
from tallyloom.operators.relational import align_schema, find_hot_keys, spread_lookup
from tallyloom.plans import rule_trials, silver
from tallyloom.queries import archive as archives
from tallyloom.queries import reports, upkeep
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import LazyPath, materialize
from tallyloom.sources.versioned import UpsertTable
from tests.support import NO_BROADCAST_CONF, to_multiset, get_query_plan, session_conf

NO_COALESCE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("line_no", ["id - 700", "id * 1099511627779"])
def test_bitmap_dedup_marks_same_duplicates_without_shuffle(spark, line_no):
    df = spark.range(1500).selectExpr(
        f"{line_no} AS line_no",
        "IF(id % 11 = 0, NULL, id % 900) AS key",
        "id % 7 AS time",
    )
    order_by = ["time", "-line_no"]
    marked_df = dedup.mark_duplicates_by_bitmap(
        df, "key", dedup.build_dedup_bitmap(df, "key", order_by)
    )
    assert "hashpartitioning" not in get_query_plan(marked_df)
    assert to_multiset(marked_df) == to_multiset(
        dedup.mark_copies(df, "key", order_by).select(*marked_df.columns)
    )


def test_hot_and_null_join_keys_are_spread_across_partitions(spark):
    join_key_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id) END AS named"
    df = spark.range(6000).selectExpr("id", join_key_expr)
    lookup_df = spark.range(3000).selectExpr("string(id) AS key", "-id AS value")
    hot_keys = find_hot_keys(df, "named")
    assert set(hot_keys) == {"7", None}
    expected = to_multiset(
        df.join(lookup_df, df.named == lookup_df.key, "left").drop("key")
    )
    assert (
        to_multiset(spread_lookup(df, "named", lookup_df, "key", [None], by="id"))
        == expected
    )
    with session_conf(spark, NO_COALESCE_CONF):
        joined_df = spread_lookup(df, "named", lookup_df, "key", hot_keys, by="id")
        assert (
            max(
                dict(joined_df.groupBy(spark_partition_id()).count().collect()).values()
            )
            < 1500
        )
        assert to_multiset(joined_df) == expected


def test_concurrent_jobs_resolve_same_lazy_path(spark):
    path = LazyPath(lambda: time.sleep(0.2) or uuid4().hex)
    assert len(set(run_concurrently(spark, *[lambda: str(path)] * 3))) == 1


def count_full_row_shuffles(df) -> int:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(df, "formatted")
    )
    return sum("merchant_subcategory" in columns for columns in exchange_inputs)


def test_recurring_payments_filters_short_series_before_aggregation(spark, awkward):
    post_window_plan = get_query_plan(reports.recurring_payments(spark, awkward)).split(
        "Window"
    )[0]
    assert "Filter" in post_window_plan.split("HashAggregate")[-1]


def test_partitioned_write_of_routed_rows_avoids_sort(spark, awkward):
    table = rule_trials.ROUTED_TRANSACTIONS
    layer = archives.Archive(spark, awkward).warehouse.silver
    df = spark.range(60).selectExpr("id AS line_no", "string(id % 6) AS route")
    assert layer.write(table, align_schema(df, table.columns)).count() == 60
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and table.name in plan
    ]
    assert "Sort" not in write_plans[-1]


def test_month_refresh_shuffles_full_rows_at_most_once(spark, awkward, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "tallyloom.sources.layers.Layer.replace_partitions",
        lambda _layer, _table, _months, df: captured_dfs.append(df),
    )
    upkeep.refresh_fact_month(spark, awkward)
    assert count_full_row_shuffles(captured_dfs[0]) <= 1
    assert "hashpartitioning(transaction_id" not in get_query_plan(captured_dfs[0])


def test_state_lookup_avoids_sort_merge_join_and_publish_shuffles_once(spark, tmp_path):
    table = model.Table("state", {"key": "bigint", "value": "bigint"})
    state = UpsertTable(spark, str(tmp_path), table, ["key"], n_buckets=2)
    for batch_id, n_keys in enumerate([40, 20]):
        state.upsert(
            batch_id,
            spark.range(n_keys).selectExpr("id AS key", f"{batch_id} AS value"),
            [],
        )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        matched_df = state.look_up(spark.range(19, 21).toDF("key"), [0, 1], through=1)
        assert "SortMergeJoin" not in get_query_plan(matched_df)
    assert to_multiset(matched_df) == to_multiset([(19, 1), (20, 0)])
    partitioned_df = state.read_divided([0, 1])
    assert get_query_plan(partitioned_df).count("Exchange") == 1
    assert to_multiset(partitioned_df) == to_multiset(
        (key, int(key < 20)) for key in range(40)
    )
