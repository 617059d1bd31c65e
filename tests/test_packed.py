"""Wide rows meet tables that outgrow a broadcast as compressed parcels, with the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id, trim

from tallyloom.operators import packed
from tallyloom.plans import gold, quarantine, silver
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.queries import archive
from tallyloom.streaming.admission import EventValidator
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    get_query_plan,
    session_conf,
    run_reference_sql,
)


@pytest.fixture
def outgrown(spark, monkeypatch):
    """Treat all but nearly empty tables as too large to broadcast."""
    for module in (archive, silver, gold, quarantine, packed):
        monkeypatch.setattr(module, "fits_in_broadcast", lambda *_: False)
    with session_conf(spark, dict.fromkeys(NO_BROADCAST_CONF, "1000")):
        yield


@pytest.fixture
def shuffles_of(spark, awkward, outgrown, monkeypatch):
    """Hold a query against its SQL, and list the columns of each shuffle behind its writes."""
    frame, plans = type(spark.range(0)), []
    writer = frame.write.fget

    def recorded(rows):
        plans.append(get_query_plan(rows, "formatted"))
        return writer(rows)

    def run(query) -> list[set[str]]:
        with session_conf(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            result = query(spark, awkward)
            plans.append(get_query_plan(result, "formatted"))
        names, rows = run_reference_sql(awkward, query.__name__)
        assert (result.columns, to_multiset(result)) == (names, to_multiset(rows))
        inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    monkeypatch.setattr(frame, "write", property(recorded))
    return run


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(set(columns) <= shuffled for shuffled in shuffles)


@pytest.mark.parametrize("n_known", [0, 3, 900])
def test_parcels_give_the_rows_of_a_left_join(spark, monkeypatch, n_known):
    monkeypatch.setattr(packed, "_CHUNK_BYTES", 2000)
    rows = spark.range(2000, numPartitions=3).selectExpr(
        "id",
        "CASE id % 5 WHEN 0 THEN ' 7' WHEN 1 THEN NULL ELSE string(id % 700) END AS key",
        "IF(id % 3 = 0, NULL, struct(timestamp_seconds(-id * 9999999) AS at, id > 9 AS b)) AS s",
        "CAST(id / 7 AS decimal(18,2)) AS money",
    )
    table = spark.range(n_known).selectExpr(
        "string(nullif(id % 600, 2)) AS key", "id AS value"
    )
    joined = packed.packed_lookup(rows, "trim(key)", table, "key", ["7", None], by="id")
    expected = rows.join(table, trim(rows.key) == table.key, "left").drop(table.key)
    assert (joined.dtypes, to_multiset(joined)) == (
        expected.dtypes,
        to_multiset(expected),
    )


def test_no_task_gets_all_parcels_of_a_busy_key(spark, outgrown, monkeypatch):
    monkeypatch.setattr(packed, "_ROWS_PER_TASK", 750)
    rows = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    table = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined = packed.join_wide_lookup(rows, table, "key", skewed=True)
    assert (
        max(dict(joined.groupBy(spark_partition_id()).count().collect()).values())
        < 1500
    )
    assert to_multiset(joined) == to_multiset(rows.join(table, "key", "left"))


def test_refused_events_are_found_without_shuffling_the_accepted_ones_whole(
    spark, awkward
):
    source = archive.Archive(spark, awkward)
    file_name = expr("IF(line_no % 5 = 0, NULL, 'events')")
    records = source.records(TRANSACTIONS).withColumn("file_name", file_name)
    admission = EventValidator(
        records, broadcast(source.accounts), source.settings.rules
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        refused = admission.refused(records.filter("line_no % 2 = 0"))
        by_origin = (
            r"subcategory.*\nArguments: hashpartitioning\(line_no\S+ file_name\S+ \d+\)"
        )
        assert not re.search(by_origin, get_query_plan(refused, "formatted"))
    expected = records.filter("line_no % 2 != 0 OR file_name IS NULL")
    assert to_multiset(refused.select("line_no")) == to_multiset(
        expected.select("line_no")
    )
