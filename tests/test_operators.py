"""Tests comparing DataFrame operators with pure Python reference results on skewed data."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import dedup, graph, keys, ordered
from tallyloom.operators.relational import create_literal_df
from tallyloom.sources.scratch import materialize
from tests.support import collect_by_key, session_conf

COLUMNS = {"id": "int", "key": "string", "time": "int", "value": "int"}


def generate_skewed_rows(count=1500) -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(300)}"]),
            rng.choice([None, 5, 5, 5, rng.randrange(40)]),
            rng.randrange(-9, 9) if rng.random() < 0.1 else None,
        )
        for row_id in rng.sample(range(count), count)
    ]


def build_timelines() -> dict:
    rows_by_key = defaultdict(list)
    for row in sorted(
        generate_skewed_rows(), key=lambda r: (-1 if r[2] is None else r[2], r[0])
    ):
        rows_by_key[row[1]].append(row)
    return rows_by_key


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        create_literal_df(spark, generate_skewed_rows(), COLUMNS).repartition(5), "rows"
    )


@pytest.mark.parametrize("partitions", ["1", "8", "200"])
def test_look_back_is_exact_for_any_partition_count(spark, rows, partitions):
    expected = {}
    for timeline in build_timelines().values():
        total, last = 0, None
        for row_id, _, _, value in timeline:
            expected[row_id] = (total, last)
            total, last = (total, last) if value is None else (total + value, value)
    value = col("value")
    columns = {"total": ordered.sum_before(value), "last": ordered.last_before(value)}
    with session_conf(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = ordered.look_back(rows, ["key"], ["time", "id"], columns)
        assert collect_by_key(result_df, "id", "total", "last") == expected


def test_asof_join_matches_latest_strictly_earlier_candidate(rows):
    expected = {}
    for timeline in build_timelines().values():
        candidates = [
            (time, row_id)
            for row_id, _, time, value in timeline
            if None not in (time, value)
        ]
        for row_id, _, time, _ in timeline:
            earlier = (
                candidate
                for candidate in candidates
                if time is not None and candidate[0] < time
            )
            expected[row_id] = max(earlier, default=None)
    result_df = ordered.asof_join(
        rows, rows.filter("value IS NOT NULL"), ["key"], "time", "id"
    )
    assert collect_by_key(result_df, "id", "match") == expected


def test_duplicate_flagging_and_deduplication_agree(rows):
    expected = {}
    for key, timeline in build_timelines().items():
        for position, row in enumerate(timeline):
            expected[row[0]] = (
                (False, False) if key is None else (len(timeline) > 1, position > 0)
            )
    columns = ("id", "has_copies", "is_extra_copy")
    flagged_df = dedup.mark_copies(rows, "key", ["time", "id"])
    assert collect_by_key(flagged_df, *columns) == expected
    deduplicated = collect_by_key(
        flagged_df.filter("key IS NOT NULL AND NOT is_extra_copy"), *columns
    )
    assert (
        collect_by_key(dedup.dedup_by_preference(rows, "key", ["time", "id"]), *columns)
        == deduplicated
    )


@pytest.mark.parametrize("map_side_limit", ["1000", "-1"])
def test_latest_n_with_and_without_salting(spark, rows, map_side_limit):
    expected = {
        row[0]: rank
        for timeline in build_timelines().values()
        for rank, row in enumerate(timeline[::-1][:7], 1)
    }
    with session_conf(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": map_side_limit}
    ):
        result_df = dedup.latest_n(rows, ["key"], ["time", "id"], 7, rank="rank")
        assert collect_by_key(result_df, "id", "rank") == expected


def test_dedup_sorts_nulls_last_in_both_directions(spark):
    duplicates_df = create_literal_df(
        spark, [(1, "k", None, 0), (2, "k", 1, 0), (3, "k", 2, 0)], COLUMNS
    )
    assert dedup.dedup_earliest(duplicates_df, ["key"], ["time"]).first().id == 2
    assert dedup.dedup_latest(duplicates_df, ["key"], ["time"]).first().id == 3


def test_sequence_keys_are_contiguous_across_range_partitions(spark, rows):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = keys.add_sequence_key(rows, "number", ["id"], after=2**40)
    assert len(numbered_df.inputFiles()) == 8
    assert collect_by_key(numbered_df, "id", "number") == {
        row_id: 2**40 + row_id + 1 for row_id, *_ in generate_skewed_rows()
    }


def test_hash_collision_fallback_keys_are_independent_of_input_split(spark):
    ids_df = spark.range(300).selectExpr("string(id) AS id")
    all_keys = collect_by_key(
        keys.add_unique_hash_key(ids_df, "key", "id", digits=2), "id", "key"
    )
    assert len(set(all_keys.values())) == 300
    assert min(all_keys.values()) < 0 < max(all_keys.values())
    subset_df = ids_df.filter("id < '2'")
    remaining_df = ids_df.filter("id >= '2'")
    existing_keys_df = remaining_df.select(keys.hash_key("id", digits=2).alias("key"))
    subset_keys = collect_by_key(
        keys.add_unique_hash_key(subset_df, "key", "id", existing_keys_df, digits=2),
        "id",
        "key",
    )
    assert subset_keys.items() <= all_keys.items()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(700), 700)
    edges = [*pairwise(nodes[:300]), *((nodes[300], n) for n in nodes[300:450])]
    edges += [tuple(rng.choices(nodes[450:], k=2)) for _ in range(150)] * 2
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    roots_df = graph.find_component_roots(
        create_literal_df(spark, edges, {"a": "int", "b": "int"})
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert collect_by_key(roots_df, "node", "root") == expected


def test_nearest_sources_break_ties_by_smallest_source_id(spark):
    chain = [(node, f"link {n}") for n in range(10) for node in (n, n + 1)]
    hub = [(node, "hub") for node in (5, 20, 21)]
    disconnected = [(30, "elsewhere"), (31, "elsewhere")]
    memberships_df = create_literal_df(
        spark, chain + hub + disconnected, {"node": "int", "hub": "string"}
    )
    sources_df = create_literal_df(spark, [(0,), (10,), (99,)], {"node": "int"})
    expected = {n: min((n, 0), (10 - n, 10)) for n in range(11)}
    expected |= {20: (6, 0), 21: (6, 0), 99: (0, 99)}
    result_df = graph.find_nearest_sources(memberships_df, sources_df)
    assert collect_by_key(result_df, "node", "hops", "source") == expected


def test_nearest_sources_fully_traverse_long_chain(spark):
    chain_df = spark.range(2000).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS hub"
    )
    result_df = graph.find_nearest_sources(chain_df, spark.range(1).toDF("node"))
    assert collect_by_key(result_df, "node", "hops") == {n: n for n in range(2001)}


def test_nearest_sources_match_bfs_on_random_graph_with_cycles(spark):
    rng = random.Random(11)
    cycles = [
        (offset + (n + k) % 5, offset + n)
        for offset in (200, 300)
        for n in range(5)
        for k in (0, 1)
    ]
    memberships = cycles + [(rng.randrange(120), rng.randrange(90)) for _ in range(230)]
    expected = frontier = {node: (0, node) for node in (3, 40, 77, 200)}
    while frontier:
        next_frontier = {}
        for node, hub in (pair for pair in memberships if pair[0] in frontier):
            hops, source = frontier[node]
            for neighbour in {n for n, h in memberships if h == hub} - set(expected):
                next_frontier[neighbour] = min(
                    next_frontier.get(neighbour, (hops + 2,)), (hops + 1, source)
                )
        expected, frontier = expected | next_frontier, next_frontier
    result_df = graph.find_nearest_sources(
        create_literal_df(spark, memberships, {"node": "int", "hub": "int"}),
        create_literal_df(spark, [(3,), (40,), (77,), (200,)], {"node": "int"}),
    )
    assert collect_by_key(result_df, "node", "hops", "source") == expected
