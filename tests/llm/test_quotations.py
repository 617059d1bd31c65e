"""Tests for quote-based conversation threading. All messages are synthetic."""

from __future__ import annotations

import random

from tallyloom.llm import queries, quotations
from tallyloom.llm.tables import store
from tallyloom.operators.relational import create_literal_df
from tests.llm.support import LONG_TEXT
from tests.support import to_multiset, collect_by_key

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}

SAMPLE_TURNS = [
    (1, 0, "ann", "Shall we meet at the old mill on Friday? Bring a blanket."),
    (1, 1, "bo", "Who has the key to the shed?\nThanks."),
    (
        1,
        2,
        "cy",
        "Today, Ann wrote:\n> Shall we meet at the\n> OLD mill on Friday?\n\nI can't.",
    ),
    (1, 3, "di", "I do, if 2 > 1.\r\n>Who has the key to the shed"),
    (
        1,
        4,
        "ann",
        "> > Bring a blanket.\n> I can't.\nSaturday, then?\n> Never said.\nOr Sunday.",
    ),
    (2, 0, "eve", "> Bring a blanket.\nThat was another conversation."),
]


def threads(spark, rows):
    messages_df = create_literal_df(spark, rows, COLUMNS).selectExpr(
        "*", "1 AS message", "2 AS position"
    )
    return quotations.thread_conversations(messages_df)


def test_threads_replies_under_quoted_messages_and_strips_quotes(spark):
    assert threads(spark, SAMPLE_TURNS).sort("conv_id", "position").collect() == [
        (1, 0, 0, "ann", SAMPLE_TURNS[0][3], None, 0, []),
        (1, 1, 2, "cy", "I can't.", 0, 1, [(1, 0)]),
        (1, 2, 4, "ann", "Saturday, then?\nOr Sunday.", 2, 2, [(1, 2), (2, 0)]),
        (1, 3, 1, "bo", SAMPLE_TURNS[1][3], None, 0, []),
        (1, 4, 3, "di", "I do, if 2 > 1.", 1, 1, [(1, 1)]),
        (2, 0, 0, "eve", "That was another conversation.", None, 0, []),
    ]


def test_assigns_positions_to_edge_case_messages(spark):
    rows = [
        (None, None, "late", "> " + LONG_TEXT.splitlines()[-1]),
        (None, 0, None, LONG_TEXT),
        (None, 0, None, LONG_TEXT),
        (None, 1, "b", None),
        (None, 1, "a", "> Said only later."),
        (None, 2, "c", "Said only later."),
        (None, 3, "d", ""),
    ]
    threaded_df = (
        threads(spark, rows).sort("position").select("role", "text", "reply_to")
    )
    assert threaded_df.collect() == [
        (None, LONG_TEXT, None),
        ("late", "", 0),
        ("a", "", None),
        ("b", None, None),
        ("c", "Said only later.", None),
        ("d", "", None),
    ]


def test_messages_differing_only_in_quotes_are_not_deduplicated(spark):
    rows = [
        (1, 0, "ann", "Tea,\tor (perhaps)  CAFÉ-au-lait?"),
        (1, 1, "bo", "Cake?"),
        (1, 2, "cy", ">  tea or perhaps café au lait...\nYes."),
        (1, 2, "cy", "> cake\nYes."),
    ]
    threaded_df = threads(spark, rows).sort("position").select("turn", "reply_to")
    assert threaded_df.collect() == [(0, None), (2, 0), (1, None), (2, 1)]


def test_reply_order_matches_depth_first_traversal(spark):
    rng = random.Random(2)
    parents = {0: None} | {
        n: rng.choice([n - 1] * 4 + [rng.randrange(n)]) for n in range(1, 60)
    }
    parents |= {60: None, 61: 3, 62: 60}

    def walk(parent, depth):
        for child in (n for n in parents if parents[n] == parent):
            yield child, depth
            yield from walk(child, depth + 1)

    schema = dict.fromkeys(["conv_id", "message", "parent"], "bigint")
    replies_df = create_literal_df(
        spark, [(7, *reply) for reply in parents.items()], schema
    )
    positions_df = quotations.compute_reply_order(store(replies_df, "replies"))
    actual = collect_by_key(positions_df, "message", "position", "depth")
    assert actual == {
        message: (position, depth)
        for position, (message, depth) in enumerate(walk(None, 0))
    }


def test_conversations_without_quotes_pass_through_in_order(spark, supplied):
    threaded_df = queries.conversation_threads(spark, supplied)
    original_df = queries.read_table(spark, supplied, "conversations")
    assert to_multiset(
        threaded_df.select("conv_id", "position", "role", "text")
    ) == to_multiset(original_df)


def test_empty_table_returns_no_conversations(spark):
    assert threads(spark, []).collect() == []
