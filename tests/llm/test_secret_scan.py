"""Tests for trigram queries and secret scanning. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries, secret_scan, trigrams
from tallyloom.llm.tables import store
from tallyloom.llm.trigrams import MATCH_ALL, AllOf, AnyOf
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    read_column_by_key,
)
from tests.support import to_multiset, collect_by_key, get_query_plan

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f"😀é Api_Key\" = '{FAKE_HEX_SECRET}' and {FAKE_AWS_ACCESS_KEY}, not AKIASHORT or {FAKE_HEX_SECRET[:23]}",
    "token: token = abcdefgh, PASSWD=abc123 secret=abc12 to\u212aen=abcdef",
    "see https://someone:made-up@example.invalid/ or Bearer " + "x" * 30,
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "a" * 36,
    f"{LONG_TEXT} password=made-up",
    "tok",
    "en=abcdefgh",
]


def matches_query(query: trigrams.Query, text: bytes) -> bool:
    if isinstance(query, bytes):
        return query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", AllOf((b"aki", b"kia"))),
        ("abc.*(def|xyz)", AllOf((b"abc", AnyOf((b"def", b"xyz"))))),
        ("ab?cd", AnyOf((AllOf((b"abc", b"bcd")), b"acd"))),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert trigrams.build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", "(?i:aB)"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4,5}"]),
        ),
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(
        trigrams.build_trigram_query(pattern), match.encode(errors="replace").lower()
    )


def test_stored_index_scan_matches_full_scan(spark):
    index_df = store(
        trigrams.build_index(create_corpus(spark, TEXTS), shard_bytes=400), "index"
    )
    actual = collect_by_key(
        secret_scan.scan_index(index_df), "document.doc_id", "spans"
    )
    for doc_id, text in enumerate(TEXTS):
        spans = [
            (rule.kind, *span) for rule in secret_scan.RULES for span in rule.find(text)
        ]
        assert actual[doc_id] == sorted(spans, key=lambda span: span[1])
    assert actual[0] == [("assign", 3, 47), ("hex", 15, 47), ("access", 53, 73)]
    assert actual[1] == [("assign", 25, 38)]

    custom_scan_df = secret_scan.scan_index(
        index_df, [secret_scan.Rule("host", r"example\.\w+")]
    )
    assert collect_by_key(
        custom_scan_df.filter("size(spans) > 0"), "document.doc_id", "spans"
    ) == {2: [("host", 28, 43)]}


def test_supplied_documents_match_full_scan(spark, supplied):
    result_df = queries.secret_spans(spark, supplied)
    assert "Exchange" not in get_query_plan(result_df)
    expected = []
    for doc_id, text in read_column_by_key(supplied, "documents", "text").items():
        spans_by_kind = {
            rule.kind: list(rule.find(text)) for rule in secret_scan.BASE_RULES
        }
        spans = [
            (start, f"{kind}:{start}:{end}")
            for kind in spans_by_kind
            for start, end in spans_by_kind[kind]
        ]
        serialized_spans = ",".join(
            span for _, span in sorted(spans, key=lambda span: span[0])
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(len, spans_by_kind.values()), digest, serialized_spans)
        )
    assert to_multiset(result_df) == to_multiset(expected) and any(
        row[-1] for row in expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    documents_df = create_corpus(
        spark, [f"token={FAKE_HEX_SECRET} é {FAKE_AWS_ACCESS_KEY}", *EDGE_CASE_ROWS]
    )
    assert to_multiset(secret_scan.redact(documents_df)) == to_multiset(
        create_corpus(spark, ["<redacted> é <redacted>", *EDGE_CASE_ROWS])
    )


def test_scan_of_empty_corpus_returns_no_rows(spark):
    assert secret_scan.scan(create_corpus(spark, [])).collect() == []
