"""Tests for suffix-array substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries, repeats, suffix_array
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_column_by_key,
)
from tests.support import collect_by_key

examples = settings(max_examples=200, deadline=None, derandomize=True, database=None)


def brute_force_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return results


@examples
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max([-1] + [j for j in range(i) if values[j] < v]) for i, v in enumerate(values)
    ]
    assert suffix_array.find_previous_smaller(np.array(values)).tolist() == expected


@examples
@given(st.text("ab\0", min_size=6, max_size=60))
def test_longest_previous_factors(text):
    prefixes = [text[offset : offset + 6] for offset in range(len(text) - 5)]
    expected = [
        max(
            [0]
            + [
                len(os.path.commonprefix([prefix, previous]))
                for previous in prefixes[: offset // 3 * 3]
            ]
        )
        for offset, prefix in enumerate(prefixes)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(prefixes))
    assert (
        suffix_array.longest_previous_factors(data, starts, starts // 3, 6).tolist()
        == expected
    )


@pytest.mark.parametrize("length, crowded_above", [(50, 10_000), (50, 2), (9, 5)])
def test_spliced_texts_match_brute_force(spark, length, crowded_above):
    rng = random.Random(length)
    source_text = generate_text(1, 300) + "é" * 200 + "ab" * 400 + "\0" * 90

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([3, 24, 25, 49, 50, 51, 400])]

    doc_ids = rng.sample(range(-50, 10**12, 10**9), 120)
    texts = {
        doc_id: "".join(sample_substring() for _ in range(rng.randrange(5)))
        for doc_id in doc_ids
    }
    texts |= dict.fromkeys(doc_ids[:30], generate_text(2, 40))
    documents_df = create_corpus(
        spark, [(doc_id, text, None, None) for doc_id, text in texts.items()]
    )
    result_df = repeats.deduplicate_substrings(
        documents_df, length, shard_bytes=4000, crowded_above=crowded_above
    )
    assert collect_by_key(
        result_df, "doc_id", "n_bytes", "removed", "kept"
    ) == brute_force_repeats(texts, length)


def test_supplied_documents_match_brute_force(spark, supplied):
    result_df = queries.repeated_passages(spark, supplied)
    expected = brute_force_repeats(
        read_column_by_key(supplied, "documents", "text"), 50
    )
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in expected.items()
    }


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(5) * 2, "", ""),
        (999, LONG_TEXT[-60:] + generate_text(909), "", ""),
    ]
    result_df = repeats.deduplicate_substrings(create_corpus(spark, rows))
    actual = collect_by_key(result_df, "doc_id", "n_bytes", "removed", "kept")
    assert actual == brute_force_repeats(
        {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}, 50
    )
    assert {doc_id: result[1] for doc_id, result in actual.items() if result[1]} == {
        999: [(0, 60)]
    }


@pytest.mark.parametrize("texts", [[], [None, "short"]], ids=["no rows", "no windows"])
def test_handles_empty_corpus_and_short_texts(spark, texts):
    result_df = repeats.deduplicate_substrings(create_corpus(spark, texts))
    assert collect_by_key(result_df, *result_df.columns) == brute_force_repeats(
        dict(enumerate(texts)), 50
    )
