"""Tests for SimHash windows, the Hamming index and benchmark contamination detection."""

from __future__ import annotations

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, transform, xxhash64

from tallyloom.llm import decontamination, queries, simhash
from tallyloom.llm.expressions import tokenize_words
from tallyloom.operators.relational import create_literal_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_column_by_key,
)
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    collect_by_key,
    get_query_plan,
    session_conf,
)


def benchmark(spark, items):
    return create_literal_df(spark, items, {"item_id": "bigint", "text": "string"})


def test_window_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    words_df = create_corpus(spark, [generate_text(1, 100)]).select(
        lit(0).alias("key"), tokenize_words("text")
    )
    words_df = words_df.toDF("key", "words")
    hashes = words_df.select(transform("words", lambda word: xxhash64(word))).first()[0]

    def compute_bitwise_majority(window: list[int]) -> int:
        counts = (
            sum(word_hash >> bit & 1 for word_hash in window) for bit in range(64)
        )
        return sum((2 * count > len(window)) << bit for bit, count in enumerate(counts))

    lengths = [3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 40, 48, 64, 80]
    windows_df = simhash.fingerprint_windows(words_df, lengths)
    assert {
        (w.start, w.length): w.fingerprint % 2**64 for w in windows_df.collect()
    } == {
        (start, length): compute_bitwise_majority(hashes[start : start + length])
        for length in lengths
        for start in range(101 - length)
    }
    assert words_df.select(simhash.fingerprint(col("words"))).first()[
        0
    ] % 2**64 == compute_bitwise_majority(hashes)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(
            simhash.fingerprint_windows(words_df, lengths), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize("parts, radius", [(4, 7), (4, 3), (3, 5)])
def test_fingerprints_within_hamming_radius_share_join_key(spark, parts, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(2000)]
    pairs = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(range(64), radius)))
        for fp in fingerprints
    ]
    signed_pairs = ([value - 2**63 for value in pair] for pair in pairs)
    pairs_df = create_literal_df(
        spark, signed_pairs, {"one": "bigint", "other": "bigint"}
    )
    index_keys = simhash.hamming_keys(col("one"), lit(1), parts, radius)
    probe_keys = simhash.hamming_keys(col("other"), lit(1), parts)
    assert pairs_df.filter(arrays_overlap(index_keys, probe_keys)).count() == len(pairs)


def find_near_duplicate_windows(spark):
    texts_df = create_corpus(spark, [generate_text(5, 24)]).selectExpr(
        "doc_id AS key", "text"
    )
    items_df = texts_df.select("key", tokenize_words("text"), lit(24)).toDF(
        "item", "words", "length"
    )
    return decontamination.find_similar_windows(
        texts_df, items_df, decontamination.MatchConfig()
    )


def test_windows_matching_on_all_keys_produce_one_pair(spark):
    pairs_df = find_near_duplicate_windows(spark).select(
        "key", "item", "first_word", "length"
    )
    assert pairs_df.collect() == [(0, 0, 0, 24)]


def test_windows_are_not_copied_before_broadcast_join(spark):
    plan = get_query_plan(find_near_duplicate_windows(spark), "simple")
    fingerprint_plan = plan[plan.index("BroadcastHashJoin") : plan.index("transform(")]
    assert not re.search(r"slice\(|Coalesce|explode\(array\(", fingerprint_plan)


def test_detects_items_regardless_of_length_offset_and_formatting(spark):
    sizes = [3, 6, 7, 14, 30, 47, 95, 400]
    items = [
        (size, f"Question{size} " + generate_text(size, size - 1)) for size in sizes
    ]
    cases = [
        (size, text, offset) for size, text in items for offset in (0, 1, 15, 4090)
    ]
    texts = [
        f"{generate_text(n + 500, offset)} {text.upper().replace(' ', ',\n')} {generate_text(n + 700, n % 3)}"
        for n, (_, text, offset) in enumerate(cases)
    ]
    result_df = decontamination.flag_contamination(
        create_corpus(spark, texts), benchmark(spark, items)
    )
    assert collect_by_key(result_df, "doc_id", "leaks") == {
        n: [(size, offset, 1.0)] for n, (size, _, offset) in enumerate(cases)
    }


def compute_max_similarity(item: list[str], words: list[str]) -> float:
    """Compute the maximum Jaccard similarity between the item and any passage by brute force.

    Assumes the item shares no shingles with other items, so all shingles have equal weight.
    """

    def get_shingles(passage: list[str]) -> set[tuple[str, ...]]:
        return set(zip(passage, passage[1:], passage[2:]))

    item_shingles = get_shingles(item)
    passages = (words[i : i + len(item)] for i in range(len(words)))
    return max(
        len(item_shingles & other) / len(item_shingles | other)
        for other in map(get_shingles, passages)
    )


def test_detects_item_with_edited_middle_word_at_every_offset(spark):
    # Synthetic items, each with a copy whose middle word is replaced.
    window_lengths = {15: 12, 19: 16, 23: 20, 31: 24, 39: 32, 47: 40, 63: 48}
    items = {
        n: [f"i{n}w{i}" for i in range(size)]
        for n, size in enumerate([*window_lengths] * 3)
    }
    edited_items = {
        n: [*w[: len(w) // 2], "edit", *w[len(w) // 2 + 1 :]] for n, w in items.items()
    }
    vocabulary_df = create_corpus(
        spark, ["edit", *(word for item in items.values() for word in item)]
    )
    hashes = dict(vocabulary_df.select("text", xxhash64("text")).collect())

    def compute_fingerprints(words: list[str]) -> list[int]:
        length = window_lengths[len(words)]
        windows = (words[i : i + length] for i in range(len(words) - length + 1))
        return [
            sum(
                (2 * sum(hashes[w] >> k & 1 for w in window) > length) << k
                for k in range(64)
            )
            for window in windows
        ]

    def is_within_radius(item_id: int) -> bool:
        pairs = product(
            compute_fingerprints(items[item_id]),
            compute_fingerprints(edited_items[item_id]),
        )
        return any(
            (a ^ b).bit_count() <= decontamination.MatchConfig().radius
            for a, b in pairs
        )

    candidate_ids = list(filter(is_within_radius, items))
    cases = [
        (n, ["lead"] * offset + edited_items[n] + ["tail"])
        for n in candidate_ids
        for offset in range(16)
    ]
    result_df = decontamination.flag_contamination(
        create_corpus(spark, [" ".join(words) for _, words in cases]),
        benchmark(spark, [(n, " ".join(words)) for n, words in items.items()]),
    )
    expected = {
        doc_id: compute_max_similarity(items[n], words)
        for doc_id, (n, words) in enumerate(cases)
    }
    assert collect_by_key(result_df, "doc_id", "similarity") == pytest.approx(expected)
    assert len(candidate_ids) > 0.75 * len(items)


def test_candidates_are_verified_by_weighted_jaccard_similarity(spark):
    template = "Answer the following question"
    unique_words = [f"w{n}" for n in range(56)]
    items = [
        (1, " ".join([template, *unique_words])),
        (2, f"{template} {generate_text(2, 30)}"),
    ]
    edited_text = " ".join([template, *unique_words[:-1], "x"])
    reversed_text = " ".join(unique_words[::-1])
    documents_df = create_corpus(
        spark, [edited_text, reversed_text, f"{template} {generate_text(3)}"]
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        result_df = decontamination.flag_contamination(
            documents_df, benchmark(spark, items)
        )
        actual = collect_by_key(result_df, "doc_id", "contaminated", "similarity")

    # Two shingles appear in both items. The edit replaces one of the remaining 56.
    common_weight = math.log(2)
    unique_weight = math.log(3)
    similarity = (2 * common_weight + 55 * unique_weight) / (
        2 * common_weight + 57 * unique_weight
    )
    assert actual == {
        0: (True, pytest.approx(similarity)),
        1: (False, 0),
        2: (False, 0),
    }


def test_detects_passage_at_similarity_threshold(spark):
    # The item is deliberately repetitive to minimise the penalty for the one unmatched shingle.
    documents_df = create_corpus(spark, ["ba ba ba fi"])
    items_df = benchmark(spark, [(1, "ba ba ba ba")])
    assert decontamination.flag_contamination(documents_df, items_df).first().leaks == [
        (1, 0, 0.5)
    ]


def test_sample_corpus_leaks_match_substring_search(spark, supplied):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        texts = read_column_by_key(supplied, table_name, "text").items()
        return {
            key: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for key, text in texts
        }

    items = read_normalized_texts("benchmark")
    documents = read_normalized_texts("documents")
    expected = {
        doc_id: [i for i in items if items[i] in documents[doc_id]]
        for doc_id in documents
    }
    result_df = queries.benchmark_leaks(spark, supplied)
    assert collect_by_key(result_df, "doc_id", "leaks.item_id") == expected and any(
        expected.values()
    )


def test_decontaminates_edge_case_rows_independently(spark):
    suffix_item = (None, LONG_TEXT[-200:])
    duplicate_item = (1, generate_text(908, 120))
    items_df = benchmark(
        spark,
        [
            suffix_item,
            duplicate_item,
            duplicate_item,
            (2, generate_text(909)),
            (3, None),
            (4, "ba del"),
        ],
    )
    result_df = decontamination.decontaminate(
        create_corpus(spark, EDGE_CASE_ROWS), items_df
    )
    clean_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (4, 8, 9)]
    assert to_multiset(result_df) == to_multiset(create_corpus(spark, clean_rows))


@pytest.mark.parametrize(
    "texts, items", [([], [(1, generate_text(1))]), ([generate_text(1)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    result_df = decontamination.flag_contamination(
        create_corpus(spark, texts), benchmark(spark, items)
    )
    assert result_df.collect() == [(0, False, 0, [])] * len(texts)
