"""Benchmark decontamination: finding documents that contain an evaluation item.

Sliding windows of roughly the items' lengths start at every word of a document. A window becomes a
candidate if its SimHash is close to that of an item window, and the passage aligned with the full
item is then verified by exact comparison. Verbatim copies are always found, regardless of case,
punctuation and layout. An edited copy is found at any position if one of its windows is within the
Hamming radius. Only DataFrame operations are used, and windows are not shuffled as long as the item
index is small enough to broadcast.

Edge cases: null and empty documents are clean. Items that are null or shorter than three words
never match. Each row is evaluated on its own text and produces one output row, even if it is a
duplicate or has no id. Ties resolve to the earliest passage. Texts and items are never truncated.
Either table may be empty, and other columns may have any names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyloom.llm import simhash
from tallyloom.llm.expressions import index_range, let, tokenize_words
from tallyloom.llm.tables import broadcast_if_small, is_broadcastable, store
from tallyloom.operators.relational import lookup

_SHINGLE_WORDS = 3
_DIGITS = 9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    All windows within Hamming distance ``radius`` are found by indexing ``parts`` blocks of bits.
    Fewer parts give a larger index and fewer random collisions, which suits large benchmarks. A
    candidate must reach ``min_similarity``, the weighted Jaccard similarity of three-word shingles,
    where shingles that occur in more items have lower weight.
    """

    radius: int = 7
    parts: int = 4
    min_similarity: float = 0.5


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``contaminated`` flag, best ``similarity`` and ``leaks``.

    Each leak holds the ``item_id``, the ``first_word`` of the passage, and their ``similarity``.
    """
    leak = struct("item_id", "first_word", "similarity")
    leaks = find_leaks(documents, benchmark, config).groupBy("key")
    leaks = leaks.agg(sort_array(collect_list(leak)).alias("leaks"))
    leaks = broadcast_if_small(store(leaks, "leaks"), "96 + 48 * size(leaks)")
    return (
        documents.select("doc_id", _key(documents))
        .join(leaks, "key", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "nvl(array_max(leaks.similarity), 0) AS similarity",
            "nvl(leaks, array()) AS leaks",
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = find_leaks(documents, benchmark, config).select("key")
    contaminated_keys = broadcast_if_small(store(contaminated_keys, "leaks"), 96)
    return documents.join(
        contaminated_keys, _key(documents) == contaminated_keys["key"], "left_anti"
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the best matching passage per document and item. ``key.doc_id`` is the document id."""
    items = benchmark.select(
        "item_id", tokenize_words("text").alias("words")
    ).distinct()
    items = items.withColumns(
        {
            "item": xxhash64("item_id", "words"),
            "length": simhash.choose_window_length(size("words")),
        }
    )
    items = store(items, "items").filter("length IS NOT NULL")
    shingle_weights = store(_compute_shingle_weights(items), "item-shingles")
    texts = documents.select(_key(documents), "text")

    spans = collect_set(struct("item", "first_word", "n_words")).alias("places")
    candidates = _prune_candidates(
        find_similar_windows(texts, items, config), items, shingle_weights, config
    )
    candidate_docs = store(candidates.groupBy("key").agg(spans), "suspects")

    def extract_passages(doc_words: Column) -> Column:
        def add_passage(span: Column) -> Column:
            passage_words = F.slice(doc_words, span["first_word"] + 1, span["n_words"])
            return span.withField("passage", let(passage_words, _build_shingles))

        return transform("places", add_passage)

    scored_df = (
        texts.join(broadcast_if_small(candidate_docs, "96 + 48 * size(places)"), "key")
        .select("key", inline(let(tokenize_words("text"), extract_passages)))
        .join(
            broadcast_if_small(shingle_weights, "2 * octet_length(to_json(tiers))"),
            "item",
        )
        .select(
            "key",
            "item_id",
            struct(_weighted_jaccard(), -col("first_word")).alias("rank"),
        )
    )
    best_matches = scored_df.groupBy("key", "item_id").agg(F.max("rank").alias("rank"))
    leaks = best_matches.selectExpr(
        "key", "item_id", "-rank.col2 AS first_word", "rank.col1 AS similarity"
    )
    return leaks.filter(col("similarity") >= config.min_similarity)


def find_similar_windows(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the text ``key``, ``item`` and implied passage start for each similar window pair.

    Each pair is returned once, even if it matches in several blocks of the index.
    """
    length, offset = col("length"), col("offset")
    offsets = explode(index_range(size("words") - length + 1)).alias("offset")
    item_fingerprints = items.select("*", offsets).select(
        "item",
        "offset",
        size("words").alias("n_words"),
        length.alias("item_length"),
        simhash.fingerprint(F.slice("words", offset + 1, length)).alias("item_print"),
    )
    index_keys = simhash.hamming_keys(
        col("item_print"), col("item_length"), config.parts, config.radius
    )
    block = lit(simhash.get_key_block_indices(config.parts, config.radius))[col("part")]
    index = item_fingerprints.select(
        "*", posexplode(index_keys).alias("part", "probe")
    ).withColumn("part", block)
    # Sort so that rows with the same probe key are contiguous in the join's hash table.
    index = store(index.sortWithinPartitions("probe"), "hamming-index")

    lengths = [row.length for row in items.select("length").distinct().collect()]
    tokenized_df = texts.select("key", tokenize_words("text").alias("words"))
    if not lengths:
        tokenized_df = tokenized_df.limit(0)
        lengths = [_SHINGLE_WORDS]
    windows = simhash.explode_probe_keys(
        simhash.fingerprint_windows(tokenized_df, lengths), config.parts
    )
    diff_bits = expr("fingerprint ^ item_print")
    is_first_block = col("part") == simhash.first_matching_block(
        diff_bits, config.parts, config.radius
    )
    is_match = (bit_count(diff_bits) <= config.radius) & is_first_block
    if is_broadcastable(index):
        pairs = simhash.slice_window_hashes(
            windows.join(broadcast(index), "probe").filter(is_match)
        )
    else:
        pairs = (
            simhash.slice_window_hashes(windows).join(index, "probe").filter(is_match)
        )
    first_word = "greatest(start - offset, 0) AS first_word"
    return pairs.selectExpr("key", "item", first_word, "n_words", "length", "hashes")


def _prune_candidates(
    candidates: DataFrame,
    items: DataFrame,
    shingle_weights: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Drop candidate windows whose upper bound on passage similarity is below the threshold.

    The bound assumes all shingles outside the window match and every match has the maximum weight.
    """
    total_weight = "aggregate(tiers, 0D, (total, tier) -> total + tier.weight * size(tier.shingles))"
    item_hashes = items.join(shingle_weights, "item").select(
        "item",
        let(simhash.hash_words(col("words")), _hash_shingles).alias("own"),
        expr(f"{total_weight} / top_weight").alias("whole"),
    )
    item_hashes = broadcast_if_small(
        store(item_hashes, "item-hashes"), "64 + 8 * size(own)"
    )

    # Set operations are much faster outside a lambda, and a generator's output is evaluated once.
    shingle_hashes = _hash_shingles(col("hashes"))
    windows = candidates.withColumn("window", explode(array(shingle_hashes))).join(
        item_hashes, "item"
    )
    max_overlap = (
        size(array_intersect("window", "own")) + col("n_words") - col("length")
    )
    upper_bound = least(max_overlap, "whole") / (
        col("whole") + size(array_except("window", "own"))
    )
    return windows.filter(upper_bound + 10**-_DIGITS >= config.min_similarity)


def _key(documents: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a text hash, since ids may be null or duplicated."""
    digest = xxhash64(documents["text"]).alias("digest")
    return struct(documents["doc_id"], digest).alias("key")


def _build_shingles(passage: Column) -> Column:
    def build_shingle(start: Column) -> Column:
        return array_join(F.slice(passage, start + 1, _SHINGLE_WORDS), " ")

    return array_distinct(
        transform(index_range(size(passage) - _SHINGLE_WORDS + 1), build_shingle)
    )


def _hash_shingles(hashes: Column) -> Column:
    def hash_shingle(start: Column) -> Column:
        return xxhash64(*(hashes[start + k] for k in range(_SHINGLE_WORDS)))

    return transform(index_range(size(hashes) - _SHINGLE_WORDS + 1), hash_shingle)


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Group each item's shingles into ``tiers`` of equal IDF weight.

    ``top_weight`` is the weight of a shingle that occurs in only one item.
    """
    n_items = lit(items.count())
    item_shingles = items.select(
        "item", "item_id", explode(_build_shingles(col("words"))).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        log1p(n_items / count("*")).alias("weight")
    )
    return (
        lookup(item_shingles, weights, "shingle")
        .groupBy("item", "item_id", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("tiers"))
        .withColumn("top_weight", log1p(n_items))
    )


def _weighted_jaccard() -> Column:
    """Compute weighted Jaccard similarity. Shingles only in the passage get ``top_weight``."""

    def sum_weights(shingles: str) -> str:
        return f"aggregate(tiers, 0D, (total, tier) -> total + tier.weight * size({shingles}))"

    shared_weight = sum_weights("array_intersect(tier.shingles, passage)")
    item_weight = sum_weights("tier.shingles")
    passage_only_weight = (
        "top_weight * size(array_except(passage, flatten(tiers.shingles)))"
    )
    return expr(
        f"round({shared_weight} / ({item_weight} + {passage_only_weight}), {_DIGITS})"
    )
