"""Quality filters that flag documents as statistical outliers for their language and source.

The module uses only DataFrame operations. Text is read once and never shuffled.

Edge cases: null text is treated as empty, so it fails the base rules. A null language or source is
treated as an ordinary value. Each input row produces one output row, including duplicates and rows
without an id, and identical rows get identical results. Text is never truncated. Empty input
produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
    zip_with,
)

from tallyloom.llm import covariance
from tallyloom.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    words,
)
from tallyloom.llm.tables import broadcast_if_small, store

# Maps each feature expression to its noise floor, below which deviations are insignificant.
# Proportions use the arcsine square root transform to stabilise their variance.
_FEATURE_NOISE = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


def text_statistics(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` together with text statistics for each document.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines that contain a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once in the text.
    """
    text = null_to_empty("text")

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_stats(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = zip_with(array(words(text)), array(lines_with_words), compute_stats)
    return documents.select(*passthrough_cols, inline(stats))


def flag_outliers(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    coverage: float = 0.75,
    min_support: int = 50,
) -> DataFrame:
    """Return each ``doc_id`` with its statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. Any other document is kept if its Mahalanobis
    distance from the robust estimate for its language and source is within the chi-square threshold
    for ``confidence``, which assumes normally distributed data. Texts are deduplicated before
    fitting. A (language, source) stratum with fewer than ``min_support`` texts falls back to the
    estimate for its language, and then to the estimate for the whole corpus.
    """
    strata = array(
        *(_hash_stratum_key(*key) for key in (["lang", "source"], ["lang"], []))
    )
    stats_df = text_statistics(
        documents, "doc_id", strata.alias("strata"), xxhash64("text").alias("digest")
    )
    is_too_short = col("n_words") < max(min_words, 1)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats_df = store(
        stats_df.withColumn("base_failed", is_too_short | is_repetitive), "statistics"
    )

    feature_exprs = [
        f"IF(base_failed, NULL, {sql}) AS x{i}" for i, sql in enumerate(_FEATURE_NOISE)
    ]
    valid_df = stats_df.filter("NOT base_failed").selectExpr(
        "strata", "digest", *feature_exprs
    )
    points = (
        valid_df.distinct()
        .withColumn("stratum", explode("strata"))
        .drop("strata", "digest")
    )
    noise = list(_FEATURE_NOISE.values())
    estimates = covariance.fit_robust_covariance(
        store(points, "points"), noise, coverage
    )
    finest_estimates = store(
        _select_finest_estimates(
            valid_df.select("strata").distinct(), estimates, min_support
        ),
        "chosen",
    )

    distance = sqrt(covariance.squared_mahalanobis(len(noise)))
    threshold = covariance.chi_square_quantile(confidence, len(noise)) ** 0.5
    return (
        stats_df.selectExpr("*", "strata[0] AS own", *feature_exprs)
        .join(
            broadcast_if_small(
                finest_estimates, covariance.get_estimate_row_bytes(len(noise))
            ),
            "own",
            "left",
        )
        .select(
            *stats_df.drop("strata", "digest").columns,
            F.round(distance, 6).alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= threshold))
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count words covered by repeated trigrams, sorting by hash to make duplicates adjacent."""

    def hash_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(
            all_words[start], all_words[start + 1], all_words[start + 2]
        )
        return struct(trigram_hash.alias("run"), start.alias("at"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["run"].isin(
                get(trigrams, i - 1)["run"], get(trigrams, i + 1)["run"]
            )

        return F.filter(trigrams, is_duplicate)["at"]

    starts = let(
        sort_array(transform(index_range(size(all_words) - 2), hash_trigram)),
        find_duplicate_starts,
    )
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + 2))
    )
    return size(array_distinct(covered_positions))


def _hash_stratum_key(*key_cols: str) -> Column:
    return xxhash64(to_json(struct(lit(len(key_cols)).alias("level"), *key_cols)))


def _select_finest_estimates(
    groups: DataFrame, estimates: DataFrame, min_support: int
) -> DataFrame:
    """Return the finest estimate with enough support per ``own`` stratum, or else the coarsest."""
    candidates = groups.select(
        col("strata")[0].alias("own"),
        (size("strata") - 1).alias("coarsest"),
        posexplode("strata").alias("level", "stratum"),
    )
    eligible_df = candidates.join(estimates, "stratum").filter(
        f"support >= {min_support} OR level = coarsest"
    )
    finest_estimate = min_by(struct(*estimates.columns), "level").alias("estimate")
    return eligible_df.groupBy("own").agg(finest_estimate).select("own", "estimate.*")
