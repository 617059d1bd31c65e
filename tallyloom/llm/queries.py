"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text),
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyloom.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    outliers,
    quotations,
    repeats,
    secret_scan,
    toxicity,
    weak_labels,
)
from tallyloom.llm.tables import broadcast_if_small, store

# Production mix settings: source weights (assigned round-robin), output size relative to the
# corpus, and the maximum number of epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers by language and source."""
    return outliers.flag_outliers(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, and its source's target."""
    repeat_counts = mixing.compute_repeat_counts(
        read_table(spark, data_dir, "documents"), **MIX_CONFIG, carried=["doc_id"]
    )
    return repeat_counts.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item and its location."""
    return decontamination.flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what substring deduplication (50 bytes or more) removes from each document."""
    return repeats.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(documents, width=3, threshold=0.9)


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with quotes stripped, its parent turn and its position in reply order."""
    return quotations.thread_conversations(read_table(spark, data_dir, "conversations"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        documents, language.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash for base kinds."""
    scanned_df = secret_scan.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return scanned_df.select(
        "document.doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans. A third are ``held_out`` of training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    train_df = store(documents.join(broadcast_if_small(labels), "doc_id"), "labelled")
    return toxicity.predict_toxicity(
        documents, toxicity.train(toxicity.mark_spans(train_df))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on heuristic weak labels from the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return weak_labels.classify(documents, weak_labels.train(documents))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
