"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is encoded under every tree,
backing off from the longest context with an escape whenever the next byte is unseen (method C with
exclusions; Moffat, "Implementing the PPM Data Compression Scheme", 1990). The language with the
shortest code length is predicted. Counts are fixed after training, so a byte's cost depends only on
its n-gram (the byte and its context) and is computed once per distinct n-gram in a batch.

An n-gram is packed into an integer: a leading 1 bit followed by its bytes, with the last byte least
significant. Shifting right by one byte therefore gives its context, and the root of a tree is 1.

Edge cases: training ignores rows with a null language or text. A text that is null or has no
letters is labelled ``und`` with score 0, as is every text if the model is empty. Ties go to the
first language in code point order. Every row is counted and produces one output row, including
duplicates and rows with a null id. Long texts are not truncated. Empty input gives an empty result,
and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    shiftright,
    when,
)

from tallyloom.llm.arrays import (
    mark_run_starts,
    lookup_sorted,
    reduce_segments,
    get_run_offsets,
)
from tallyloom.llm.parcels import shard_documents
from tallyloom.llm.tables import broadcast_if_small, store
from tallyloom.llm.texts import (
    LOW_BYTE_MASKS,
    SLICE_BYTES,
    TextBatch,
    iter_text_batches,
)

UNDETERMINED = "und"

_COUNT_SLICE_BYTES = 8 << 20
_SHARD_BYTES = 8 << 20
_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, bits double"


@dataclass(frozen=True)
class ContextTree:
    """A PPM tree stored as sorted ``grams`` with ``counts`` and sorted ``contexts`` with totals.

    ``excluded`` is the total count, in the next shorter context, of the bytes that follow each
    context. An escape rules those bytes out, so their counts are subtracted when backing off.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        offsets = get_run_offsets(mark_run_starts(ngrams >> 8))
        suffix_counts = np.zeros(len(ngrams), np.int64)
        for length in range(1, order + 1):
            length_mask = ngrams >> 8 * (length + 1) == 1
            suffix_counts[length_mask] = counts[
                lookup_sorted(ngrams, _get_suffixes(ngrams[length_mask], length))
            ]
        return cls(
            ngrams,
            counts,
            contexts=ngrams[offsets[:-1]] >> 8,
            totals=reduce_segments(counts, offsets),
            n_followers=np.diff(offsets),
            excluded=reduce_segments(suffix_counts, offsets),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits, excluded_counts, n_excluded = np.zeros((3, len(ngrams)))
        pending = np.ones(len(ngrams), bool)
        for length in range(order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams >> 8 * length > 0))
            context_idx = lookup_sorted(
                self.contexts, _get_suffixes(ngrams[rows], length) >> 8
            )
            rows = rows[context_idx >= 0]
            context_idx = context_idx[context_idx >= 0]
            ngram_idx = lookup_sorted(self.grams, _get_suffixes(ngrams[rows], length))
            escape_counts = self.n_followers[context_idx]
            symbol_counts = np.where(
                ngram_idx >= 0, self.counts[ngram_idx], escape_counts
            )
            bits[rows] += np.log2(
                (self.totals[context_idx] - excluded_counts[rows] + escape_counts)
                / symbol_counts
            )
            pending[rows] = ngram_idx < 0
            excluded_counts[rows], n_excluded[rows] = (
                self.excluded[context_idx],
                escape_counts,
            )
        return bits + pending * np.log2(256 - n_excluded)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in code point order, with contexts of up to ``order`` bytes.

    N-grams that do not fit in the trees are stored in the ``overflow`` DataFrame (lang, gram, n).
    """

    order: int
    trees: dict[str, ContextTree]
    overflow: DataFrame | None = None

    def with_grams(self, ngram_counts: pa.Table) -> LanguageModel:
        """Return a copy of the model with the given n-grams added to its trees."""
        trees = {}
        for lang, tree in self.trees.items():
            lang_counts = ngram_counts.filter(pc.field("lang") == lang)
            ngrams = np.append(
                tree.grams, lang_counts["gram"].to_numpy().view(np.uint64)
            )
            counts = np.append(tree.counts, lang_counts["n"].to_numpy())
            sort_idx = ngrams.argsort()
            trees[lang] = ContextTree.of(ngrams[sort_idx], counts[sort_idx], self.order)
        return replace(self, trees=trees)

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        costs = (
            tree.code_lengths(distinct, self.order) for tree in self.trees.values()
        )
        return np.array(
            [reduce_segments(cost[inverse], texts.bounds) for cost in costs]
        )


def train(
    documents: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting the n-grams in ``text`` for each ``lang``.

    The trees are sent to every task, so they are capped at ``max_grams``, split evenly across
    languages. Rarer n-grams stay in an overflow table that :func:`identify_languages` joins to, so
    the cap does not affect results.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = documents.filter("lang IS NOT NULL AND text != ''").select(
        "lang", "text"
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    leading_bits = explode(
        array(*(lit(1 << 8 * length) for length in range(1, order + 2)))
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("*", leading_bits.alias("lead"))
        .filter("gram >= lead")
        .groupBy("lang", expr("gram % lead + lead AS gram"))
        .agg(F.sum("n").alias("n"))
    )
    counts = store(counts, "grams")
    vocab_sizes = dict(counts.groupBy("lang").count().collect())
    frequent = _keep_frequent_ngrams(counts, max_grams // max(1, len(vocab_sizes)))
    frequent_table = frequent.toArrow()
    overflow = None
    if len(frequent_table) < sum(vocab_sizes.values()):
        overflow = store(
            counts.join(frequent, ["lang", "gram"], "left_anti"), "rare-grams"
        )
    empty_tree = ContextTree.of(np.zeros(0, np.uint64), np.zeros(0, np.int64), order)
    return LanguageModel(
        order, dict.fromkeys(sorted(vocab_sizes), empty_tree), overflow
    ).with_grams(frequent_table)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred``, its probability ``score`` and code length ``bits`` per ``doc_id``.

    If the model has an overflow table, the texts are shuffled into shards, and each shard is joined
    to the overflow n-grams matching its contexts. Otherwise no shuffle is needed.
    """
    scorable_text = when(col("text").rlike(r"\p{L}") & bool(model.trees), col("text"))
    texts = documents.select(col("doc_id").cast("bigint"), scorable_text.alias("text"))
    if model.overflow is None:
        return texts.mapInArrow(
            lambda batches: _predict(batches, model), _PREDICTIONS_SCHEMA
        )

    serialisable_model = replace(model, overflow=None)

    def predict_shard(shard: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _predict(shard.to_batches(), serialisable_model.with_grams(ngram_counts))
        )

    shards, _ = shard_documents(texts, _SHARD_BYTES)
    shard_contexts = shards.applyInArrow(
        lambda shard: _get_shard_contexts(shard, serialisable_model.order),
        "bucket long, node long",
    )
    overflow_ngrams = model.overflow.withColumn("node", shiftright("gram", 8))
    ngrams_by_shard = (
        store(shard_contexts, "contexts")
        .join(overflow_ngrams, "node")
        .drop("node")
        .groupBy("bucket")
    )
    return shards.cogroup(ngrams_by_shard).applyInArrow(
        predict_shard, _PREDICTIONS_SCHEMA
    )


def _predict(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = np.array([*model.trees, UNDETERMINED], object)
    for batch, texts in iter_text_batches(batches, 4 * SLICE_BYTES):
        bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels[np.where(texts.sizes > 0, bits.argmin(axis=0), -1)],
                "score": (texts.sizes > 0) / np.exp2(min_bits - bits).sum(axis=0),
                "bits": pa.array(min_bits, mask=texts.sizes == 0),
            }
        )


def _get_shard_contexts(shard: pa.Table, order: int) -> pa.Table:
    """Return a (``bucket``, ``node``) row for each context that scoring the shard may look up."""
    contexts = []
    for _, texts in iter_text_batches([shard], 4 * SLICE_BYTES):
        longest = pa.array(_extract_ngrams(texts, order) >> 8).unique().to_numpy()
        contexts += [
            _get_suffixes(longest[longest >> 8 * n > 0], n) for n in range(order + 1)
        ]
    distinct = np.unique(np.concatenate(contexts)).view(np.int64)
    return pa.table(
        {"bucket": pa.repeat(shard["bucket"][0], len(distinct)), "node": distinct}
    )


def _get_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & LOW_BYTE_MASKS[length] | (LOW_BYTE_MASKS[length] + 1)


def _extract_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Contexts are shorter near the start of a text."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    ngrams = _get_suffixes(
        np.ndarray(len(texts.data), ">u8", padded, strides=(1,)), order + 1
    )
    for position in range(order):
        indices = texts.bounds[:-1][texts.sizes > position] + position
        ngrams[indices] = _get_suffixes(ngrams[indices], position + 1)
    return ngrams


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for _, texts in iter_text_batches([lang_batch], _COUNT_SLICE_BYTES):
                ngrams = _extract_ngrams(texts, order).view(np.int64)
                ngrams.sort()
                offsets = get_run_offsets(mark_run_starts(ngrams))
                columns = [
                    pa.repeat(lang, len(offsets) - 1),
                    ngrams[offsets[:-1]],
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _keep_frequent_ngrams(counts: DataFrame, max_per_lang: int) -> DataFrame:
    """Keep the n-grams above a per-language frequency cutoff.

    An n-gram's suffixes are at least as frequent, so they are always retained with it.
    """
    binned = counts.withColumn("grade", floor(8 * log2("n")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    )
    bins = binned.groupBy("lang", "grade").count().withColumn("taken", cumulative_count)
    bins = store(bins.filter(col("taken") <= max_per_lang), "grades")
    return binned.join(broadcast_if_small(bins), ["lang", "grade"], "left_semi").drop(
        "grade"
    )
