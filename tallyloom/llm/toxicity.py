"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on token-level labels. When only document-level labels are available,
:func:`mark_spans` derives span labels first. A token is a run of letters and digits. Its features
are its lowercased form and its prefixes, so the model generalises to a word's inflections. Scoring
needs no shuffle.

Edge cases: rows with a null label are excluded from training. Null texts and texts without tokens
score 0. If either class is missing from the training data, all texts get the same score, the toxic
class prior. Every input row produces one output row, including duplicates and rows without an id.
Long texts are not truncated. An empty table produces an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, expr, when

from tallyloom.llm.arrays import (
    expand_segments,
    lookup_sorted,
    reduce_segments,
    mix64,
    sigmoid,
)
from tallyloom.llm.crf import forward_backward
from tallyloom.llm.fitting import cross_entropy, minimise
from tallyloom.llm.parcels import to_list_array
from tallyloom.llm.tables import bounded_sample, broadcast_if_small, store
from tallyloom.llm.texts import (
    ALPHANUMERIC_TABLE,
    SLICE_BYTES,
    TextBatch,
    iter_text_batches,
    ngram_hashes,
)

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_PREFIX_BYTES = (4, 6)

# A cue needs a minimum count in toxic texts, lift over clean texts, and log-likelihood ratio.
# Only the top-scoring cues are kept, which bounds the data sent to each task.
_CUE_MIN_COUNT = 3
_CUE_MIN_LIFT = 12
_CUE_MIN_SURPRISE = 6.0
_MAX_CUES = 100_000

# Jaccard similarity threshold and shingle size (in words) for near-duplicate detection.
_NEAR_COPY_SIMILARITY, _PHRASE_WORDS = 0.8, 3

_FIELD_PENALTY, _CALIBRATION_PENALTY = 0.3, 0.03
_NEGLIGIBLE_WEIGHT = 0.02


class _TokenFeatures:
    """The tokens of a text batch, with one array of hashes per feature type."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        runs = texts.runs(
            texts.mark(ALPHANUMERIC_TABLE) & ~_is_multibyte_punctuation(texts.data)
        )
        self.starts = runs.starts
        self.ends = runs.ends
        self.bounds = runs.bounds
        self.owners, positions = expand_segments(np.diff(self.bounds))
        self.follows = positions > 0
        lowercased = _fold_case(texts)
        self.features = [lowercased.hashes(self.starts, self.ends)]
        for size in _PREFIX_BYTES:
            prefixes = lowercased.hashes(
                self.starts, np.minimum(self.ends, self.starts + size)
            )
            self.features.append(prefixes + np.uint64(size))

    def spans(self, tagged: np.ndarray) -> pa.ListArray:
        """Merge each text's consecutive tagged tokens into spans with code point offsets."""
        continues_span = tagged & np.roll(tagged, 1) & self.follows
        is_first = tagged & ~continues_span
        is_last = tagged & ~np.roll(continues_span, -1)
        row_idx = self.owners[is_first]
        endpoints = [
            self.texts.code_points(pos, row_idx)
            for pos in (self.starts[is_first], self.ends[is_last])
        ]
        list_offsets = row_idx.searchsorted(np.arange(len(self.bounds)))
        return to_list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "end"]), list_offsets
        )

    def inside(self, spans: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the tokens that start within one of their text's spans."""
        offsets = self.texts.code_points(self.starts, self.owners)
        in_span = np.zeros(len(offsets), bool)
        for start, stop, text_spans in zip(
            self.bounds, self.bounds[1:], spans.to_pylist()
        ):
            for span in text_spans or ():
                low, high = start + offsets[start:stop].searchsorted(
                    [span["start"], span["end"]]
                )
                in_span[low:high] = True
        return in_span

    def summary(self, marginals: np.ndarray) -> np.ndarray:
        """Return per-text calibration features: intercept, max marginal, log mass and log density.

        Mass is the sum of squared marginals, so tiny values do not accumulate in long clean texts.
        """
        peak = reduce_segments(marginals, self.bounds, np.maximum)
        mass = reduce_segments(marginals**2, self.bounds)
        density = 100 * mass / (np.diff(self.bounds) + 100)
        return np.column_stack(
            [np.ones(len(mass)), peak, np.log1p(mass), np.log1p(density)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """CRF ``weights`` for sorted ``features``, plus document-level ``calibration`` coefficients."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray

    def marginals(self, tokens: _TokenFeatures) -> np.ndarray:
        """Return the probability that each token is toxic."""
        vocab = pa.array(self.features)
        weights = np.append(self.weights, 0.0)
        indices = (
            pc.index_in(np.concatenate(tokens.features), vocab).fill_null(-1).to_numpy()
        )
        emissions = self.bias + weights[indices].reshape(len(tokens.features), -1).sum(
            axis=0
        )
        return forward_backward(emissions, self.coupling, tokens.follows).tagged


def mark_spans(labelled_df: DataFrame) -> DataFrame:
    """Infer likely toxic ``spans`` for each ``text`` with a ``toxic`` label of 0 or 1.

    Spans cover the tokens in toxic texts that have a *cue*: a feature that is significantly
    overrepresented in the toxic class across all labelled texts.
    """
    df = labelled_df.filter("toxic IS NOT NULL").selectExpr(
        "text", "int(toxic) AS toxic"
    )
    cues = _find_cues(df)

    @arrow_udf(_SPANS_SCHEMA.removeprefix("spans "))
    def find_cue_spans(texts: pa.Array) -> pa.Array:
        span_arrays = []
        for _, batch in iter_text_batches([pa.table({"text": texts})]):
            tokens = _TokenFeatures(batch)
            is_cue = [lookup_sorted(cues, feature) >= 0 for feature in tokens.features]
            span_arrays.append(tokens.spans(np.any(is_cue, axis=0)))
        return pa.concat_arrays(span_arrays)

    return df.withColumn("spans", find_cue_spans(when(col("toxic") == 1, col("text"))))


def train(
    train_df: DataFrame, sample_rows: int = 5_000, sample_bytes: int = 2 << 20
) -> ToxicityModel:
    """Fit the CRF to the ``spans`` in each ``text``, and calibrate scores on the ``toxic`` label.

    Uses at most ``sample_rows`` distinct texts and ``sample_bytes`` bytes per class.
    """
    class_dfs = [
        train_df.filter(col("toxic") == label).select("text", "spans")
        for label in (0, 1)
    ]
    totals = np.array(
        train_df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    samples = [bounded_sample(df, sample_rows, sample_bytes) for df in class_dfs]
    sizes = np.array([len(sample) for sample in samples])
    calibration = np.array([np.log((totals[1] + 0.5) / (totals[0] + 0.5)), 0, 0, 0])
    if not sizes.all():
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros(0), -np.inf, 0.0, calibration
        )

    sample = pa.concat_tables(samples)
    tokens = _TokenFeatures(TextBatch.of(sample["text"]))
    model = ToxicityModel(
        *_fit_crf(tokens, tokens.inside(sample["spans"])), calibration
    )

    # Reweight the sample to match the class proportions of the full dataset.
    doc_features = tokens.summary(model.marginals(tokens))
    labels = np.repeat([0, 1], sizes)
    sample_weights = (totals / totals.sum() * sizes.sum() / sizes)[labels]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = cross_entropy(doc_features @ params, labels, sample_weights)
        l2_grad = _CALIBRATION_PENALTY * params
        return loss + l2_grad @ params / 2, logit_grad @ doc_features + l2_grad

    return replace(model, calibration=minimise(objective, calibration))


def predict_toxicity(
    documents: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with its toxicity probability (``score``) and toxic ``spans``.

    A span is a run of tokens whose marginals are at least ``span_threshold``. Its ``start`` and
    exclusive ``end`` are code point offsets.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_batches(batches):
            tokens = _TokenFeatures(texts)
            marginals = model.marginals(tokens)
            scores = sigmoid(tokens.summary(marginals) @ model.calibration)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "score": scores * (np.diff(tokens.bounds) > 0),
                    "spans": tokens.spans(marginals >= span_threshold),
                }
            )

    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        score_batches, f"doc_id long, score double, {_SPANS_SCHEMA}"
    )


def _fold_case(texts: TextBatch) -> TextBatch:
    """Lowercase ASCII and the accented capitals U+00C0 to U+00DE, preserving byte offsets."""
    data = texts.lowered().data.copy()
    continuation_idx = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[continuation_idx[data[continuation_idx] <= 0x9E]] += 0x20
    return TextBatch(data, texts.bounds)


def _is_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of U+0080 to U+00BF and U+2000 to U+2FFF (spaces, quotes, dashes, symbols)."""
    mask = np.zeros(len(data) + 2, bool)
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = True
    return mask[:-2]


def _find_cues(labelled_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that are overrepresented in toxic texts.

    Duplicated content is counted once; otherwise all of its rare words would become cues. Texts
    with the same MinHash are compared with the one that sorts last, their ``original``. A
    near-duplicate contributes only words absent from the original. Other texts contribute all.
    """

    @arrow_udf("long")
    def min_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for _, batch in iter_text_batches([pa.table({"text": texts})]):
            min_hashes.append(
                reduce_segments(*_hash_phrases(batch), np.minimum).view(np.int64)
            )
        return pa.array(np.concatenate(min_hashes))

    distinct_df = store(
        labelled_df.distinct().withColumn("family", min_hash("text")), "cue-texts"
    )
    buckets = distinct_df.groupBy("toxic", "family")
    originals_df = buckets.agg(
        F.max("text").alias("original"), count("*").alias("n")
    ).filter("n > 1")
    originals_df = store(originals_df.drop("n"), "cue-originals")
    originals_df = broadcast_if_small(originals_df, "64 + octet_length(original)")
    counts_df = (
        distinct_df.join(originals_df, ["toxic", "family"], "left")
        .selectExpr("toxic", "text", "nullif(original, text) AS original")
        .mapInArrow(_count_features, "feature long, in_clean long, in_toxic long")
        .groupBy("feature")
        .agg(F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic"))
    )
    counts_df = store(counts_df, "cue-counts")
    n_clean, n_toxic = counts_df.selectExpr("sum(in_clean)", "sum(in_toxic)").first()
    if not n_clean or not n_toxic:
        return np.zeros(0, np.uint64)

    def llr_term(count_col: str, total: int) -> Column:
        expected = f"(in_clean + in_toxic) * {total / (n_clean + n_toxic)}D"
        return expr(f"nvl({count_col} * ln({count_col} / ({expected})), 0)")

    cues_df = (
        counts_df.filter(col("in_toxic") >= _CUE_MIN_COUNT)
        .filter(col("in_toxic") / n_toxic >= _CUE_MIN_LIFT * col("in_clean") / n_clean)
        .withColumn(
            "surprise", llr_term("in_clean", n_clean) + llr_term("in_toxic", n_toxic)
        )
        .filter(col("surprise") >= _CUE_MIN_SURPRISE)
        .orderBy(desc("surprise"), "feature")
        .limit(_MAX_CUES)
    )
    return np.sort(cues_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _hash_phrases(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and each text's shingle offsets."""
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    return ngram_hashes(hashes, words.bounds, _PHRASE_WORDS), words.bounds


def _hash_with_row_index(hashes: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Combine each hash with its row index into a composite key."""
    return hashes ^ mix64(row_idx.view(np.uint64))


def _are_near_duplicates(texts: TextBatch, originals: TextBatch) -> np.ndarray:
    """Return whether each text is a near-duplicate of the original in the same row."""

    def get_shingles(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, bounds = _hash_phrases(batch)
        row_idx = expand_segments(np.diff(bounds))[0]
        keys, first_idx = np.unique(
            _hash_with_row_index(shingles, row_idx), return_index=True
        )
        return keys, row_idx[first_idx]

    (text_keys, text_rows), (orig_keys, orig_rows) = get_shingles(texts), get_shingles(
        originals
    )
    n_shared = np.bincount(
        text_rows[lookup_sorted(orig_keys, text_keys) >= 0], minlength=len(texts)
    )
    n_union = (
        np.bincount(np.append(text_rows, orig_rows), minlength=len(texts)) - n_shared
    )
    return n_shared / np.maximum(n_union, 1) >= _NEAR_COPY_SIMILARITY


def _mark_duplicate_tokens(tokens: _TokenFeatures, rows: pa.RecordBatch) -> np.ndarray:
    """Flag the tokens of near-duplicate texts that also occur in their row's ``original``."""
    paired_idx = np.flatnonzero(rows["original"].is_valid())
    pairs = pa.table({"text": rows["original"].take(paired_idx), "row": paired_idx})
    seen_keys = [np.zeros(0, np.uint64)]
    for batch, originals in iter_text_batches([pairs]):
        row_idx = batch["row"].to_numpy()
        orig_tokens = _TokenFeatures(originals)
        is_duplicate = _are_near_duplicates(
            TextBatch.of(rows["text"].take(row_idx)), originals
        )
        seen_keys.append(
            _hash_with_row_index(orig_tokens.features[0], row_idx[orig_tokens.owners])[
                is_duplicate[orig_tokens.owners]
            ]
        )
    return (
        lookup_sorted(
            np.sort(np.concatenate(seen_keys)),
            _hash_with_row_index(tokens.features[0], tokens.owners),
        )
        >= 0
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in clean and toxic texts, counting each word once per text."""
    for rows, texts in iter_text_batches(batches, 8 * SLICE_BYTES):
        tokens = _TokenFeatures(texts)
        is_toxic = rows["toxic"].to_numpy()[tokens.owners] == 1
        unique_idx = np.unique(
            _hash_with_row_index(tokens.features[0], tokens.owners), return_index=True
        )[1]
        unique_idx = unique_idx[~_mark_duplicate_tokens(tokens, rows)[unique_idx]]
        for feature in tokens.features:
            distinct, inverse = np.unique(
                feature[unique_idx].view(np.int64), return_inverse=True
            )
            counts = np.bincount(
                2 * inverse + is_toxic[unique_idx], minlength=2 * len(distinct)
            )
            columns = [distinct, counts[::2], counts[1::2]]
            yield pa.record_batch(columns, ["feature", "in_clean", "in_toxic"])


def _fit_crf(
    tokens: _TokenFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Fit an L2-regularised CRF to token labels. Return features, weights, bias and coupling."""
    features, feature_idx = np.unique(tokens.features, return_inverse=True)
    n_toxic_pairs = np.count_nonzero(labels & np.roll(labels, 1) & tokens.follows)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-2]
        bias = params[-2]
        coupling = params[-1]
        emissions = bias + sum(weights[idx] for idx in feature_idx)
        posterior = forward_backward(emissions, coupling, tokens.follows)
        loss = (
            posterior.log_normaliser
            - emissions[labels].sum()
            - coupling * n_toxic_pairs
        )
        emission_grad = posterior.tagged - labels
        weight_grad = sum(
            np.bincount(idx, emission_grad, len(weights)) for idx in feature_idx
        )
        bias_coupling_grad = [
            emission_grad.sum(),
            posterior.tagged_pairs.sum() - n_toxic_pairs,
        ]
        l2_grad = _FIELD_PENALTY * params
        return (
            loss + l2_grad @ params / 2,
            np.append(weight_grad, bias_coupling_grad) + l2_grad,
        )

    initial_params = np.zeros(len(features) + 2)
    initial_params[-2] = np.log((labels.sum() + 0.5) / (len(labels) + 1))
    *weights, bias, coupling = minimise(objective, initial_params, max_steps=40)
    keep_mask = np.abs(weights) > _NEGLIGIBLE_WEIGHT
    return (
        features[keep_mask],
        np.array(weights)[keep_mask],
        float(bias),
        float(coupling),
    )
