"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

A suffix array over the whole corpus would be many times the corpus size. However, only suffixes
that share their first ``min_length`` bytes (their *window*) need to be co-located. Equal windows
have the same *anchor*, or minimizer: the minimum hash over their k-grams, where k is about half the
window length. Adjacent windows usually share an anchor too. The array is therefore partitioned by
anchor and built from *segments*: the bytes covered by consecutive windows with the same anchor.

1. Shuffle only the anchors, to find segments whose anchor occurs in more than one document.
2. Shuffle only those segments. Each bucket sorts their suffixes and computes the longest previous
   factors, using ``doc_id`` as the position. A window is removed if its factor covers it entirely.
3. Route the ranges to remove back to their documents.

Hashes only determine where bytes are compared, so the result is exact. To limit skew, each shard
sends a repeated anchor or segment for only one of its documents, and the windows of any remaining
hot anchor are repartitioned by content hash. Even a passage that occurs in a third of all documents
therefore does not overload a task.

Edge cases: null text is treated as empty, and text shorter than ``min_length`` is unchanged.
Repeats within a document are kept unless they also occur in an earlier document. Rows without an id
are dropped, and rows with the same id are deduplicated by keeping the maximum text. Text is never
truncated. Empty input produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyloom.llm import parcels
from tallyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    expand_segments,
    lookup_sorted,
    sizes_to_offsets,
    reduce_segments,
    get_run_offsets,
    mix64,
)
from tallyloom.llm.suffix_array import longest_previous_factors
from tallyloom.llm.tables import deduplicate_by_doc_id, store
from tallyloom.llm.texts import SLICE_BYTES, TextBatch, iter_text_batches

_ANCHORS_SCHEMA = "bucket long, anchor array<long>, doc_id array<long>, start array<int>, others array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "bucket long, doc_id array<long>, start array<int>, crowded long, occurrences long"
)
_RANGES_SCHEMA = "bucket long, doc_id array<long>, start array<int>, size array<int>"
_SEGMENTS_SCHEMA = f"{_RANGES_SCHEMA}, bytes array<binary>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_MAX_WINDOWS_PER_SEGMENT = 128

# Only this many of the most frequent anchors are repartitioned. Each remaining anchor accounts for
# a smaller share of the segments.
_MAX_HOT_ANCHORS = 1_000_000


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 8 << 20,
    crowded_above: int = 10_000,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs in
    a document with a smaller id. A range may split a character, so ``kept`` is binary; convert it
    to text with ``make_valid_utf8``. ``shard_bytes`` and ``crowded_above`` (the hot-anchor
    threshold) affect only partitioning, not the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    shards, n_shards = parcels.shard_documents(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), shard_bytes
    )
    tasks = _SubstringDedupTasks(min_length, n_shards, crowded_above)

    anchors = shards.applyInArrow(
        lambda rows: tasks.send_anchors(rows), _ANCHORS_SCHEMA
    )
    shared_df = anchors.groupBy("bucket").applyInArrow(
        lambda packed: tasks.find_shared(packed), _SHARED_ANCHORS_SCHEMA
    )
    shared_df = store(shared_df, "shared-anchors")
    hot_anchors_df = (
        shared_df.filter("crowded IS NOT NULL")
        .orderBy(desc("occurrences"))
        .limit(_MAX_HOT_ANCHORS)
    )
    hot_anchors = np.sort(
        hot_anchors_df.select("crowded").toArrow()["crowded"].to_numpy()
    )
    candidates_df = shared_df.filter("crowded IS NULL").select(
        "bucket", "doc_id", "start"
    )

    # A segment has about min_length / 3 windows, and sorting holds each window's bytes in memory.
    n_segments = candidates_df.selectExpr("sum(size(start))").first()[0] or 0
    n_buckets = max(n_shards, n_segments * min_length**2 // (8 * shard_bytes))
    segments = shards.cogroup(candidates_df.groupBy("bucket")).applyInArrow(
        lambda rows, candidates: tasks.send_segments(
            rows, candidates, hot_anchors, n_buckets
        ),
        _SEGMENTS_SCHEMA,
    )
    duplicate_ranges = segments.groupBy("bucket").applyInArrow(
        lambda packed: tasks.find_repeats(packed), _RANGES_SCHEMA
    )
    return shards.cogroup(
        store(duplicate_ranges, "repeats").groupBy("bucket")
    ).applyInArrow(_cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SubstringDedupTasks:
    """The ``applyInArrow`` functions for the deduplication stages, in execution order."""

    window: int
    n_shards: int
    crowded_above: int

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each segment's anchor, with its count in the shard's other documents as ``others``.

        Segments in those other documents are already known to be shared. They are routed to an
        arbitrary bucket under the sentinel anchor 0, so an anchor's own bucket receives it from
        only one document per shard.
        """
        starts, _, anchors = self._segments(rows)
        ids, doc_offsets = _ShardIndex(rows).addresses(starts)
        order = np.argsort(anchors)
        bounds = get_run_offsets(mark_run_starts(anchors[order]))
        first_idx = order[bounds[:-1]]
        is_other_doc = np.zeros(len(order), bool)
        is_other_doc[order] = ids[order] != np.repeat(ids[first_idx], np.diff(bounds))
        other_counts = is_other_doc.astype(np.int32)
        other_counts[first_idx] = reduce_segments(is_other_doc[order], bounds)
        return parcels.pack_by_bucket(
            np.where(is_other_doc, starts >> 12, anchors) % self.n_shards,
            anchor=np.where(is_other_doc, 0, anchors),
            doc_id=ids,
            start=doc_offsets,
            others=other_counts,
        )

    def find_shared(self, packed: pa.Table) -> pa.Table:
        """Return each shard's candidate segments (those with a shared anchor) and the hot anchors."""
        anchors, ids, doc_offsets, other_counts = parcels.unpack_fields(
            packed, "anchor", "doc_id", "start", "others"
        )
        order = np.argsort(anchors)
        bounds = get_run_offsets(mark_run_starts(anchors[order]))
        first_idx = order[bounds[:-1]]
        counts = np.diff(bounds)
        n_within_shard = reduce_segments(other_counts[order], bounds)
        n_cross_shard = reduce_segments(
            ids[order] != np.repeat(ids[first_idx], counts), bounds
        )
        shared_idx = np.sort(
            order[np.repeat(n_within_shard + n_cross_shard > 0, counts)]
        )
        candidates = parcels.pack_by_bucket(
            ids[shared_idx] % self.n_shards,
            doc_id=ids[shared_idx],
            start=doc_offsets[shared_idx],
        )
        is_hot = (counts + n_within_shard > self.crowded_above) & (
            anchors[first_idx] != 0
        )
        hot_anchors = {
            "crowded": anchors[first_idx[is_hot]],
            "occurrences": (counts + n_within_shard)[is_hot],
        }
        return pa.concat_tables(
            [candidates, pa.table(hot_anchors)], promote_options="default"
        )

    def send_segments(
        self,
        rows: pa.Table,
        candidates: pa.Table,
        hot_anchors: np.ndarray,
        n_buckets: int,
    ) -> pa.Table:
        """Emit candidate segments, omitting the bytes of those seen in an earlier shard document."""
        shard = _ShardIndex(rows)
        starts, counts, anchors = self._segments(rows)
        candidate_idx = lookup_sorted(
            starts,
            np.sort(
                shard.positions(*parcels.unpack_fields(candidates, "doc_id", "start"))
            ),
        )
        starts = starts[candidate_idx]
        counts = counts[candidate_idx]
        anchors = anchors[candidate_idx]

        is_hot = lookup_sorted(hot_anchors, anchors) >= 0
        segment_idx, window_idx = expand_segments(np.where(is_hot, counts, 1))
        starts = starts[segment_idx] + window_idx
        partition_keys = anchors[segment_idx]
        is_hot = is_hot[segment_idx]
        sizes = np.where(is_hot, 1, counts[segment_idx]) + self.window - 1
        hot_starts = starts[is_hot]
        partition_keys[is_hot] = shard.texts.hashes(
            hot_starts, hot_starts + self.window
        ).view(np.int64)

        ids, doc_offsets = shard.addresses(starts)
        contents = _pieces(shard.texts.data, starts, sizes)
        _, content_idx, first_ids = _deduplicate_segments(contents, ids)
        is_duplicate = ids > first_ids[content_idx]
        return parcels.pack_by_bucket(
            np.where(is_duplicate, starts >> 12, partition_keys) % n_buckets,
            doc_id=ids,
            start=doc_offsets,
            size=sizes.astype(np.int32),
            bytes=pc.if_else(is_duplicate, b"", contents),
        )

    def find_repeats(self, packed: pa.Table) -> pa.Table:
        """Return the duplicate byte ranges to remove, packed by destination shard."""
        ids, doc_offsets, sizes = parcels.unpack_fields(
            packed, "doc_id", "start", "size"
        )
        contents = pc.list_flatten(packed["bytes"]).combine_chunks()
        distinct, content_idx, first_ids = _deduplicate_segments(contents, ids)
        n_windows = np.maximum(distinct.sizes - self.window + 1, 0)
        distinct_idx, window_idx = expand_segments(n_windows)
        factors = longest_previous_factors(
            distinct.data,
            distinct.bounds[distinct_idx] + window_idx,
            first_ids[distinct_idx],
            self.window,
        )

        # Remove later copies of a segment entirely. In the first copy, remove only the windows
        # fully covered by their longest previous factor.
        is_duplicate = (ids > first_ids[content_idx]) | (n_windows[content_idx] == 0)
        segment_idx, window_idx = expand_segments(
            np.where(is_duplicate, 0, n_windows[content_idx])
        )
        is_full_match = (
            factors[sizes_to_offsets(n_windows)[content_idx[segment_idx]] + window_idx]
            == self.window
        )
        segment_idx = segment_idx[is_full_match]
        window_idx = window_idx[is_full_match]
        run_offsets = get_run_offsets(
            mark_run_starts(segment_idx)
            | mark_run_starts(window_idx - np.arange(len(window_idx)))
        )
        segment_idx = segment_idx[run_offsets[:-1]]
        window_idx = window_idx[run_offsets[:-1]]
        range_doc_ids = np.append(ids[is_duplicate], ids[segment_idx])
        return parcels.pack_by_bucket(
            range_doc_ids % self.n_shards,
            doc_id=range_doc_ids,
            start=np.append(
                doc_offsets[is_duplicate], doc_offsets[segment_idx] + window_idx
            ).astype(np.int32),
            size=np.append(
                sizes[is_duplicate], np.diff(run_offsets) + self.window - 1
            ).astype(np.int32),
        )

    def _segments(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each segment's byte offset in the shard, its window count and its anchor."""
        batch_results, batch_offset = [], 0
        for _, texts in iter_text_batches([rows], SLICE_BYTES // 4):
            anchors = self._anchors(texts)
            # Split windows that extend past the end of their text into separate runs and drop them.
            tail_starts = np.maximum(
                texts.bounds[1:] - self.window + 1, texts.bounds[:-1]
            )
            is_run_start = np.append(mark_run_starts(anchors), True)
            is_run_start[texts.bounds] = is_run_start[tail_starts] = True
            run_offsets = np.flatnonzero(is_run_start)
            is_in_bounds = (
                run_offsets[:-1]
                < tail_starts[texts.bounds.searchsorted(run_offsets[:-1], "right") - 1]
            )
            run_idx, chunk_idx = expand_segments(
                is_in_bounds * -(-np.diff(run_offsets) // _MAX_WINDOWS_PER_SEGMENT)
            )
            starts = run_offsets[run_idx] + chunk_idx * _MAX_WINDOWS_PER_SEGMENT
            counts = np.minimum(
                run_offsets[run_idx + 1] - starts, _MAX_WINDOWS_PER_SEGMENT
            )
            batch_results.append(
                (starts + batch_offset, counts, mix64(anchors[starts]).view(np.int64))
            )
            batch_offset += len(texts.data)
        return tuple(np.concatenate(column) for column in zip(*batch_results))

    def _anchors(self, texts: TextBatch) -> np.ndarray:
        """Return the minimum k-gram hash in the window starting at each byte position."""
        kgram_size = 8 * max(1, self.window // 16)
        octets = np.concatenate([texts.octets, np.zeros(self.window, np.uint64)])
        hashes = octets * GOLDEN_RATIO_64
        for offset in range(8, kgram_size, 8):
            hashes = (
                (hashes ^ (hashes >> 32))[:-8] + octets[offset:]
            ) * GOLDEN_RATIO_64
        n_covered = 1
        n_kgrams = self.window - kgram_size + 1
        while n_covered < n_kgrams:
            shift = min(n_covered, n_kgrams - n_covered)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            n_covered = n_covered + shift
        return hashes[: len(texts.data)]


class _ShardIndex:
    """Maps between byte positions in a shard and (document id, offset in document) pairs."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["doc_id"].to_numpy()
        self.texts = TextBatch.of(rows["text"])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.texts.bounds.searchsorted(positions, "right") - 1

    def addresses(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = self.owners(positions)
        return self.ids[doc_idx], (positions - self.texts.bounds[doc_idx]).astype(
            np.int32
        )

    def positions(self, ids: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        order = np.argsort(self.ids)
        return self.texts.bounds[order[self.ids[order].searchsorted(ids)]] + doc_offsets


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    slices = (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    )
    return pa.array(slices, pa.binary(), size=len(starts))


def _deduplicate_segments(
    contents: pa.Array, ids: np.ndarray
) -> tuple[TextBatch, np.ndarray, np.ndarray]:
    """Return the distinct segments, each input's index into them, and their minimum document ids."""
    encoded = contents.dictionary_encode()
    content_idx = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, content_idx, ids)
    return TextBatch.of(encoded.dictionary), content_idx, first_ids


def _cut(rows: pa.Table, ranges: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent ranges within each document and remove them from its text."""
    shard = _ShardIndex(rows)
    data = shard.texts.data
    bounds = shard.texts.bounds
    ids, doc_offsets, sizes = parcels.unpack_fields(ranges, "doc_id", "start", "size")
    starts = shard.positions(ids, doc_offsets)
    order = np.argsort(starts)
    starts, running_max_end = starts[order], np.maximum.accumulate(
        (starts + sizes)[order]
    )
    run_offsets = get_run_offsets(
        mark_run_starts(ids[order]) | (starts > np.roll(running_max_end, 1))
    )
    starts = starts[run_offsets[:-1]]
    ends = running_max_end[run_offsets[1:] - 1]

    doc_idx = shard.owners(starts)
    span_offsets = doc_idx.searchsorted(np.arange(len(bounds)))
    spans = [starts - bounds[doc_idx], ends - bounds[doc_idx]]
    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    retained_sizes = shard.texts.sizes - reduce_segments(ends - starts, span_offsets)
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_bytes": shard.texts.sizes,
            "removed": parcels.to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
            ),
            "kept": _pieces(
                retained_bytes, sizes_to_offsets(retained_sizes)[:-1], retained_sizes
            ),
        }
    )
