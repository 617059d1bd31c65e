"""Text batches stored as contiguous UTF-8 buffers, so tasks avoid per-word Python loops."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_segments,
    sizes_to_offsets,
    reduce_segments,
    mix64,
)

# Bytes of text per slice: large enough to amortise NumPy overhead, small enough to stay in cache.
SLICE_BYTES = 1 << 19

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(chars: str, beyond_ascii: bool = False) -> bytes:
    """Build a lookup table for :meth:`TextBatch.mark` that matches the given ASCII characters."""
    return bytes(
        chr(byte) in chars if byte < 128 else beyond_ascii for byte in range(256)
    )


_WHITESPACE_TABLE = build_byte_table(" \t\n\v\f\r")
_UTF8_CONTINUATION_TABLE = bytes(byte >> 6 == 2 for byte in range(256))
ALPHANUMERIC_TABLE = build_byte_table(
    string.ascii_letters + string.digits, beyond_ascii=True
)


@dataclass(frozen=True)
class TokenSpans:
    """Token byte ranges in a batch. Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    Null texts are treated as empty.
    """

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        bounds = sizes_to_offsets(pc.binary_length(column).to_numpy())
        if not bounds[-1]:
            return cls(np.zeros(0, np.uint8), bounds)
        _, offsets, data = column.buffers()
        start_offset = np.frombuffer(offsets, np.int64)[column.offset]
        return cls(np.frombuffer(data, np.uint8, bounds[-1], start_offset), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes that start at each position, as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def mark(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes matched by a table from :func:`build_byte_table`."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def runs(self, mask: np.ndarray) -> TokenSpans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        before = np.insert(mask, 0, False)
        after = np.append(mask, False)
        edges = before != after
        edges[self.bounds] = True
        starts = np.flatnonzero(edges & after)
        return TokenSpans(
            starts, np.flatnonzero(edges & before), np.searchsorted(starts, self.bounds)
        )

    def words(self) -> TokenSpans:
        """Split the texts into tokens on ASCII whitespace."""
        return self.runs(~self.mark(_WHITESPACE_TABLE))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each byte range."""
        sizes = ends - starts
        hashes = mix64(self.octets[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_idx = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_idx] - 1) >> 3
        range_idx, block_idx = expand_segments(n_extra_blocks)
        pos = starts[long_idx][range_idx] + 8 * (block_idx + 1)
        blocks = (
            self.octets[pos]
            & LOW_BYTE_MASKS[np.minimum(ends[long_idx][range_idx] - pos, 8)]
        )
        blocks = mix64(blocks + (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += reduce_segments(blocks, sizes_to_offsets(n_extra_blocks))
        return hashes ^ (sizes.view(np.uint64) * GOLDEN_RATIO_64)

    def code_points(self, offsets: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within their texts."""
        skipped = np.flatnonzero(self.mark(_UTF8_CONTINUATION_TABLE))
        starts = self.bounds[row_idx]
        return (
            offsets
            - starts
            - (skipped.searchsorted(offsets) - skipped.searchsorted(starts))
        )


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token, truncating it at the end of its text."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        extended = combined[:-offset] * GOLDEN_RATIO_64 + hashes[offset:]
        np.copyto(combined[:-offset], extended, where=remaining[:-offset] > offset)
    return mix64(combined)


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    bounds = sizes_to_offsets(pc.fill_null(pc.binary_length(column), 0).to_numpy() + 1)
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[Rows, TextBatch]]:
    """Split batches with :func:`slice_by_bytes`, yielding the rows and their ``text`` batch."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice], TextBatch.of(batch["text"][row_slice])
