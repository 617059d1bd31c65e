"""SimHash fingerprints of word windows, and multi-index search by Hamming distance.

A fingerprint bit is set if it is set in a majority of the window's word hashes (Charikar, 2002).
The 64 per-bit counters are stored as bit planes: one integer holds the lowest bit of every counter,
the next holds the second bit, and so on, so a few bitwise operations update them all. A window
starts at every word. Windows with the same start share running counters, which emit a fingerprint
at each requested length. Everything is implemented as DataFrame operations, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.expressions import index_range, let

# Maps each window length in words to the minimum number of such windows a passage must contain.
_STEP_BY_WINDOW_LENGTH = {
    count * step: step for step in (1, 2, 4, 8, 16) for count in (3, 4, 5)
}

# The JVM does not JIT-compile methods over 8 kB, and stops inlining well before that. Split the
# generated code into a new method after accumulating about this many words.
_WORDS_PER_METHOD = 8

# Process long texts in overlapping chunks of this many words to bound the row size.
_CHUNK_SIZE = 4096


def choose_window_length(n_words: Column) -> Column:
    """Return the longest window length that leaves enough windows to match despite an edit.

    The length is at least two thirds of a passage of up to 120 words, and null below three words.
    """
    eligible_lengths = (
        when(n_words >= length + n_windows - 1, length)
        for length, n_windows in _STEP_BY_WINDOW_LENGTH.items()
    )
    return greatest(*eligible_lengths)


def hash_words(window: Column) -> Column:
    """Hash each word in an array."""
    return transform(window, lambda word: xxhash64(word))


def fingerprint(window: Column) -> Column:
    """Compute the SimHash fingerprint of a single array of words."""

    def majority_vote(hashes: Column) -> Column:
        def append_bit(acc: Column, pos: Column) -> Column:
            count = size(
                F.filter(hashes, lambda word_hash: bit_get(word_hash, pos) == 1)
            )
            return shiftleft(acc, 1).bitwiseOR(
                (2 * count > size(hashes)).cast("bigint")
            )

        return aggregate(sequence(lit(63), lit(0)), _zero(), append_bit)

    return let(hash_words(window), majority_vote)


def fingerprint_windows(texts: DataFrame, lengths: Collection[int]) -> DataFrame:
    """Return the ``key``, ``start``, ``length`` and ``fingerprint`` of every window in ``words``.

    ``at`` is the window's offset into ``hashes``, an array shared by all windows in a chunk.
    Trim it with :func:`slice_window_hashes` before shuffling or storing the rows.
    """
    lengths = sorted(lengths)
    chunk = F.slice("words", col("origin") + 1, _CHUNK_SIZE + lengths[-1] - 1)
    n_starts = least(size("hashes") - lengths[0] + 1, lit(_CHUNK_SIZE))
    df = (
        texts.select(
            "*", explode(index_range(size("words"), _CHUNK_SIZE)).alias("origin")
        )
        .select("key", "origin", hash_words(chunk).alias("hashes"))
        .select("*", explode(index_range(n_starts)).alias("at"))
        .selectExpr(
            "key", "origin + at AS start", "size(hashes) - at AS n_left", "hashes", "at"
        )
    )
    base_cols = df.columns
    simhash_cols = []
    n_added = 0
    last_split = 0
    for length in lengths:
        while n_added < length:
            if n_added - last_split >= _WORDS_PER_METHOD:
                df = _split_codegen_method(df)
                last_split = n_added
            stop = min(n_added + 2, length)
            df = _accumulate_bit_counts(df, n_added, stop, base_cols + simhash_cols)
            n_added = stop
        simhash_cols.append(f"print{length}")
        df = df.selectExpr("*", f"{_majority_bits_sql(length)} AS {simhash_cols[-1]}")
    column_pairs = ", ".join(f"(length{length}, print{length})" for length in lengths)
    return texts.sparkSession.sql(
        f"""SELECT key, start, length, fingerprint, hashes, at
        FROM {{starts}} UNPIVOT INCLUDE NULLS ((length, fingerprint) FOR name IN ({column_pairs}))
        WHERE length <= n_left""",
        starts=df.withColumns({f"length{length}": lit(length) for length in lengths}),
    )


def slice_window_hashes(windows: DataFrame) -> DataFrame:
    """Trim ``hashes`` in the output of :func:`fingerprint_windows` to each window's words."""
    return windows.withColumn("hashes", F.expr("slice(hashes, at + 1, length)")).drop(
        "at"
    )


def explode_probe_keys(windows: DataFrame, n_blocks: int) -> DataFrame:
    """Emit a ``probe`` row for each of a window's :func:`hamming_keys`, salted with its length."""
    keys = _iter_join_keys(col("fingerprint"), col("length"), n_blocks, 0)
    probes = {f"probe{block}": key for block, key in enumerate(keys)}
    probes_df = windows.withColumns(probes).unpivot(
        windows.columns, list(probes), "name", "probe"
    )
    return probes_df.drop("name")


def hamming_keys(
    simhash: Column, salt: Column, n_blocks: int, radius: int = 0
) -> Column:
    """Build join keys by splitting a fingerprint into ``n_blocks`` blocks of bits.

    Two fingerprints within ``radius`` differ by at most ``radius // n_blocks`` bits in some block
    (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Given equal
    salts, they therefore share a key when one side uses that radius and the other uses radius 0.
    """
    return array(*_iter_join_keys(simhash, salt, n_blocks, radius))


def first_matching_block(xor: Column, n_blocks: int, radius: int) -> Column:
    """Return the first block whose :func:`hamming_keys` match, given two fingerprints' XOR."""
    matching_blocks = (
        when(
            bit_count(xor.bitwiseAND(_build_bitmask(bits))) <= radius // n_blocks, block
        )
        for block, bits in enumerate(_get_block_ranges(n_blocks))
    )
    return coalesce(*matching_blocks)


def get_key_block_indices(n_blocks: int, radius: int) -> list[int]:
    """Return the block index of each key from :func:`hamming_keys`."""
    return [block for block, _, _ in _iter_key_variants(n_blocks, radius)]


def _iter_join_keys(
    simhash: Column, salt: Column, n_blocks: int, radius: int
) -> Iterator[Column]:
    for block, mask, flip_mask in _iter_key_variants(n_blocks, radius):
        yield xxhash64(
            salt * n_blocks + block, simhash.bitwiseAND(mask).bitwiseXOR(flip_mask)
        )


def _iter_key_variants(n_blocks: int, radius: int) -> Iterator[tuple[int, int, int]]:
    """Yield the block index, block mask and bit-flip mask for each key."""
    for block, bits in enumerate(_get_block_ranges(n_blocks)):
        for n_flips in range(radius // n_blocks + 1):
            for flips in combinations(bits, n_flips):
                yield block, _build_bitmask(bits), _build_bitmask(flips)


def _get_block_ranges(n_blocks: int) -> list[range]:
    return [
        range(64 * i // n_blocks, 64 * (i + 1) // n_blocks) for i in range(n_blocks)
    ]


def _build_bitmask(bits: Collection[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _zero() -> Column:
    return lit(0).cast("bigint")


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Split the generated code with a no-op unpivot.

    Spark generates a separate method for an unpivot, without copying any values into it.
    """
    unpivoted_df = df.withColumn("cut", lit(0)).unpivot(
        df.columns, "cut", "name", "value"
    )
    return unpivoted_df.select(*df.columns)


def _accumulate_bit_counts(
    df: DataFrame, start: int, stop: int, keep_cols: list[str]
) -> DataFrame:
    """Add one or two word hashes to the running bit counters using a ripple-carry adder."""
    offsets = (start, start + 1)
    hash_a, hash_b = (
        f"nvl(get(hashes, at + {k}), 0L)" if k < stop else "0L" for k in offsets
    )
    prev = [
        f"plane{k}" if k < start.bit_length() else "0L"
        for k in range(stop.bit_length())
    ]
    sums = [f"{prev[0]} ^ (one ^ other)"]
    carry = f"(one & other) | ({prev[0]} & (one ^ other))"
    for plane in prev[1:]:
        sums.append(f"{plane} ^ ({carry})")
        carry = f"{plane} & ({carry})"
    planes = (f"{expr} AS plane{k}" for k, expr in enumerate(sums))
    return df.selectExpr("*", f"{hash_a} AS one", f"{hash_b} AS other").selectExpr(
        *keep_cols, *planes
    )


def _majority_bits_sql(length: int) -> str:
    """Build SQL for the bits whose counts exceed half of ``length``, lowest bit plane first."""
    expr = "0L"
    for k in range(length.bit_length()):
        expr = f"plane{k} {'&' if length // 2 >> k & 1 else '|'} ({expr})"
    return expr
