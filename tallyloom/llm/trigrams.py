"""Build a trigram index of documents and compile regular expressions into Boolean index queries.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is
partitioned by document: each row is a shard containing some documents and their postings. Building
and searching therefore need no shuffle, and a trigram found in every document causes no skew. A
stored index can be reused with new patterns.

A trigram is three UTF-8 bytes, with ASCII letters lowercased, encoded as a little-endian integer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    lit,
    try_element_at,
)
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from tallyloom.llm.arrays import mark_run_starts, get_run_offsets
from tallyloom.llm.parcels import to_list_array
from tallyloom.llm.tables import limit_arrow_batches
from tallyloom.llm.texts import LOW_BYTE_MASKS, TextBatch, slice_by_bytes

_MAX_SHARD_DOCUMENTS = 2048

# Maximum number of literal strings that a subexpression may be expanded into.
_MAX_EXPANSIONS = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every subquery."""

    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one subquery."""

    parts: tuple[Query, ...]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, using ASCII case folding."""
    return _sequence_to_query(syntax.parse(pattern, re.ASCII))


def build_index(documents: DataFrame, shard_bytes: int = 1 << 20) -> DataFrame:
    """Build a trigram index with one row per shard.

    Each shard has an array of whole ``documents``, and ``postings`` that map each trigram to the
    indices of the documents containing it.
    """
    schema = StructType().add("documents", ArrayType(documents.schema.toNullable()))
    schema = schema.add("postings", MapType(IntegerType(), ArrayType(IntegerType())))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_SHARD_DOCUMENTS):
                rows = batch.slice(start, _MAX_SHARD_DOCUMENTS)
                for row_slice in slice_by_bytes(rows["text"], shard_bytes):
                    shard_docs = pa.concat_arrays([rows[row_slice].to_struct_array()])
                    postings = _build_postings(
                        TextBatch.of(shard_docs.field("text")).lowered()
                    )
                    columns = [
                        to_list_array(shard_docs, [0, len(shard_docs)]),
                        postings,
                    ]
                    yield pa.record_batch(columns, schema.names)

    limit_arrow_batches(documents.sparkSession)
    return documents.mapInArrow(build_shards, schema)


def candidates(query: Query) -> Column:
    """Return the indices of a shard's matching documents. ``query`` must not be ``MATCH_ALL``."""
    if isinstance(query, bytes):
        trigram = lit(int.from_bytes(query, "little"))
        return coalesce(try_element_at("postings", trigram), array())
    combine = array_intersect if isinstance(query, AllOf) else array_union
    return reduce(combine, map(candidates, query.parts))


def _build_postings(texts: TextBatch) -> pa.MapArray:
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), texts.sizes)
    entries = (texts.octets[:-1] & LOW_BYTE_MASKS[3]) << 32 | doc_idx
    entries = np.sort(entries[:-2][doc_idx[:-2] == doc_idx[2:]])
    entries = entries[mark_run_starts(entries)]
    bounds = get_run_offsets(mark_run_starts(entries >> 32))
    trigrams = (entries[bounds[:-1]] >> 32).astype(np.int32)
    postings = to_list_array(entries.astype(np.int32), bounds)
    return pa.MapArray.from_arrays([0, len(trigrams)], trigrams, postings)


def _sequence_to_query(sequence: Iterable[tuple]) -> Query:
    """Expand a parsed regex into literals, up to the size limit, and require their trigrams."""
    required, prefixes = [], {b""}
    for opcode, operand in _unroll_sequence(sequence):
        literals = _expand_literals([(opcode, operand)])
        if literals is None or len(prefixes) * len(literals) > _MAX_EXPANSIONS:
            required.append(_literals_to_query(prefixes))
            prefixes = {prefix[-2:] for prefix in prefixes} if literals else {b""}
        if literals:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
            prefixes = prefixes if len(prefixes) <= _MAX_EXPANSIONS else literals
        elif opcode is syntax.BRANCH:
            required.append(_any_of(map(_sequence_to_query, operand[1])))
    return _all_of([*required, _literals_to_query(prefixes)])


def _unroll_sequence(sequence: Iterable[tuple]) -> Iterator[tuple]:
    """Flatten groups and unroll up to three required iterations of each repetition."""
    for opcode, operand in sequence:
        if opcode is syntax.SUBPATTERN and not operand[1] & re.UNICODE:
            yield from _unroll_sequence(operand[3])
        elif opcode in _REPEAT_OPCODES and operand[0]:
            min_repeats, max_repeats, body = operand
            for _ in range(min(min_repeats, 3)):
                yield from _unroll_sequence(body)
            if max_repeats > min(min_repeats, 3):
                yield opcode, (0, syntax.MAXREPEAT, body)
        else:
            yield opcode, operand


def _expand_literals(sequence: Iterable[tuple]) -> set[bytes] | None:
    """Return all strings a sequence can match, or None if the set is too large or unknown."""
    literals = {b""}
    for opcode, operand in _unroll_sequence(sequence):
        if opcode is syntax.LITERAL:
            options = [{chr(operand).encode().lower()}]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            options = [{b""}]
        elif opcode is syntax.IN:
            options = [_expand_literals([member]) for member in operand]
        elif opcode is syntax.BRANCH:
            options = [_expand_literals(branch) for branch in operand[1]]
        elif opcode in _REPEAT_OPCODES and operand[1] == 1:
            options = [{b""}, _expand_literals(operand[2])]
        else:
            return None
        if None in options:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for option in options
            for suffix in option
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def _literals_to_query(literals: set[bytes]) -> Query:
    trigrams = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(literals)
    )
    return _any_of(map(_all_of, trigrams))


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)
