"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups, and each group stores the union of its shingles (Li,
Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021). A document's overlap with
the union is an upper bound on its overlap with any member, so members are only compared with
documents whose bound meets the threshold.

1. Compute each shingle's document frequency. A shingle unique to one document cannot contribute to
   any overlap, so it only counts towards that document's set size.
2. Apply prefix filtering: two matching sets must share one of their rarest shingles (*probes*), so
   documents whose probes are all unique are pruned. Identical sets are deduplicated, as are
   matching sets that differ only in unique shingles, since they compare equally with all others.
3. Block documents by their leading probe, and split each block (``family``) into bounded groups.
4. Compare pairs of groups that share a probe. Each comparison filters by the upper bound, verifies
   the candidates, and returns link counts and a spanning forest rather than the matching pairs.
5. Merge the forests with connected components.

Shingles are compared by 64-bit hash. Exact duplicates and filled-in templates cost nothing beyond
their own row. Counting every link in a family of ``n`` other near-duplicates takes
``(n / group_size)^2 / 2`` group comparisons. When only components are needed, large families are
preclustered by comparing each group with one representative group. Groups in the same precluster
(``circle``) need no further comparison with each other, so the cost is linear in the family size.
The resulting components are the same.

Edge cases: a text that is null or has no words has no shingles and no links. A text shorter than
the shingle width yields one shingle. The threshold is inclusive. Rows with a null id are skipped,
and for duplicate ids the text that sorts last is kept. Long texts are not truncated. Empty input
gives an empty result, and other columns may have any names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm import parcels
from tallyloom.llm.arrays import mark_run_starts, sizes_to_offsets, get_run_offsets
from tallyloom.llm.memory import release_free_memory
from tallyloom.llm.tables import (
    broadcast_if_small,
    limit_arrow_batches,
    deduplicate_by_doc_id,
    store,
)
from tallyloom.llm.texts import iter_text_batches, ngram_hashes
from tallyloom.operators.graph import find_component_roots
from tallyloom.operators.relational import lookup

_COUNTS_SCHEMA = "bucket long, shingle array<int>, count array<int>, sender long"
_LEVELS_SCHEMA = "bucket long, sender long, level array<tinyint>"
_PROFILES_SCHEMA = "doc_id long, n_shingles long, digest binary, family long, n_probes int, shared array<long>"
_GROUPS_SCHEMA = (
    "group_id long, family long, circle long, ids array<long>, sizes array<long>, "
    "copies array<long>, shingles array<long>, holders binary, probes array<long>"
)
_LINKS_SCHEMA = "doc_id long, least_id long, n_links long"

# Document frequency is shuffled as a one-byte log-scale level, where 0 means unique.
_LEVELS_PER_DOUBLING = 4
_SHINGLES_PER_MEMBER = 512
_SHINGLES_PER_PRODUCT = 8192

# Sorting needs several times the input's memory, so range-partition on this many leading bits.
_RANGE_BITS = 4


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
    shard_bytes: int = 8 << 20,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. Documents are linked if
    the Jaccard similarity of their shingle sets is at least ``threshold``, and each component is
    identified by its minimum id. ``group_size`` and ``shard_bytes`` only affect partitioning. If
    ``count_links`` is false, ``n_links`` is omitted and documents already known to be connected
    are not compared.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold must lie in (0, 1]")
    limit_arrow_batches(documents.sparkSession)
    shards, n_shards = parcels.shard_documents(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), shard_bytes
    )
    tasks = _JaccardJoinTasks(
        width, Fraction(threshold).limit_denominator(1_000_000), n_shards
    )

    counts = shards.applyInArrow(
        lambda shard: release_free_memory(tasks.count_shingles(shard)), _COUNTS_SCHEMA
    )
    counts_by_bucket = counts.groupBy("bucket")
    levels = counts_by_bucket.applyInArrow(
        lambda sent: release_free_memory(_compute_frequency_levels(sent)),
        _LEVELS_SCHEMA,
    )
    profiles = shards.cogroup(
        store(levels, "commonness").groupBy("bucket")
    ).applyInArrow(
        lambda shard, shard_levels: release_free_memory(
            tasks.profile(shard, shard_levels)
        ),
        _PROFILES_SCHEMA,
    )
    profiles = store(profiles, "profiles")
    sets = (
        profiles.filter("n_probes > 0")
        .groupBy("digest", "family", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    sets = store(sets, "sets").withColumn("connected", lit(False))
    if not count_links:
        sets, precluster_edges = _precluster_large_families(
            sets, profiles, group_size, tasks
        )
    groups = store(_token_group_matrix(sets, profiles, group_size), "groups")
    links = _compare_group_pairs(_meetings(groups), groups, tasks)

    edges = links.select("doc_id", "least_id")
    roots = find_component_roots(
        edges if count_links else edges.union(precluster_edges)
    ).toDF("doc_id", "root")
    clusters = (
        sets.join(roots, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("others")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "digest",
            "nvl(root, doc_id) AS root",
            "copies - 1 + nvl(others, 0) AS n_links",
        )
    )
    clusters = broadcast_if_small(store(clusters, "classes"), 96)
    assignments = profiles.join(clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return assignments if count_links else assignments.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component. Rows with a null id pass through."""
    clusters = cluster_near_duplicates(documents, width, threshold, count_links=False)
    duplicates = store(
        clusters.filter("doc_id != component_id").select("doc_id"), "duplicates"
    )
    unique_by_id = deduplicate_by_doc_id(documents)
    deduplicated = unique_by_id.join(
        broadcast_if_small(duplicates),
        unique_by_id["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _find_large_families(sets: DataFrame, group_size: int) -> DataFrame:
    """Return ``n_groups`` for each ``family`` that spans multiple groups, broadcast if small."""
    weighted_size = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_MEMBER, lit(1.0)))
    families = sets.groupBy("family").agg(
        ceil(weighted_size / group_size).alias("n_groups")
    )
    return broadcast_if_small(store(families.filter("n_groups > 1"), "families"))


def _token_group_matrix(
    sets: DataFrame, profiles: DataFrame, group_size: int
) -> DataFrame:
    """Build one row per group with its members, their shingle union and a membership bitmap.

    Groups in a ``connected`` family share a precluster id (``circle``). Others use their group id.
    """
    salt = pmod(xxhash64("doc_id"), coalesce("n_groups", lit(1)))
    group_id = xxhash64("family", salt)
    precluster_id = when(col("connected"), col("family")).otherwise(group_id)
    member = struct("doc_id", "n_shingles", "copies", "n_probes", "shared")
    return (
        sets.join(_find_large_families(sets, group_size), "family", "left")
        .select(
            "doc_id",
            "copies",
            group_id.alias("group_id"),
            "family",
            precluster_id.alias("circle"),
        )
        .join(profiles.filter("n_probes > 0").drop("family"), "doc_id")
        .groupBy("group_id", "family", "circle")
        .agg(collect_list(member).alias("members"))
        .mapInArrow(_merge_group_members, _GROUPS_SCHEMA)
    )


def _precluster_large_families(
    sets: DataFrame, profiles: DataFrame, group_size: int, tasks: _JaccardJoinTasks
) -> tuple[DataFrame, DataFrame]:
    """Compare each large family's groups with its first group. Return the updated sets and edges.

    Any resulting component that spans multiple groups becomes its own ``connected`` family.
    """
    large_family_sets = sets.join(
        _find_large_families(sets, group_size), "family", "left_semi"
    )
    groups = store(
        _token_group_matrix(large_family_sets, profiles, group_size), "crowded-groups"
    )
    representatives = groups.groupBy("family").agg(F.min("group_id").alias("host_id"))
    pairs = lookup(groups, representatives, "family").selectExpr(
        "group_id AS guest_id", "host_id"
    )
    edges = find_component_roots(
        _compare_group_pairs(pairs, groups, tasks).select("doc_id", "least_id")
    )

    linked_sets = sets.join(edges.toDF("doc_id", "root"), "doc_id").withColumn(
        "family", col("root")
    )
    preclusters = linked_sets.join(
        _find_large_families(linked_sets, group_size), "family", "left_semi"
    )
    regrouped = sets.join(
        preclusters.select("doc_id", "root"), "doc_id", "left"
    ).withColumns(
        {
            "family": expr("nvl2(root, xxhash64(root), family)"),
            "connected": isnotnull("root"),
        }
    )
    return store(regrouped.drop("root"), "circles"), edges


def _meetings(groups: DataFrame) -> DataFrame:
    """Return the candidate group pairs to compare.

    Groups in different preclusters are paired if they share a probe, and unconnected groups are
    paired with themselves. Joining at the precluster level first avoids materialising pairs within
    a precluster.
    """
    probes = groups.select("group_id", "circle", explode("probes").alias("probe"))
    left = probes.toDF("guest_id", "own_circle", "probe")
    right = probes.toDF("host_id", "circle", "probe")
    unconnected = right.filter("circle = host_id")
    connected = right.filter("circle != host_id")

    def join_on_probe(other: DataFrame) -> DataFrame:
        return left.join(other, "probe").filter("own_circle < circle")

    precluster_pairs = join_on_probe(connected.select("probe", "circle").distinct())
    pairs = join_on_probe(unconnected).unionByName(
        precluster_pairs.join(connected, ["probe", "circle"])
    )
    self_pairs = groups.filter("size(ids) > 1 AND circle = group_id").select(
        "group_id", "group_id"
    )
    return pairs.select("guest_id", "host_id").distinct().union(self_pairs)


def _compare_group_pairs(
    meetings: DataFrame, groups: DataFrame, tasks: _JaccardJoinTasks
) -> DataFrame:
    """Compute and store the links between members of each (``guest_id``, ``host_id``) pair."""
    group_structs = groups.select(
        "group_id", struct("ids", "sizes", "copies", "shingles", "holders")
    )
    pairs = (
        meetings.join(group_structs.toDF("guest_id", "guest"), "guest_id")
        .join(group_structs.toDF("host_id", "host"), "host_id")
        .select("guest", "host")
    )
    return store(pairs.mapInArrow(tasks.open_groups, _LINKS_SCHEMA), "links")


@dataclass(frozen=True)
class _DocumentGroup:
    """A token-group matrix row. ``holders`` is a bitmap: one row per shingle, one bit per member."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> _DocumentGroup:
        arrays = [
            row[name].values.to_numpy()
            for name in ("ids", "sizes", "copies", "shingles")
        ]
        bitmap = np.frombuffer(row["holders"].as_buffer(), np.uint8)
        return cls(*arrays, bitmap.reshape(len(arrays[-1]), -1))

    def held(self, shingles: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.holders[shingles], axis=1, count=len(self.ids))


@dataclass(frozen=True)
class _JaccardJoinTasks:
    """Executor-side steps of the join, in execution order."""

    width: int
    threshold: Fraction
    n_shards: int

    def count_shingles(self, shard: pa.Table) -> pa.Table:
        """Count a shard's shingles and range-partition the counts into buckets, sorted by hash.

        32 bits of the hash suffice within a bucket: a collision inflates a shingle's frequency
        equally for every document containing it, which changes the probe order but not the result.
        """
        shingles = np.concatenate(self._sets(shard))
        shingles.sort()
        run_starts = mark_run_starts(shingles)
        lower_bounds = [
            -(-(bucket << 32) // self.n_shards) << 32
            for bucket in range(1, self.n_shards)
        ]
        starts_by_bucket = np.split(
            run_starts, shingles.searchsorted(np.array(lower_bounds, np.uint64))
        )
        shingles = shingles.astype(np.int32)[run_starts]
        counts = [
            np.diff(get_run_offsets(starts)).astype(np.int32)
            for starts in starts_by_bucket
        ]
        sizes = np.array([len(bucket_counts) for bucket_counts in counts])
        offsets = sizes_to_offsets(sizes[sizes > 0])
        partial_counts = pa.table(
            {
                "bucket": np.flatnonzero(sizes),
                "shingle": parcels.to_list_array(shingles, offsets),
                "count": parcels.to_list_array(np.concatenate(counts), offsets),
            }
        )
        return partial_counts.append_column(
            "sender", pa.repeat(shard["bucket"][0], len(partial_counts))
        )

    def profile(self, shard: pa.Table, shard_levels: pa.Table) -> pa.Table:
        """Profile each document, listing ``shared`` shingles rarest first if any is a probe."""
        sets = self._sets(shard)
        sizes = [len(shingles) for shingles in sets]
        shingles = np.concatenate(sets)
        split_points = np.cumsum(sizes)[:-1]
        sets = np.split(shingles, split_points)
        (remaining_levels,) = parcels.unpack_fields(
            shard_levels.sort_by("sender"), "level"
        )
        levels = np.empty(len(shingles), np.int8)
        for order, run_offsets in _iter_sorted_runs(shingles):
            run_levels, remaining_levels = np.split(
                remaining_levels, [len(run_offsets) - 1]
            )
            levels[order] = np.repeat(run_levels, np.diff(run_offsets))
        levels_by_set = np.split(levels, split_points)
        families, n_probes, shared = zip(*map(self._probe, sets, levels_by_set))
        shared_offsets = sizes_to_offsets(
            np.array([len(shingles) for shingles in shared])
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": sizes,
                "digest": list(map(self._digest, sets, shared)),
                "family": np.array(families, np.uint64).view(np.int64),
                "n_probes": np.array(n_probes, np.int32),
                "shared": parcels.to_list_array(
                    np.concatenate(shared).view(np.int64), shared_offsets
                ),
            }
        )

    def open_groups(
        self, meetings: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each linked document's link count and minimum reachable id, per group pair."""
        for batch in meetings:
            results = [
                side
                for left, right in zip(batch["guest"], batch["host"])
                for side in self._meet(
                    _DocumentGroup.of(left), _DocumentGroup.of(right)
                )
            ]
            if results:
                columns = [np.concatenate(column) for column in zip(*results)]
                yield pa.record_batch(columns, ["doc_id", "least_id", "n_links"])

    def _sets(self, shard: pa.Table) -> list[np.ndarray]:
        sets = []
        for _, texts in iter_text_batches([shard]):
            words = texts.words()
            hashes = texts.lowered().hashes(words.starts, words.ends)
            shingles = ngram_hashes(hashes, words.bounds, self.width)
            for doc_shingles in np.split(shingles, words.bounds[1:-1]):
                sorted_shingles = np.sort(
                    doc_shingles[: max(1, len(doc_shingles) - self.width + 1)]
                )
                sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
        return sets

    def _probe(
        self, shingles: np.ndarray, levels: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        """Return a set's family key, its number of shared probes, and its shared shingles.

        The key is the first probe with roughly the same frequency as the last. This keeps edits
        shared by a few near-duplicates from splitting them off into a separate family.
        """
        n_shared = np.count_nonzero(levels)
        n_probes = n_shared - math.ceil(self.threshold * len(shingles)) + 1
        if not n_shared or n_probes <= 0:
            return 0, 0, shingles[:0]
        order = np.argsort(levels, kind="stable")[-n_shared:]
        key_idx = np.searchsorted(
            levels[order], levels[order[n_probes - 1]] - _LEVELS_PER_DOUBLING
        )
        return shingles[order[key_idx]], n_probes, shingles[order]

    def _digest(self, shingles: np.ndarray, shared: np.ndarray) -> bytes:
        """Return a key shared by matching, same-size sets that differ at most in unique shingles."""
        meets_threshold = self._reaches(len(shared), 2 * len(shingles) - len(shared))
        size_bytes = len(shingles).to_bytes(8)
        return blake2b(
            shared if meets_threshold else shingles, digest_size=16, salt=size_bytes
        ).digest()

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _meet(
        self, left: _DocumentGroup, right: _DocumentGroup
    ) -> Iterator[tuple[np.ndarray, ...]]:
        _, left_idx, right_idx = np.intersect1d(
            left.shingles, right.shingles, True, True
        )
        left_matrix = left.held(left_idx)
        max_overlaps = left_matrix.sum(axis=0, dtype=np.int64)
        min_unions = left.sizes + np.maximum(right.sizes.min() - max_overlaps, 0)
        candidates = np.flatnonzero(self._reaches(max_overlaps, min_unions))
        if not len(candidates):
            return
        overlaps = np.zeros((len(candidates), len(right.ids)), np.int64)
        for start in range(0, len(right_idx), _SHINGLES_PER_PRODUCT):
            chunk = slice(start, start + _SHINGLES_PER_PRODUCT)
            right_matrix = right.held(right_idx[chunk]).astype(np.float32)
            overlaps += (
                left_matrix[chunk, candidates].T.astype(np.float32) @ right_matrix
            ).astype(np.int64)

        candidate_ids = left.ids[candidates]
        unions = left.sizes[candidates, None] + right.sizes - overlaps
        adjacency = self._reaches(overlaps, unions) & (
            candidate_ids[:, None] != right.ids
        )
        left_min_ids, right_min_ids = _min_reachable_ids(
            adjacency, candidate_ids, right.ids
        )
        sides = [(candidate_ids, left_min_ids, adjacency @ right.copies)]
        if left.ids[0] != right.ids[0]:
            sides.append(
                (right.ids, right_min_ids, left.copies[candidates] @ adjacency)
            )
        for doc_ids, min_ids, n_links in sides:
            yield doc_ids[n_links > 0], min_ids[n_links > 0], n_links[n_links > 0]


def _compute_frequency_levels(sent: pa.Table) -> pa.Table:
    """Return corpus-wide frequency levels for each shard's shingles, preserving input order."""
    shingles, counts = parcels.unpack_fields(sent, "shingle", "count")
    levels = np.empty(len(shingles), np.int8)
    for order, run_offsets in _iter_sorted_runs(shingles):
        totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
        run_levels = (
            np.ceil(np.log2(totals) * _LEVELS_PER_DOUBLING)
            .clip(max=127)
            .astype(np.int8)
        )
        levels[order] = np.repeat(run_levels, np.diff(run_offsets))
    offsets = sizes_to_offsets(
        sent["count"].combine_chunks().value_lengths().to_numpy()
    )
    levels_by_shard = parcels.to_list_array(levels, offsets)
    return pa.table(
        {"bucket": sent["sender"], "sender": sent["bucket"], "level": levels_by_shard}
    )


def _iter_sorted_runs(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sort indices and the offsets of equal-hash runs for each range, in ascending order.

    This uses a fraction of the memory of a hash table, since most shingles are unique.
    """
    prefixes = np.empty(len(hashes), np.int8)
    np.right_shift(
        hashes, 8 * hashes.itemsize - _RANGE_BITS, out=prefixes, casting="unsafe"
    )
    for prefix in np.unique(prefixes):
        indices = np.flatnonzero(prefixes == prefix)
        order = indices[np.argsort(hashes[indices])]
        yield order, get_run_offsets(mark_run_starts(hashes[order]))


def _merge_group_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def union_shingles(members: pa.StructArray) -> tuple[np.ndarray, bytes, np.ndarray]:
        shared = members.field("shared")
        shingles, inverse = np.unique(shared.flatten().to_numpy(), return_inverse=True)
        sizes = shared.value_lengths().to_numpy()
        membership = np.zeros((len(shingles), len(members)), bool)
        membership[inverse, np.repeat(np.arange(len(members)), sizes)] = True
        probes_end = np.repeat(
            sizes_to_offsets(sizes)[:-1] + members.field("n_probes").to_numpy(), sizes
        )
        probes = shingles[np.unique(inverse[np.arange(len(inverse)) < probes_end])]
        return shingles, np.packbits(membership, axis=1).tobytes(), probes

    for batch in batches:
        members = batch["members"]
        shingles, bitmaps, probes = zip(
            *(union_shingles(group.values) for group in members)
        )
        offsets = sizes_to_offsets(members.value_lengths().to_numpy())
        flat_members = members.flatten()
        yield pa.record_batch(
            {
                "group_id": batch["group_id"],
                "family": batch["family"],
                "circle": batch["circle"],
                "ids": parcels.to_list_array(flat_members.field("doc_id"), offsets),
                "sizes": parcels.to_list_array(
                    flat_members.field("n_shingles"), offsets
                ),
                "copies": parcels.to_list_array(flat_members.field("copies"), offsets),
                "shingles": shingles,
                "holders": bitmaps,
                "probes": probes,
            }
        )


def _min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, sentinel).min(axis=1)
        )
        if np.array_equal(next_row_ids, row_ids):
            return row_ids, column_ids
        row_ids = next_row_ids
