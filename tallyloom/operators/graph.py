"""Connected components and shortest paths, using joins and min aggregations.

No iteration collects a node's neighbours in one place, so hubs with millions of them are safe.
Every iteration is checkpointed to the shared scratch directory, which keeps query plans short and
survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from tallyloom.operators.relational import lookup, union_all
from tallyloom.sources.scratch import WorkingTable, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has two columns. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the number of iterations is logarithmic in chain
    length, and the number of edges never grows.
    """
    endpoints = [
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
    ]
    oriented_edges = edges.select(*endpoints).filter("high != low")
    checkpoint = WorkingTable("components")
    while True:
        oriented_edges = checkpoint.replace(_small_star(_large_star(oriented_edges)))
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "root")


def _add_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the smallest lower neighbour of each edge's ``endpoint``, or null if none."""
    return lookup(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest"),
        endpoint,
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined_df = _add_min_neighbour(edges, "low")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined_df = _add_min_neighbour(edges, "high")
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS crowded")
    )
    return node_flags.filter("crowded").isEmpty()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``memberships`` has a ``node`` and a ``hub``, and nodes that share a hub are one hop apart.
    Ties go to the smallest source. Hubs are modelled as vertices half a hop from each member, which
    avoids generating all pairs of members.

    Chains are contracted first, in a number of iterations logarithmic in their length. The search
    then runs over the junctions, and a junction propagates its distance only when it has improved.
    Distances for the vertices inside chains are filled in at the end.
    """
    null_node, null_hub = (
        lit(None).cast(memberships.schema[c].dataType) for c in ("node", "hub")
    )
    member = struct("node", null_hub.alias("hub"))
    hub = struct(null_node.alias("node"), "hub")
    edges = memberships.distinct().select(member.alias("tail"), hub.alias("head"))
    seeds = sources.select(
        member.alias("vertex"), expr("0L AS steps"), expr("node AS source")
    )
    paths = _contract_chains(
        materialize(edges.union(edges.select("head", "tail")), "arcs"), seeds
    )

    def propagate(
        frontier: DataFrame, paths_df: DataFrame, from_col: str, to_col: str
    ) -> DataFrame:
        joined_df = paths_df.join(
            frontier.withColumnRenamed("vertex", from_col), from_col
        )
        return joined_df.selectExpr(
            f"{to_col} AS vertex", "steps + length AS steps", "source", "improved"
        )

    def select_shortest(*candidates: DataFrame) -> DataFrame:
        shortest = F.min(struct("steps", "source", "improved")).alias("best")
        return (
            union_all(candidates)
            .groupBy("vertex")
            .agg(shortest)
            .select("vertex", "best.*")
        )

    checkpoint = WorkingTable("distances")
    distances = checkpoint.replace(seeds.withColumn("improved", lit(True)))
    while not distances.filter("improved").isEmpty():
        updates = propagate(
            distances.filter("improved"), paths.filter("from_junction"), "tail", "far"
        )
        distances = checkpoint.replace(
            select_shortest(distances.withColumn("improved", lit(False)), updates)
        )
    all_distances = select_shortest(
        distances,
        propagate(distances, paths.filter("NOT from_junction"), "far", "tail"),
    )
    nodes = all_distances.filter("vertex.node IS NOT NULL")
    return nodes.selectExpr("vertex.node", "int(steps DIV 2) AS hops", "source")


def _contract_chains(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Follow each arc from its ``tail`` to the first junction, ``far``, ``length`` steps away.

    A junction is a seed, or a vertex whose degree is not two. Each iteration extends a path with
    the path of its last arc (pointer jumping). Paths on a cycle without a junction never terminate,
    and are dropped.
    """
    chain_vertices = (
        arcs.groupBy(col("tail").alias("vertex"))
        .agg(
            count("*").alias("degree"),
            F.min("head").alias("one"),
            F.max("head").alias("other"),
        )
        .filter("degree = 2")
        .join(seeds, "vertex", "left_anti")
    )
    chain_vertices = materialize(chain_vertices, "passages")
    chain_tails = chain_vertices.selectExpr("vertex AS tail", "false AS from_junction")
    paths = (
        arcs.join(chain_vertices.withColumnRenamed("vertex", "head"), "head", "left")
        .join(chain_tails, "tail", "left")
        .selectExpr(
            "tail",
            "head",
            "from_junction IS NULL AS from_junction",
            "IF(one IS NULL, tail, head) AS near",
            "CASE WHEN one IS NULL THEN head WHEN one = tail THEN other ELSE one END AS far",
            "IF(one IS NULL, 1L, 2L) AS length",
            "one IS NULL AS ended",
        )
    )
    n_ended, checkpoint = -1, WorkingTable("chains")
    while True:
        paths = checkpoint.replace(paths)
        prev_n_ended, (n_ended, n_paths) = (
            n_ended,
            paths.agg(count_if("ended"), count("*")).first(),
        )
        if n_ended in (prev_n_ended, n_paths):
            return paths.filter("ended")
        next_paths = paths.selectExpr(
            "tail AS near", "head AS far", "struct(near, far, length, ended) AS next"
        )
        extended_paths = paths.filter("NOT ended").join(next_paths, ["near", "far"])
        extended_paths = extended_paths.selectExpr(
            *paths.columns[:3],
            "next.near",
            "next.far",
            "length + next.length - 1",
            "next.ended",
        )
        paths = paths.filter("ended").union(extended_paths)
