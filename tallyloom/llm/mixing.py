"""Mix sources to target weights using capped water-filling and seeded sampling.

Sizes are word counts. The module uses only DataFrame operations.

Edge cases: null text has size 0, and a null source is treated as a separate source that sorts last.
All rows are counted, including duplicates and rows without an id. A source with no words or zero
weight is not sampled. Empty input produces an empty mix. Other columns are passed through
regardless of their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.llm.expressions import index_range, words
from tallyloom.llm.tables import broadcast_if_small, store
from tallyloom.operators.keys import add_sequence_key
from tallyloom.operators.relational import create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate documents per sampling bucket. Bucketing spreads a large source across many tasks.
_BUCKET_SIZE = 256
_FILLING_PASSES = 3


def mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled document copy and a zero-based ``epoch``.

    An existing ``epoch`` column is overwritten. See :func:`compute_repeat_counts` for arguments.
    """
    repeat_counts = compute_repeat_counts(documents, weights, volume, max_epochs, seed)
    copies = repeat_counts.select(
        "document", explode(index_range(col("copies"))).alias("epoch")
    )
    document_with_epoch = col("document").withField("epoch", col("epoch"))
    return copies.select(document_with_epoch.alias("document")).select("document.*")


def compute_repeat_counts(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each ``document`` struct with ``size``, ``source_size``, ``target`` and ``copies``.

    The sources share a budget of ``volume`` times the corpus size, each capped at ``max_epochs``
    epochs. ``weights`` is either a mapping from source to weight, or a sequence assigned
    round-robin to the sources in code point order. Each document gets one copy per full epoch of
    its source. The final partial epoch is sampled deterministically from ``seed`` and the data.
    Only the ``carried`` columns are included in the struct, and thus in the single document shuffle.
    """
    sized_df = documents.select(
        struct(*carried).alias("document"),
        "source",
        F.size(words("text")).cast("bigint").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    sources = sized_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / _BUCKET_SIZE).alias("lots"),
    )
    targets = water_fill(
        _add_source_weights(store(sources, "sources"), weights), volume, max_epochs
    )
    targets = broadcast_if_small(targets, "96 + nvl(octet_length(source), 0)")
    bucketed_df = sized_df.join(
        targets, sized_df["source"].eqNullSafe(targets["source"])
    ).select(
        "document",
        "size",
        "source_size",
        "target",
        "draw",
        struct(sized_df["source"], pmod("draw", "lots")).alias("lot"),
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("epochs"),
    )
    copies = floor("epochs").cast("int") + col("chosen").cast("int")
    return _sample_partial_epoch(bucketed_df).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to the materialised ``sources``, based on ``source_size`` and ``weight``.

    All sources share one water level, in words per unit of weight. Sources that reach
    ``max_epochs`` are capped and their excess is redistributed, until no other source exceeds its
    cap. If every source is capped, the targets sum to less than the requested volume.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (volume * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and must not be negative")
    if isinstance(weights, Mapping):
        schema = {"name": "string", "weight": "double"}
        weights_df = create_literal_df(sources.sparkSession, weights.items(), schema)
        joined_df = sources.join(broadcast(weights_df), expr("source <=> name"), "left")
        return joined_df.drop("name").fillna({"weight": 0.0})
    flagged_df = sources.withColumn("unnamed", isnull("source"))
    ranked_df = add_sequence_key(flagged_df, "rank", ["unnamed", "source"], after=-1)
    weight = lit([float(value) for value in values])[col("rank") % len(values)]
    return ranked_df.withColumn("weight", weight).drop("unnamed", "rank")


def _sample_partial_epoch(df: DataFrame) -> DataFrame:
    """Flag documents as ``chosen`` to fill each bucket's word budget for the partial epoch.

    Document sizes are long-tailed, so Bernoulli sampling would miss a small source's target by a
    wide margin. Instead, documents are selected greedily in hash order while they fit, and later
    passes fill the remainder with smaller ones. One more is added if that reduces the error.
    """
    bucket_window = Window.partitionBy("lot").orderBy("draw")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("size")
    gap = col("gap")
    is_chosen = col("chosen")

    budget = (col("epochs") % 1) * F.sum(size).over(full_window)
    df = df.withColumns(
        {"gap": budget, "chosen": lit(False), "place": row_number().over(bucket_window)}
    )
    for _ in range(_FILLING_PASSES):
        is_candidate = ~is_chosen & size.between(1, gap)
        fits_budget = is_candidate & (
            F.sum(when(is_candidate, size)).over(running_window) <= gap
        )
        added_size = F.sum(when(col("fits"), size).otherwise(0)).over(full_window)
        df = df.withColumn("fits", fits_budget).withColumns(
            {"chosen": is_chosen | col("fits"), "gap": gap - added_size}
        )
    error = when(
        ~is_chosen & (F.abs(size - gap) < gap), struct(F.abs(size - gap), "place")
    )
    best_fit = min_by("place", error).over(full_window)
    return df.withColumn("chosen", is_chosen | col("place").eqNullSafe(best_fit))
