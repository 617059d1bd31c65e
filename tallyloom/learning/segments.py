"""Customer segmentation by share of transactions per channel."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyloom.model import CHANNELS
from tallyloom.operators.keys import add_sequence_key
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize

CHANNEL_SHARE_COLUMNS = {f"{channel.lower()}_share": channel for channel in CHANNELS}


def compute_channel_shares(transactions: DataFrame) -> DataFrame:
    """Compute the fraction of each customer's transactions on each channel."""
    share_exprs = (
        expr(f"count_if(channel = '{channel}') / count(*) AS {name}")
        for name, channel in CHANNEL_SHARE_COLUMNS.items()
    )
    return transactions.groupBy("customer_id").agg(*share_exprs)


def cluster_by_channel(
    transactions: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each customer's shares and ``cluster_no`` from the best of ``n_init`` k-means runs.

    Many customers have identical shares, so k-means runs on distinct vectors weighted by count.
    """
    shares = materialize(compute_channel_shares(transactions), "shares")
    points = materialize(shares.groupBy(*CHANNEL_SHARE_COLUMNS).count(), "points")
    if points.count() <= n_clusters:
        singleton_clusters = add_sequence_key(
            points, "prediction", list(CHANNEL_SHARE_COLUMNS), after=-1
        )
        assignments = shares.join(singleton_clusters, list(CHANNEL_SHARE_COLUMNS))
    else:
        vectorize = VectorAssembler(
            inputCols=list(CHANNEL_SHARE_COLUMNS), outputCol="features"
        ).transform
        assignments = _fit_best_kmeans(vectorize(points), n_clusters, n_init).transform(
            vectorize(shares)
        )
    return assignments.select(
        *shares.columns, col("prediction").cast("int").alias("cluster_no")
    )


def _fit_best_kmeans(points: DataFrame, n_clusters: int, n_init: int) -> KMeansModel:
    # Fitting fails if initialization finds too few centroids, so allow one step per added centroid.
    estimators = (
        KMeans(
            k=n_clusters,
            initSteps=n_clusters - 1,
            weightCol="count",
            tol=1e-3,
            seed=seed,
        )
        for seed in range(n_init)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
