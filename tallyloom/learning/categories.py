"""Merchant category prediction from a transaction's type, channel, amount and hour."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    floor,
    isnotnull,
    lit,
    log1p,
)

from tallyloom.functions.calendar import utc_hour
from tallyloom.sources.scratch import materialize

# Amount buckets are log-spaced, each about 1.5 times as wide as the previous one.
_BUCKETS_PER_LOG_UNIT = 2.5


def _build_feature_columns() -> dict[str, Column]:
    """Build the model features. Type and channel are combined because they are correlated."""
    return {
        "kind": concat_ws(" ", "transaction_type", "channel"),
        "amount_band": floor(log1p(F.abs("amount")) * _BUCKETS_PER_LOG_UNIT),
        "whole_tens": (col("amount") == F.round("amount", -1)).cast("int"),
        "hour": utc_hour("transaction_timestamp"),
    }


def _build_classifier(feature_cols: list[str]) -> Pipeline:
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in feature_cols] for suffix in ("index", "vector")
    )
    alphabetical = {"stringOrderType": "alphabetAsc"}
    keep_unseen = {"handleInvalid": "keep"}
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", **alphabetical),
            StringIndexer(
                inputCols=feature_cols,
                outputCols=index_cols,
                **alphabetical,
                **keep_unseen,
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
            NaiveBayes(weightCol="count", smoothing=0.3),
        ]
    )


def predict_categories(transactions: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled transactions before ``train_before`` and predict categories for the rest.

    The naive Bayes model is fitted on distinct examples weighted by count, so training takes one
    aggregation over the transactions. Scoring needs no shuffle.
    """
    features = _build_feature_columns()
    features_df = transactions.withColumns(features)
    is_training = isnotnull("merchant_category") & (
        col("transaction_date") < lit(train_before)
    )
    examples = features_df.filter(is_training).groupBy(
        col("merchant_category").alias("category"), *features
    )
    examples = materialize(examples.count(), "examples")

    scored_df = features_df.filter(~is_training.eqNullSafe(True))
    category = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if not examples.isEmpty():
        label_indexer, *stages = _build_classifier(list(features)).fit(examples).stages
        for stage in stages:
            scored_df = stage.transform(scored_df)
        category = lit(list(label_indexer.labels))[col("prediction").cast("int")]
        confidence = array_max(vector_to_array(col("probability")))
    return scored_df.select(
        "transaction_id",
        col("merchant_category").alias("known_category"),
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )
