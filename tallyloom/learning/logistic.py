"""Logistic regression on a few numeric columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

# Partial sums are merged in nondeterministic order, which changes the last digits of the fitted
# weights. Rounding them makes scores reproducible across runs.
_WEIGHT_DECIMALS = 6


def fit_probability_column(
    train_df: DataFrame, feature_cols: Collection[str], label_col: str
) -> Column:
    """Return a column of fitted probabilities, or the smoothed base rate for a constant label."""
    total, positives = train_df.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df.withColumn("label", col(label_col).cast("double")))
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(examples)
    log_odds = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for name, weight in zip(
        feature_cols, model.coefficients.toArray().tolist(), strict=True
    ):
        log_odds += col(name) * round(weight, _WEIGHT_DECIMALS)
    return 1 / (1 + exp(-log_odds))
