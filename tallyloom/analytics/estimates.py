"""Approximate aggregations using fixed-size sketches, and deterministic sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sha2,
    spark_partition_id,
)

from tallyloom.functions.calendar import month_start
from tallyloom.model import MONEY
from tallyloom.operators.dedup import top_n
from tallyloom.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Amounts below this limit keep cent precision when cast to double.
_DOUBLE_PRECISION_LIMIT = 10**13

# Pre-merge frequent-item sketches into this many groups, so no task merges one per input partition.
_MERGE_GROUPS = 256


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers and devices by month and channel, with an ``ALL`` channel rollup."""
    sketches = transactions.groupBy(month_start(), "channel").agg(
        count("*").alias("rows"),
        hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
        hll_sketch_agg("device_id", _HLL_PRECISION).alias("devices"),
    )
    return (
        sketches.withColumn("channel", expr("explode(array(channel, 'ALL'))"))
        .groupBy("month_start", "channel")
        .agg(
            F.sum("rows").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("active_devices"),
        )
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 amounts by type and category. Each estimate is an observed amount.

    The sketch uses doubles, so the rare amounts that exceed double precision are recovered with a
    join. On a materialized table, file statistics let that second scan skip nearly all the data.
    """
    amounts = transactions.selectExpr(
        "struct(transaction_type, merchant_category) AS kind", "amount"
    )
    estimates = percentile_approx(
        col("amount").cast("double"), list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    group_stats = amounts.groupBy("kind").agg(
        count("*").alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        estimates.alias("estimates"),
    )
    large_amounts = amounts.filter(
        f"amount >= {_DOUBLE_PRECISION_LIMIT} OR amount <= -{_DOUBLE_PRECISION_LIMIT}"
    ).distinct()
    percentile_exprs = (
        expr(f"""coalesce(
                min(IF(double(amount) = estimates[{idx}], amount, NULL)),
                try_cast(estimates[{idx}] AS {MONEY})) AS {name}""")
        for idx, name in enumerate(_PERCENTILES)
    )
    return (
        group_stats.join(large_amounts, "kind", "left")
        .groupBy(*group_stats.columns)
        .agg(*percentile_exprs)
        .select(
            "kind.*", "transaction_count", "min_amount", "max_amount", *_PERCENTILES
        )
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Find all keys with at least ``min_share`` of the non-null-key rows, and none below half that.

    A single scan builds frequent-item sketches, and only those are shuffled. Tracking
    ``12 / min_share`` items keeps the error below ``min_share / 4`` regardless of input order.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        df.filter(isnotnull(key))
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({key}, {max_tracked}) sketch"),
            expr("count(*) n"),
        )
    )
    # Spark cannot combine zero sketches. With a grouping key, empty input yields no rows instead.
    return (
        sketches.groupBy(col("n") > 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) sketch"),
            expr("sum(n) total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .filter(col("count") >= col("total") * min_share * 0.75)
        .toDF(key, "estimated_rows", "total_rows")
    )


def draw_audit_sample(
    transactions: DataFrame, raw_records: DataFrame, per_stratum: int = 25
) -> DataFrame:
    """Sample transactions, stratified by type and quality flag, and join their raw values.

    Ranking by the SHA-256 of the ID makes the sample deterministic. Scans ``transactions`` twice.
    """
    population = transactions.selectExpr(
        "struct(transaction_type, dq_flag) AS stratum",
        "transaction_id",
        "transaction_date",
        "amount",
        "line_no",
    )
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    hash_order = [sha2("transaction_id", 256), "transaction_id"]
    sample = top_n(population, ["stratum"], hash_order, per_stratum, rank="sample_no")
    raw_values = raw_records.selectExpr(
        "line_no",
        "transaction_date AS raw_date",
        "amount AS raw_amount",
        "currency AS raw_currency",
    )
    return (
        materialize(sample.join(stratum_sizes, "stratum"), "sample")
        .join(raw_values, "line_no")
        .select(
            "transaction_id",
            "stratum.*",
            "sample_no",
            "stratum_size",
            "transaction_date",
            "amount",
            *raw_values.columns[1:],
        )
    )
