"""Minimum covariance determinant estimates for any number of strata, as DataFrame operations.

This follows Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator" (1999), with a single deterministic initialization. A concentration step needs the points
nearest to the current estimate. Instead of sorting a stratum, it aggregates moments into narrow
distance bins before the shuffle, then selects bins in order of increasing distance. A stratum of
any size therefore reduces to a few hundred rows, and all strata are updated in the same pass.

A points table has a ``stratum`` and the coordinates ``x0``, ``x1``, ... An estimates table has
the ``stratum``, its point count ``support``, the centre ``m0``, ``m1``, ..., the upper
triangle ``p0_0``, ``p0_1``, ... of the inverse covariance, and the covariance's ``log_det``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    percentile,
    rint,
)

from tallyloom.llm.tables import is_broadcastable, store

_DISTANCE_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_COVERAGE = 0.975
_LOG_DET_TOLERANCE = 2e-3
_IQR_PER_STDDEV = 1.349


def fit_robust_covariance(
    points: DataFrame,
    noise: Sequence[float],
    coverage: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """Fit each stratum of materialized ``points`` on its most concentrated ``coverage`` fraction.

    ``noise`` gives a standard deviation per coordinate, whose square is added to the diagonal. This
    keeps the covariance invertible when a coordinate is nearly constant. A final reweighting step
    refits on all points that the raw estimate classifies as inliers.
    """
    if not 0.5 <= coverage < 1 or min(noise) <= 0:
        raise ValueError("coverage must lie in [0.5, 1), and noise must be positive")
    estimates = store(
        _invert_covariances(_init_from_quartiles(points, noise), len(noise)),
        "estimates",
    )
    can_broadcast = is_broadcastable(estimates, get_estimate_row_bytes(len(noise)))

    def update_estimates(
        current: DataFrame, weight_sql: str, step_coverage: float
    ) -> DataFrame:
        joined_df = points.join(
            broadcast(current) if can_broadcast else current, "stratum"
        )
        moments = _compute_weighted_moments(joined_df, weight_sql, noise, step_coverage)
        return store(_invert_covariances(moments, len(noise)), "estimates")

    preceding_count = "sum(n) OVER (PARTITION BY stratum ORDER BY shell) - n"
    concentration_weight = (
        f"greatest(0, least(1, (ceil({coverage} * support) - ({preceding_count})) / n))"
    )
    mean_log_det = math.inf
    for _ in range(max_steps):
        estimates = update_estimates(estimates, concentration_weight, coverage)
        prev_log_det = mean_log_det
        mean_log_det = estimates.agg(avg("log_det")).first()[0]
        if mean_log_det is None or prev_log_det - mean_log_det < _LOG_DET_TOLERANCE:
            break
    inlier_threshold = chi_square_quantile(_REWEIGHTING_COVERAGE, len(noise))
    max_inlier_bin = _DISTANCE_BINS_PER_LOG_UNIT * math.log1p(inlier_threshold)
    return update_estimates(
        estimates, f"IF(shell <= {max_inlier_bin}, 1, 0)", _REWEIGHTING_COVERAGE
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance of a point from the estimate in the same row."""
    terms = (
        f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return expr(f"abs({' + '.join(terms)})")


def get_estimate_row_bytes(dimensions: int) -> int:
    """Return the size in bytes of one estimate row in a broadcast table."""
    return 64 + 8 * (dimensions + len(_upper_triangle_indices(dimensions)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        is_low = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_low else (low, middle)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    shapes = (dof / 2 + k for k in range(100 + int(value)))
    return sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _init_from_quartiles(points: DataFrame, noise: Sequence[float]) -> DataFrame:
    """Compute medians and IQR-based variances. Rounding limits the percentile input cardinality."""
    rounded = [
        rint(col(f"x{i}") * 10 / scale) * scale / 10 for i, scale in enumerate(noise)
    ]
    quartiles = (
        percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, x in enumerate(rounded)
    )
    stddevs = [f"(q{i}[2] - q{i}[0]) / {_IQR_PER_STDDEV}" for i in range(len(noise))]
    covariance_exprs = (
        (
            f"pow({stddevs[i]}, 2) + {noise[i] ** 2}D AS p{i}_{j}"
            if i == j
            else f"0D AS p{i}_{j}"
        )
        for i, j in _upper_triangle_indices(len(noise))
    )
    summary = points.groupBy("stratum").agg(count("*").alias("support"), *quartiles)
    median_exprs = (f"q{i}[1] AS m{i}" for i in range(len(noise)))
    return summary.selectExpr("stratum", "support", *median_exprs, *covariance_exprs)


def _compute_weighted_moments(
    points: DataFrame, weight_sql: str, noise: Sequence[float], coverage: float
) -> DataFrame:
    """Compute the mean and covariance, weighting each distance bin by ``weight_sql``.

    The expression can reference the bin index ``shell`` and its point count ``n``. A consistency
    factor corrects the covariance for truncating a normal distribution to ``coverage``.
    """
    dimensions = len(noise)
    pairs = _upper_triangle_indices(len(noise))
    distance_bin = floor(
        log1p(squared_mahalanobis(dimensions)) * _DISTANCE_BINS_PER_LOG_UNIT
    ).alias("shell")
    binned_df = points.groupBy("stratum", distance_bin).agg(
        count("*").alias("n"),
        *(expr(f"sum(x{i}) AS s{i}") for i in range(dimensions)),
        *(expr(f"sum(x{i} * x{j}) AS s{i}_{j}") for i, j in pairs),
    )
    sum_cols = binned_df.columns[3:]
    means = (
        binned_df.selectExpr("*", "sum(n) OVER (PARTITION BY stratum) AS support")
        .selectExpr("*", f"{weight_sql} AS weight")
        .groupBy("stratum", "support")
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in sum_cols
            )
        )
    )
    consistency_factor = coverage / _chi_square_cdf(
        chi_square_quantile(coverage, dimensions), dimensions + 2
    )
    covariance_exprs = (
        f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j}) + {noise[i] ** 2 * (i == j)}D AS p{i}_{j}"
        for i, j in pairs
    )
    return means.selectExpr(
        "stratum",
        "support",
        *(f"s{i} AS m{i}" for i in range(dimensions)),
        *covariance_exprs,
    )


def _invert_covariances(covariances: DataFrame, dimensions: int) -> DataFrame:
    """Invert each row's matrix with the sweep operator, which also yields its log determinant."""

    def entry_name(i: int, j: int) -> str:
        return f"p{min(i, j)}_{max(i, j)}"

    def sweep_entry(i: int, j: int, k: int) -> str:
        if i == j == k:
            return f"-1 / {entry_name(k, k)}"
        if k in (i, j):
            return f"{entry_name(i, j)} / {entry_name(k, k)}"
        return f"{entry_name(i, j)} - {entry_name(i, k)} * {entry_name(k, j)} / {entry_name(k, k)}"

    passthrough_cols = ["stratum", "support", *(f"m{i}" for i in range(dimensions))]
    df = covariances.withColumn("log_det", lit(0.0))
    for k in range(dimensions):
        sweep_exprs = (
            f"{sweep_entry(i, j, k)} AS {entry_name(i, j)}"
            for i, j in _upper_triangle_indices(dimensions)
        )
        df = df.selectExpr(
            *passthrough_cols,
            f"log_det + ln({entry_name(k, k)}) AS log_det",
            *sweep_exprs,
        )
    negated_exprs = (
        f"-{entry_name(i, j)} AS {entry_name(i, j)}"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return df.selectExpr(*passthrough_cols, "log_det", *negated_exprs)
