"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tallyloom.analytics import estimates
from tallyloom.queries import reports
from tests.support import collect_by_key, get_reference_records


@pytest.fixture(params=["supplied", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_stay_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "DATE '2025-01-01' AS transaction_date",
        "IF(id < 250000, 'POS', 'APP') AS channel",
        "string(id % 300000) AS customer_id",
        "string(NULL) AS device_id",
    )
    actual = collect_by_key(
        estimates.active_customers(df), "channel", "active_customers"
    )
    assert actual == pytest.approx(
        {"POS": 250_000, "APP": 150_000, "ALL": 300_000}, rel=0.025
    )


def test_percentiles_preserve_decimal_precision(spark):
    df = spark.sql(
        """SELECT 'FEE' AS transaction_type, string(NULL) AS merchant_category,
            explode(array(1.00, 1234567890123456.78, 9999999999999999.99)) AS amount"""
    )
    percentiles = estimates.estimate_amount_percentiles(df).first()
    assert percentiles.p50 == Decimal("1234567890123456.78")
    assert percentiles.p99 == Decimal("9999999999999999.99")


def assert_heavy_hitters(actual: dict, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key in exact_counts if exact_counts[key] * 1000 >= total} <= set(
        actual
    )
    for key, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert exact_counts[key] * 2000 >= total
        assert abs(estimate - exact_counts[key]) * 2000 <= total


def test_heavy_hitter_accounts_are_within_error_bounds(spark, folder):
    account_ids = (
        row["account_id"] for row in get_reference_records(folder, "resolve_keys")
    )
    result_df = reports.approx_heavy_accounts(spark, folder)
    exact_counts = Counter(filter(None, account_ids))
    assert_heavy_hitters(
        collect_by_key(result_df, "account_id", "estimated_rows", "total_rows"),
        exact_counts,
    )


def test_heavy_hitters_stay_accurate_when_rare_keys_overflow_sketch(spark):
    key_expr = "CASE WHEN id < 40000 THEN id % 100 WHEN id < 59900 THEN 100 + id % 100 ELSE id END"
    df = spark.range(400_000, numPartitions=5).selectExpr(f"string({key_expr}) AS key")
    actual = collect_by_key(
        estimates.find_heavy_hitters(df, "key"), "key", "estimated_rows", "total_rows"
    )
    exact_counts = Counter({str(n): 400 if n < 100 else 199 for n in range(200)})
    assert_heavy_hitters(
        actual, exact_counts + Counter(map(str, range(59_900, 400_000)))
    )
