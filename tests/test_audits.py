"""Tests that audits detect invalid data. The query tests check that they pass on valid tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyloom.model import MONEY, Table
from tallyloom.operators.relational import create_literal_df
from tallyloom.quality import audits
from tests.support import to_multiset, collect_by_key

CODES_TABLE = Table("codes", {"key": "bigint", "code": "string"})
PUBLISHED_SCHEMA = audits.SchemaContract(
    CODES_TABLE, nullable=["code"], domains={"code": ["A"]}
)


@pytest.fixture
def damaged(spark):
    return create_literal_df(
        spark, [(1, "A"), (2, "a"), (2, None), (None, "A")], CODES_TABLE.columns
    )


def test_detects_null_and_duplicate_keys(damaged):
    assert audits.audit_key(damaged, "codes", "key").first() == (
        "codes",
        "key",
        4,
        1,
        2,
        1,
        False,
    )


def test_foreign_key_audit_does_not_fan_out_on_duplicate_parent_keys(spark, damaged):
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], {"id": "bigint"})
    finding = audits.audit_foreign_key(damaged, "codes", "key", parent_df, "id").first()
    assert finding == ("codes", "key", 4, 1, 2, 1, False)


def test_detects_schema_contract_violations(damaged):
    findings = collect_by_key(
        audits.audit_schema(damaged, PUBLISHED_SCHEMA),
        "check_name",
        "violations",
        "passed",
    )
    assert findings == {
        "non_empty": (0, True),
        "not_null": (1, False),
        "domain": (1, False),
    }


@pytest.mark.parametrize(
    "columns", [["code", "key"], ["key"], ["int(key) AS key", "code"]]
)
def test_raises_on_column_name_order_or_type_mismatch(damaged, columns):
    with pytest.raises(audits.SchemaMismatch):
        audits.audit_schema(damaged.selectExpr(*columns), PUBLISHED_SCHEMA)


@pytest.mark.parametrize(
    "loaded, balanced",
    [(["1.00", "0.00"], True), (["1.00"], False), (["1.01", "0.00"], False)],
)
def test_reconciliation_detects_row_count_or_amount_mismatch(spark, loaded, balanced):
    def create_amounts_df(amounts):
        return create_literal_df(spark, zip(amounts), {"money": MONEY})

    removed_df = create_amounts_df(["2.00"]).withColumn("is_duplicate", lit(True))
    result_df = audits.audit_row_reconciliation(
        "s",
        create_amounts_df(["1.00", None, "2.00"]),
        create_amounts_df(loaded),
        removed_df,
    )
    assert result_df.first().balanced is balanced


def test_tolerance_is_inclusive_and_fails_missing_or_unexpected_groups(spark):
    counts_df = create_literal_df(
        spark, [("a", 51), ("b", 48), (None, 1)], {"g": "string", "n": "bigint"}
    )
    expectation = audits.Expectation({"a": 50, "b": 49.5, "c": 0.5}, tolerance_pct=2)
    assert to_multiset(
        audits.audit_tolerance(counts_df, "shares", expectation).drop("check_name")
    ) == to_multiset(
        [
            ("a", 51, Decimal("50.00"), True),
            ("b", 48, Decimal("49.50"), False),
            ("c", 0, Decimal("0.50"), False),
            (None, 1, Decimal("0.00"), False),
        ]
    )
