"""Tests for parsing raw source text. The edge-case values are synthetic and deliberately malformed."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, struct

from tallyloom.functions import calendar, dates, geo, measures, numbers, text
from tallyloom.operators.relational import create_literal_df
from tallyloom.plans.gold import AGE_BANDS
from tests.support import collect_by_key, session_conf

PARSER_CASES = {
    "money": (
        numbers.parse_money,
        {
            "12.5": Decimal("12.50"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "+.5": Decimal("0.50"),
            "1.5E2": Decimal("150.00"),
            "1234567890123456.78": Decimal("1234567890123456.78"),
            "1e-999999999": Decimal("0.00"),
            "0e99": Decimal("0.00"),
            **dict.fromkeys(
                ["9999999999999999.995", "1e999999999", "1,000.5", "NaN", "1d", "٣"]
            ),
            **dict.fromkeys(["1\n", "\t1", "", "-", "."]),
        },
    ),
    "integer": (
        numbers.parse_integer,
        {
            "007": 7,
            "-2147483648": -(2**31),
            **dict.fromkeys(["2147483648", "2.0", "1e1", "high"]),
        },
    ),
    "mixed date": (
        dates.parse_mixed_date,
        {
            "2021-02-09": date(2021, 2, 9),
            "09/02/2021": date(2021, 2, 9),
            "1612828800": date(2021, 2, 9),
            "1612828799": date(2021, 2, 8),
            "-1": date(1969, 12, 31),
            "86400": date(1970, 1, 2),
            "1582-10-10": date(1582, 10, 10),
            **dict.fromkeys(
                ["31/02/2021", "9/2/2021", "2021-2-9", "0000-01-01", "1612828800000"]
            ),
        },
    ),
    "iso date": (
        dates.parse_iso_date,
        {
            "2024-02-29": date(2024, 2, 29),
            **dict.fromkeys(["2025-02-29", "29/02/2024", "2024"]),
        },
    ),
    "time": (
        dates.parse_time,
        {
            "00:00:00": 0,
            "23:59:59": 86399,
            **dict.fromkeys(["24:00:00", "9:00:00", "10:00", "ab"]),
        },
    ),
    "text": (
        text.normalize_text,
        {"  a b ": "a b", "\ta\xa0": "\ta\xa0", "   ": None, "": None},
    ),
    "white space": (
        text.strip_whitespace,
        {" +27\t00 1\n": "+27001", "\t": None, "\xa0": "\xa0"},
    ),
    "token": (
        text.unquote,
        {' "1" ': "1", '""': "", '"': '"', '""1""': '"1"', '"1': '"1'},
    ),
    "currency": (
        lambda value: text.normalize_currency(value, "ZAR", ["R", "rands", "710"]),
        {"zar": "ZAR", "Rands": "ZAR", "710": "ZAR", "USD": None},
    ),
    "codes": (
        lambda value: text.split_codes(value, "|"),
        {" sa|CA||SA ": ["CA", "SA"], "|": []},
    ),
    "coordinates": (
        lambda value: f"array({', '.join(numbers.split_coordinates(value))})",
        {
            "-26.5, 28,9": [-26.5, 28.0],
            "-26.5": [-26.5, None],
            "NaN,1e999": [None, None],
        },
    ),
}


def evaluate(spark, expression, values, data_type="string") -> dict:
    df = create_literal_df(spark, zip(set(values)), {"value": data_type})
    column = expr(expression) if isinstance(expression, str) else expression
    return collect_by_key(df.withColumn("result", column), "value", "result")


@pytest.mark.parametrize("name", PARSER_CASES)
@pytest.mark.parametrize("ansi, zone", [("true", "UTC"), ("false", "Pacific/Apia")])
def test_parsers_return_value_or_null_regardless_of_session_conf(
    spark, name, ansi, zone
):
    parser, expected = PARSER_CASES[name]
    with session_conf(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    ):
        assert evaluate(spark, parser("value"), expected) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=4), min_size=20, max_size=40))
def test_money_rounds_half_away_from_zero(spark, amounts):
    expected = {str(a): a.quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts}
    assert evaluate(spark, numbers.parse_money("value"), expected) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.integers(-(10**10) + 1, 10**10 - 1), min_size=10, max_size=20))
def test_epoch_iso_and_day_first_formats_parse_to_same_date(spark, timestamps):
    expected = {}
    for epoch_seconds in timestamps:
        day = (datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)).date()
        expected |= dict.fromkeys(
            [str(epoch_seconds), day.isoformat(), f"{day:%d/%m/%Y}"], day
        )
    assert evaluate(spark, dates.parse_mixed_date("value"), expected) == expected


def test_sql_literals_round_trip_special_characters(spark):
    values = [
        "it's",
        "a\\",
        "\\'",
        "\\n\\u0041\\%",
        "${spark.app.name}",
        '"',
        "é😀\n",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(text.literal, values)).first()) == values


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        combined_ts = expr(dates.combine_timestamp("DATE '2025-03-09'", "9000"))
        arrival_ts = calendar.from_utc_ntz(expr("TIMESTAMP_NTZ '2025-03-09 02:30:00'"))
        row = (
            spark.range(1)
            .select(combined_ts, arrival_ts, calendar.utc_hour(combined_ts))
            .first()
        )
    assert tuple(row) == (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30), 2)


def test_age_and_age_band_boundaries(spark):
    as_of = date(2026, 1, 1)
    age = calendar.age_in_mean_years("value", as_of)
    age_struct = struct(
        age, calendar.calendar_age("value", as_of), calendar.age_band(age, AGE_BANDS)
    )
    expected = {
        date(2026, 1, 2): (-1, -1, None),
        date(2008, 1, 2): (17, 17, None),
        date(2008, 1, 1): (18, 18, "18-25"),
        date(2000, 1, 2): (25, 25, "18-25"),
        date(2000, 1, 1): (26, 26, "26-35"),
        date(1961, 1, 1): (64, 65, "56-65"),
        date(1960, 12, 31): (65, 65, "65+"),
        None: (None, None, None),
    }
    assert evaluate(spark, age_struct, expected, "date") == expected


def test_percentages_round_half_up(spark):
    reciprocal_pct = measures.percentage(lit(1), col("value"))
    percentages = evaluate(spark, reciprocal_pct, [0, 1, 3, 800], "bigint")
    assert percentages == {
        0: None,
        1: Decimal("100.00"),
        3: Decimal("33.33"),
        800: Decimal("0.13"),
    }


def test_antipodal_distance_is_half_earth_circumference(spark):
    distance = geo.great_circle_km(*map(lit, (-26.5, 28.25, 26.5, -151.75)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        20015.087, abs=0.01
    )
