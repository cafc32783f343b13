"""Column functions: parsing raw text and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workforce.functions import hours_hhmm, parse_day, parse_instant, parse_number, percent_text


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "hours, text",
    [(7.999, "07:60"), (0.375, "00:22"), (123.5, "123:30"), (-1.5, "-1:-30"), (17.25, "17:15"), (0.0, "00:00")],
)
def test_hours_hhmm_truncates_hours_and_rounds_minutes_half_even(spark, hours, text):
    assert _one(spark, hours_hhmm, hours, "double") == text


@pytest.mark.parametrize(
    "pct, text",
    [(128.125, "128.12%"), (71.875, "71.88%"), (0.0, "0.00%"), (12345.678, "12345.68%"), (2.675, "2.67%")],
)
def test_percent_text_rounds_the_binary_value_half_even_without_grouping(spark, pct, text):
    assert _one(spark, percent_text, pct, "double") == text


@pytest.mark.parametrize(
    "text, day",
    [
        ("2024-01-10", dt.date(2024, 1, 10)),
        (" 2024-01-10 07:30:00 ", dt.date(2024, 1, 10)),
        ("2023-02-30", None),
        ("10/01/2024", None),
        ("00/00/0000", None),
        ("#VALUE!", None),
        ("", None),
        ("n/a", None),
        ("2024-01-10 25:00:00", None),
        ("2024-01-10 00:00:60", None),
        (None, None),
    ],
)
def test_parse_day_accepts_only_real_iso_days(spark, text, day):
    assert _one(spark, parse_day, text, "string") == day


def test_parse_instant_keeps_time_and_is_zone_free(spark):
    assert _one(spark, parse_instant, "2024-02-01 08:00:00", "string") == dt.datetime(2024, 2, 1, 8, 0)
    assert _one(spark, parse_instant, "2024-02-01", "string") == dt.datetime(2024, 2, 1)
    assert _one(spark, parse_instant, "A DEFINIR", "string") is None


@pytest.mark.parametrize(
    "text, number",
    [
        ("8", 8.0),
        ("0.5 ", 0.5),
        ("-2.25", -2.25),
        ("1,5", None),
        ("08:00", None),
        ("x", None),
        ("NaN", None),
        ("1e1", None),
        ("8h", None),
        ("-", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_number_accepts_plain_decimals_only(spark, text, number):
    assert _one(spark, parse_number, text, "string") == number


def test_month_bounds_and_name(spark):
    from workforce.functions import month_bounds, month_name

    start, nxt = month_bounds(2024, 12)
    row = spark.range(1).select(start.alias("s"), nxt.alias("n"), month_name(F.lit(dt.date(2024, 3, 5))).alias("m")).first()
    assert (row.s, row.n, row.m) == (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1), "March")
