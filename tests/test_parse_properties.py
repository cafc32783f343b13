"""The column parsers against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workforce.functions import parse_instant, parse_number

INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def expected_instant(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INSTANT.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S" if len(t) == 19 else "%Y-%m-%d")
    except ValueError:
        return None


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
near_dates = st.builds(
    lambda y, m, d, time, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{time}{pad}",
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.one_of(st.just(""), st.builds(lambda h, mi, s: f" {h:02d}:{mi:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))),
    st.sampled_from(["", " ", "  "]),
)
near_numbers = st.builds(
    lambda sign, a, b, pad: f"{pad}{sign}{a}{b}{pad}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.one_of(st.just(""), digits.map(lambda d: "." + d), st.just("."), st.just(",5"), st.just("e1")),
    st.sampled_from(["", " ", "\t"]),
)
junk = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["n/a", "", "#VALUE!", "00/00/0000", "NaN", "8h", "08:00"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.one_of(near_dates, near_numbers, junk), min_size=150, max_size=250))
def test_parsers_follow_their_rules(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", parse_instant(F.col("t")).alias("instant"), parse_number(F.col("t")).alias("number")
    )
    got = {r.i: (r.instant, r.number) for r in rows.collect()}
    for i, t in enumerate(texts):
        assert got[i] == (expected_instant(t), expected_number(t)), repr(t)
