"""Turnover measures on hand-made spells covering every boundary rule.

The spells are invented for the tests (see ``tests.fixtures``).
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import spell_tables
from workforce.operators import turnover as ops
from workforce.plans import turnover as plans

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def spells_dir(spark, scratch):
    folder = tempfile.mkdtemp(prefix="spells-", dir=scratch)
    for name, (rows, schema) in spell_tables().items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _months(spark, first, last):
    return ops.month_range(spark, first, last)


def test_monthly_measures(spark, spells_dir):
    typed = ops.typed_spells(spark.read.parquet(f"{spells_dir}/employment_spells.parquet"))
    out = ops.turnover_measures(ops.counted_spells(typed), _months(spark, "2024-01", "2024-04"))
    got = sorted((r.year_month, r.hires, r.exits, r.active, round(r.turnover_pct, 6)) for r in out.collect())
    assert got == [
        ("2024-01", 1, 2, 3, 50.0),
        ("2024-02", 2, 1, 3, 50.0),
        ("2024-03", 1, 1, 3, 33.333333),
        ("2024-04", 0, 0, 3, 0.0),
    ]


def test_one_section_alone(spark, spells_dir):
    typed = ops.typed_spells(spark.read.parquet(f"{spells_dir}/employment_spells.parquet"))
    adm = ops.counted_spells(typed).where(F.col("section") == "Adm")
    out = ops.turnover_measures(adm, _months(spark, "2024-01", "2024-01")).first()
    assert (out.hires, out.exits, out.active, out.turnover_pct) == (0, 1, 0, 0.0)


def test_years_come_from_unfiltered_rows(spark, spells_dir):
    years = sorted(r.year for r in plans.turnover_years(spark, spells_dir).collect())
    assert years == [2021, 2023, 2024]
    assert plans.turnover_latest_year(spark, spells_dir).first().year == 2024


def test_reporting_months_stop_at_the_as_of_month(spark, spells_dir):
    got = {(r.year, r.month) for r in plans.reporting_months(spark, spells_dir, AS_OF).collect()}
    assert (2023, 12) in got and (2024, 6) in got and (2024, 7) not in got
    assert len(got) == 12 + 12 + 6


def test_sections_include_null(spark, spells_dir):
    got = {r.section for r in plans.turnover_sections(spark, spells_dir).collect()}
    assert got == {"Prod", "Log", "Adm", None}


def test_by_section_matches_each_section_alone(spark, spells_dir):
    by = plans.turnover_monthly_by_section(spark, spells_dir).where("year_month = '2024-01'")
    got = {r.section: (r.hires, r.exits, r.active) for r in by.collect()}
    assert got["Adm"] == (0, 1, 0)
    assert got[None] == (0, 0, 0)
    assert sum(v[0] for v in got.values()) == 1 and sum(v[2] for v in got.values()) == 3


def test_events_match_the_literal_month_predicates(spark, spells_dir):
    """The one-pass event method against a brute-force check of every spell in every month."""
    typed = ops.typed_spells(spark.read.parquet(f"{spells_dir}/employment_spells.parquet"))
    spells = [(r.hired_at, r.exited_at) for r in ops.counted_spells(typed).collect()]
    out = ops.turnover_measures(ops.counted_spells(typed), _months(spark, "2023-01", "2024-12"))
    for r in out.collect():
        y, m = map(int, r.year_month.split("-"))
        s = dt.datetime(y, m, 1)
        n = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        hires = sum(1 for h, _ in spells if h is not None and s <= h < n)
        exits = sum(1 for _, x in spells if x is not None and s <= x < n)
        active = sum(1 for h, x in spells if h is not None and h <= n and (x is None or x >= n))
        assert (r.hires, r.exits, r.active) == (hires, exits, active), r.year_month


def test_employment_periods_merge_overlaps(spark, table_dir):
    from workforce.schemas import EMPLOYMENT_SPELLS

    t = dt.datetime(2024, 1, 1)
    rows = [
        ("7", "n", "S", "D", "r", "2024-01-01", "2024-01-10", t),
        ("7", "n", "S", "D", "r", "2024-01-05", "2024-01-12", t),  # overlaps the first
        ("7", "n", "S", "D", "r", "2024-01-05", "2024-01-12", t),  # exact repeat counts once
        ("7", "n", "S", "A", None, "2024-06-29", None, t),  # open until the as-of date
        ("7", "n", "S", "A", None, "2024-06-29 00:00:00", None, t),  # same spell, other text: not a repeat
        ("7", "n", "S", "D", "r", "2024-03-10", "2024-03-01", t),  # ends before it starts
        ("8", "m", "S", "D", "r", "n/a", "2024-03-01", t),  # no hire
    ]
    folder = table_dir(spark, {"employment_spells": (rows, EMPLOYMENT_SPELLS)})
    got = {r.badge: (r.spells, r.rehires, r.days_employed) for r in plans.employment_periods(spark, folder, AS_OF).collect()}
    assert got == {"7": (5, 4, 12 + 2), "8": (1, 0, 0)}


def test_single_month_predicates_agree_with_the_event_method(spark, spells_dir):
    typed = ops.counted_spells(ops.typed_spells(spark.read.parquet(f"{spells_dir}/employment_spells.parquet")))
    events = {r.year_month: r for r in ops.turnover_measures(typed, _months(spark, "2024-01", "2024-04")).collect()}
    for month in range(1, 5):
        one = ops.measures_for_month(typed, 2024, month).first()
        e = events[f"2024-{month:02d}"]
        assert (one.hires, one.exits, one.active, one.turnover_pct) == (e.hires, e.exits, e.active, e.turnover_pct)


def test_section_filter_can_select_null(spark, spells_dir):
    typed = ops.typed_spells(spark.read.parquet(f"{spells_dir}/employment_spells.parquet"))
    assert ops.filter_sections(typed, ["Adm", None]).count() == 2
    assert ops.filter_sections(typed, []).count() == 0
    assert ops.filter_sections(typed, None).count() == 9
