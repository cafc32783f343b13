"""Episodes, retention, skill evolution and the section scorecard, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from workforce.operators import absence as absence_ops
from workforce.operators import skills as skills_ops
from workforce.operators import turnover as turnover_ops
from workforce.plans import indicators
from workforce.schemas import ABSENCE_EVENTS, EMPLOYMENT_SPELLS

LOADED = dt.datetime(2024, 7, 1)


def _events(spark, *days: tuple):
    """Lines of (badge, section, day, absent hours, base hours)."""
    rows = [(d, b, "A", "c", s, "e", a, h, "f.xlsx", i, LOADED) for i, (b, s, d, a, h) in enumerate(days)]
    return spark.createDataFrame(rows, ABSENCE_EVENTS)


def _spells(spark, *rows: tuple):
    """Spells of (section, hire, exit)."""
    return spark.createDataFrame([("1", "A", s, "A", None, h, x, LOADED) for s, h, x in rows], EMPLOYMENT_SPELLS)


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_days_off_do_not_end_an_episode(spark, many_tasks):
    events = _events(
        spark,
        ("1", "S", "2024-01-05", "8", "8"),  # Friday
        ("1", "S", "2024-01-06", "0", "0"),  # off
        ("1", "S", "2024-01-08", "2", "8"), ("1", "T", "2024-01-08", "1", None),
        ("1", "S", "2024-01-09", "0", "8"),  # back at work
        ("1", "S", "2024-01-10", "4", "8"),
        ("2", "S", "2024-01-10", "0", "8"),
    )
    found = absence_ops.episodes(absence_ops.kept_lines(events)).collect()
    assert {tuple(r) for r in found} == {
        ("1", dt.date(2024, 1, 5), dt.date(2024, 1, 8), 2, 11.0),
        ("1", dt.date(2024, 1, 10), dt.date(2024, 1, 10), 1, 4.0),
    }


def test_episodes_of_one_badge_cross_task_borders(spark, many_tasks):
    # 900 days of one badge: away for nine days, then one day at work
    first = dt.date(2021, 1, 1)
    days = [("0000777", "S", str(first + dt.timedelta(days=i)), "0" if i % 10 == 9 else "8", "8") for i in range(900)]
    found = absence_ops.episodes(absence_ops.kept_lines(_events(spark, *days)))
    rows = sorted(found.collect())
    assert [(r.start_date, r.absent_days, r.absent_hours) for r in rows] == [
        (first + dt.timedelta(days=10 * i), 9, 72.0) for i in range(90)
    ]
    sorted_days = spark.read.parquet(*[f for f in found.inputFiles() if "summed" in f])
    assert sorted_days.selectExpr("shiftright(_rid, 33)").distinct().count() > 1


def test_retention_counts_completed_years(spark):
    spells = _spells(
        spark,
        ("S", "2020-02-29", "2021-02-28"),  # one year: the anniversary is the 28th
        ("S", "2020-02-29 08:00:00", "2021-02-28 07:59:59"),  # a second short of it
        ("S", "2020-06-01", None),
        ("S", "2020-06-01", "2019-01-01"),  # exit before the hire
        ("S", "2023-03-01", None),  # no full year of hires has passed since
        ("S", None, None),
    )
    counted = turnover_ops.counted_spells(turnover_ops.typed_spells(spells))
    found = turnover_ops.retention(counted, dt.date(2024, 6, 30)).collect()
    assert {tuple(r) for r in found} == {(2020, 1, 4, 2, 50.0), (2020, 2, 4, 1, 25.0), (2020, 3, 4, 1, 25.0)}
    later = turnover_ops.retention(counted, dt.date(2024, 12, 31)).where("hire_year = 2023").collect()
    assert [tuple(r) for r in later] == [(2023, 1, 1, 1, 100.0)]


def test_skill_levels_carry_on_through_months_without_ratings(spark):
    rows = [
        (1, 1, 1, 2, dt.datetime(2024, 1, 5)),
        (2, 2, 1, 4, dt.datetime(2024, 3, 5)),
        (4, 1, 1, 5, dt.datetime(2024, 3, 31, 23, 59, 59)),
        (3, 1, 1, 0, dt.datetime(2024, 4, 1)),  # older by its id, so level 5 stays
        (5, 1, 2, 1, dt.datetime(2024, 5, 1)),
    ]
    recs = spark.createDataFrame(
        [(*r, "A", f"role {r[2]}") for r in rows],
        "rating_id long, employee_id long, role_id long, level int, rated_at timestamp_ntz, name string, role string",
    )
    found = skills_ops.evolution(recs).collect()
    assert {tuple(r)[2:] for r in found if r.role_id == 1} == {
        ("2024-01", 1, 2.0), ("2024-02", 1, 2.0), ("2024-03", 2, 4.5), ("2024-04", 2, 4.5), ("2024-05", 2, 4.5),
    }
    assert [tuple(r)[2:] for r in found if r.role_id == 2] == [("2024-05", 1, 1.0)]


def test_sections_of_one_table_appear_with_zeros(spark, scratch):
    events = _events(spark, ("1", "S", "2024-01-05", "2", "8"), ("1", "T", "n/a", "8", "8"), ("1", None, "2024-01-05", "8", "8"))
    spells = _spells(spark, ("U", "2024-01-10", None), (None, "2023-01-10", "2024-01-20"))
    found = indicators.run_section_indicators(spark, events, spells, f"{scratch}/scorecard")
    assert {tuple(r) for r in found.collect()} == {
        ("S", "2024-01", 2.0, 8.0, 25.0, 0, 0, 0, 0.0),
        ("T", "2024-01", 0.0, 0.0, 0.0, 0, 0, 0, 0.0),
        ("U", "2024-01", 0.0, 0.0, 0.0, 1, 0, 1, 50.0),
        (None, "2024-01", 0.0, 0.0, 0.0, 0, 1, 0, 0.0),
    }
    with pytest.raises(absence_ops.MissingColumnsError):
        indicators.run_section_indicators(spark, events.drop("code"), spells, f"{scratch}/refused")
