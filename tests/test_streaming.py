"""Streaming jobs on a small made-up feed: late months, reloaded copies, a restart.

The workbook lines and spells below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from workforce.schemas import ABSENCE_DAY_KEY, ABSENCE_EVENTS, ABSENCE_LINE_KEY, EMPLOYMENT_SPELLS
from workforce.sources import keyed
from workforce.streaming import absence as absence_stream
from workforce.streaming import turnover as turnover_stream


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_monthly_and_daily_absence_streams_survive_a_restart(spark, scratch):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing = f"{root}/landing"
    t1, t2, t3 = dt.datetime(2024, 2, 3), dt.datetime(2024, 3, 4), dt.datetime(2024, 9, 1)
    first = [
        ("2024-01-10", "1", "A", "c", "S", "e", "2", "8", "jan.xlsx", 2, t1),
        ("2024-01-11", "1", "A", "c", "S", "e", "1", "8", "jan.xlsx", 3, t1),
        ("2024-01-11", "1", "A", "c", "S", "e", "1", "8", "jan.xlsx", 3, t1),  # loaded twice
    ]
    second = [
        ("2024-02-01", "2", "B", "c", "S", "e", "8", "8", "feb.xlsx", 2, t2),
        ("n/a", "2", "B", "c", "S", "e", "8", "8", "feb.xlsx", 3, t2),  # no day, dropped
    ]
    third = [("2024-01-10", "1", "A", "c", "S", "e", "0.5", "0", "jan_fix.xlsx", 2, t3)]  # late correction
    fourth = [("2024-02-02", "2", "B", "c", "S", "e", "4", "8", "feb.xlsx", 4, t2)]  # arrives months after its load
    monthly_root, daily_root = f"{root}/monthly", f"{root}/daily"

    def start_both():
        return (
            absence_stream.start_monthly(spark, landing, monthly_root),
            absence_stream.start_daily(spark, landing, daily_root),
        )

    _land(spark, first, ABSENCE_EVENTS, landing)
    queries = start_both()
    for q in queries:
        q.processAllAvailable()
    _land(spark, second, ABSENCE_EVENTS, landing)
    for q in queries:
        q.processAllAvailable()
        q.stop()
    queries = start_both()  # restart on the same checkpoints
    _land(spark, third, ABSENCE_EVENTS, landing)
    for q in queries:
        q.processAllAvailable()
    _land(spark, fourth, ABSENCE_EVENTS, landing)
    for q in queries:
        q.processAllAvailable()
        q.stop()

    monthly = sorted(tuple(r) for r in absence_stream.read_monthly(spark, monthly_root).collect())
    assert monthly == [("2024-01", 3.5, 16.0, 21.875), ("2024-02", 12.0, 16.0, 75.0)]
    daily = sorted((r.badge, str(r.work_date), r.absent_hours, r.base_hours) for r in absence_stream.read_daily(spark, daily_root).collect())
    assert daily == [("1", "2024-01-10", 2.5, 8.0), ("1", "2024-01-11", 1.0, 8.0), ("2", "2024-02-01", 8.0, 8.0), ("2", "2024-02-02", 4.0, 8.0)]


def test_absence_streams_hold_no_lines_in_memory_and_count_copies_in_later_batches_once(spark, scratch):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    t = dt.datetime(2024, 2, 3)
    line = ("2024-01-10", "1", "A", "c", "S", "e", "2", "8", "jan.xlsx", 2, t)
    other = ("2024-01-10", "1", "A", "c", "S", "e", "1", "0", "jan.xlsx", 3, t)
    for job, read in (
        (absence_stream.start_monthly, absence_stream.read_monthly),
        (absence_stream.start_daily, absence_stream.read_daily),
    ):
        landing, out = f"{root}/{job.__name__}/landing", f"{root}/{job.__name__}"
        _land(spark, [line], ABSENCE_EVENTS, landing)
        q = job(spark, landing, out)
        for _ in range(2):
            q.processAllAvailable()
            assert not any(p["stateOperators"] for p in q.recentProgress)
            _land(spark, [line, other], ABSENCE_EVENTS, landing)
        q.processAllAvailable()
        q.stop()
        assert [(r.absent_hours, r.base_hours) for r in read(spark, out).collect()] == [(3.0, 8.0)]


def test_a_batch_repeated_after_a_stop_adds_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 2)
    path = tempfile.mkdtemp(prefix="stream-", dir=scratch) + "/daily"
    rows = [("2024-01-10", "1", "A", "c", "S", "e", "2", "8", "jan.xlsx", i, dt.datetime(2024, 2, 3)) for i in range(3)]
    batch = spark.createDataFrame(rows, ABSENCE_EVENTS)
    write = absence_stream.adding_sink(path, ABSENCE_DAY_KEY, absence_stream.daily_hours)
    for _ in range(3):  # enough to merge the segments too
        write(batch, 0)
    table = keyed.SummedTable(spark, path, ABSENCE_DAY_KEY, ABSENCE_LINE_KEY)
    assert [tuple(r) for r in table.read().collect()] == [("1", "A", "S", dt.date(2024, 1, 10), 6.0, 24.0)]
    assert all(len(folders) <= 2 for folders in table.versions.current().values())


def test_turnover_stream_counts_late_rows_in_every_month_they_affect(spark, scratch):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing = f"{root}/landing"
    t = dt.datetime(2024, 6, 1)
    rows = [("1", "a", "S", "A", None, "2024-01-15", None, t)]
    late = [("2", "b", "S", "D", "r", "2023-12-01", "2024-03-01", t)]  # arrives later, changes Dec..Mar
    _land(spark, rows, EMPLOYMENT_SPELLS, landing)
    q = turnover_stream.start_monthly(spark, landing, root)
    q.processAllAvailable()
    _land(spark, late, EMPLOYMENT_SPELLS, landing)
    q.processAllAvailable()
    q.stop()
    got = {r.year_month: (r.hires, r.exits, r.active) for r in turnover_stream.read_monthly(spark, root, "2023-11", "2024-04").collect()}
    assert got == {
        "2023-11": (0, 0, 1),
        "2023-12": (1, 0, 1),
        "2024-01": (1, 0, 2),
        "2024-02": (0, 0, 2),
        "2024-03": (0, 1, 1),
        "2024-04": (0, 0, 1),
    }
