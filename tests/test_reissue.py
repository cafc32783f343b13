"""Workbooks issued anew replace what their files delivered, also when the job stops half-way."""

from __future__ import annotations

import datetime as dt
import glob
import re

import duckdb
import pytest
from tests.test_workbooks import _sheet, made_up_workbook

from workforce.operators import absence as ops
from workforce.plans import absence
from workforce.schemas import ABSENCE_EVENTS
from workforce.sources.workbooks import ABSENCE_HEADERS, decode_workbook

LOADED = dt.datetime(2024, 7, 1)
FILES = "source_file string, loaded_at timestamp_ntz, content binary"


def _line(file: str, row: int, day: str, absent: str) -> tuple:
    return (day, "1", "Bia", "002", "A", "Falta", absent, "8", file, row, LOADED)


def _book(*lines: tuple[str, str]) -> bytes:
    """A workbook made up for the test; each line is a day and its absent hours."""
    rows = [[day, "1", "Bia", "002", "A", "Falta", absent, "8"] for day, absent in lines]
    return made_up_workbook(_sheet(list(ABSENCE_HEADERS), *rows))


@pytest.fixture
def events(spark):
    rows = [
        _line("a.xlsx", 2, "2024-01-05", "8"), _line("a.xlsx", 3, "2024-02-05", "4"), _line("b.xlsx", 2, "2024-01-06", "0"),
        _line("b.xlsx", 2, "2024-01-06", "0"), _line("b.xlsx", 3, "2024-04-01", "2"),
    ]
    return spark.createDataFrame(rows, ABSENCE_EVENTS)


# a.xlsx no longer has a line in February, but one in March
REISSUE = [("a.xlsx", LOADED, _book(("2024-01-05", "2"), ("2024-03-05", "8"), ("31/12/2024", "8")))]
AFTER = {
    ("2024-01", 2.0, 16.0, 12.5, 50.0),
    ("2024-03", 8.0, 8.0, 100.0, None),
    ("2024-04", 2.0, 8.0, 25.0, 25.0),
}


def test_a_reissue_replaces_its_file_and_refreshes_the_months(spark, events, scratch):
    root = f"{scratch}/reissue"
    books = spark.createDataFrame(REISSUE, FILES)
    assert {tuple(r) for r in absence.run_workbook_reissue(spark, events, books, root).collect()} == AFTER
    stored = sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))
    assert {tuple(r) for r in absence.run_workbook_reissue(spark, events, books, root).collect()} == AFTER
    assert sorted(glob.glob(f"{root}/**/*.parquet", recursive=True)) == stored
    # a later issue without lines empties the file
    gone = spark.createDataFrame([("a.xlsx", LOADED, _book())], FILES)
    found = {r.year_month: r.absent_hours for r in absence.run_workbook_reissue(spark, events, gone, root).collect()}
    assert found == {"2024-01": 0.0, "2024-04": 2.0}


@pytest.mark.parametrize("step", ["_commit", "replace_files", "revised_monthly"])
def test_a_stopped_job_is_completed_by_its_restart(spark, events, scratch, monkeypatch, step):
    root = f"{scratch}/stopped-{step}"
    books = spark.createDataFrame(REISSUE, FILES)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ops if step == "revised_monthly" else absence.AbsenceStore, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            absence.run_workbook_reissue(spark, events, books, root)
    assert {tuple(r) for r in absence.run_workbook_reissue(spark, events, books, root).collect()} == AFTER


def test_a_missing_column_fails_before_anything_is_stored(spark, events, scratch):
    root = f"{scratch}/refused"
    bad = spark.createDataFrame([*REISSUE, ("b.xlsx", LOADED, made_up_workbook(_sheet(["DATA", "CHAPA"])))], FILES)
    with pytest.raises(Exception, match="b.xlsx lacks the columns"):
        absence.run_workbook_reissue(spark, events, bad, root)
    assert not glob.glob(f"{root}/**/*", recursive=True)


def test_given_workbooks(spark, data_root):
    """All given files are read, and the months equal sums over the decoded lines."""
    folder = f"{data_root}/odd"
    books = duckdb.sql(f"select source_file, content from '{folder}/absence_workbooks.parquet'").fetchall()
    columns = list(ABSENCE_HEADERS.values())
    lines = [(f, *x) for f, c in books for x in decode_workbook(c, ABSENCE_HEADERS, columns, f)]
    seen = duckdb.sql(
        f"select distinct on (source_file, sheet_row) source_file, sheet_row, {', '.join(columns)} from '{folder}/absence_events.parquet'"
    ).fetchall()
    replaced = {f for f, _ in books}

    def months(rows):
        sums = {}
        for row in rows:
            r = dict(zip(columns, row[2:], strict=True))
            day = re.fullmatch(r"(\d{4}-\d\d)-\d\d( \d\d:\d\d:\d\d)?", (r["work_date"] or "").strip())
            try:
                dt.datetime.fromisoformat((r["work_date"] or "").strip())
            except ValueError:
                day = None
            if day and None not in (r["badge"], r["name"], r["section"]):
                hours = [float(h) if re.fullmatch(r"-?\d+(\.\d+)?", h := (r[c] or "").strip()) else 0 for c in columns[-2:]]
                old = sums.get(day[1], (0, 0))
                sums[day[1]] = (old[0] + hours[0], old[1] + hours[1])
        return {m: (a, b, a / b * 100 if b else 0) for m, (a, b) in sums.items()}

    before, after = months(seen), months([*(x for x in seen if x[0] not in replaced), *lines])
    found = absence.absence_workbook_reissue(spark, folder).collect()
    assert len(found) == len(after)
    for r in found:
        assert tuple(r)[1:] == pytest.approx((*after[r.year_month], before.get(r.year_month, (0, 0, None))[2])), r.year_month
