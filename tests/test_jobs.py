"""Jobs that write: idempotent loads, restarts, failure before writing, partition refresh.

Inputs are the invented tables of ``tests.fixtures`` and a few made-up lines.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import absence_tables, skills_tables, spell_tables
from workforce.operators import absence as absence_ops
from workforce.plans import absence as absence_jobs
from workforce.plans import skills as skills_jobs
from workforce.sources import ingest
from workforce.sources.ingest import AbsenceStore, SpellStore, both_outputs, checked_lines


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _events(spark, table_dir):
    return spark.read.parquet(f"{table_dir(spark, absence_tables())}/absence_events.parquet")


def test_ingest_rerun_changes_nothing(spark, table_dir, scratch):
    events = _events(spark, table_dir)
    store = AbsenceStore(spark, tempfile.mkdtemp(prefix="ingest-", dir=scratch))
    assert store.load(events) is not None
    lines, quarantine = _sorted(store.lines()), _sorted(store.quarantine())
    assert store.load(events) is None
    assert _sorted(store.lines()) == lines and _sorted(store.quarantine()) == quarantine
    # Six lines have a day and keys (one with unreadable hours); three are set aside.
    assert len(lines) == 6 and len(quarantine) == 3


def test_ingest_restart_ignores_an_uncommitted_load(spark, table_dir, scratch):
    events = _events(spark, table_dir)
    store = AbsenceStore(spark, tempfile.mkdtemp(prefix="ingest-", dir=scratch))
    # A load that stopped after writing its lines but before recording its commit.
    stopped = both_outputs(checked_lines(events, for_write=True)).withColumn("load_id", F.lit("stopped"))
    stopped.write.partitionBy("kind", "year_month", "load_id").parquet(store.lines_path)
    assert store.lines().count() == 0
    store.load(events)
    assert store.lines().count() == 6


def test_ingest_completes_a_file_that_arrives_in_parts(spark, table_dir, scratch):
    events = _events(spark, table_dir)
    store = AbsenceStore(spark, tempfile.mkdtemp(prefix="ingest-", dir=scratch))
    store.load(events.where(F.col("sheet_row") <= 4))
    assert store.lines().count() < 6
    store.load(events)  # the rest of the same source file
    assert store.lines().count() == 6
    assert store.load(events) is None


def test_report_fails_before_writing_when_a_column_is_missing(spark, table_dir, scratch):
    events = _events(spark, table_dir).drop("event")
    root = os.path.join(tempfile.mkdtemp(prefix="report-", dir=scratch), "out")
    with pytest.raises(absence_ops.MissingColumnsError):
        absence_jobs.run_absence_report(spark, events, root)
    assert not os.path.exists(root)


def test_report_writes_every_table(spark, table_dir, scratch):
    events = _events(spark, table_dir)
    root = os.path.join(tempfile.mkdtemp(prefix="report-", dir=scratch), "out")
    monthly = absence_jobs.run_absence_report(spark, events, root)
    assert sorted((r.year_month, r.absent_hours) for r in monthly.collect()) == [
        ("2024-01", 6.0), ("2024-02", 10.25), ("2024-03", 1.0)
    ]
    for sub in ("daily", "monthly", "employee_monthly", "totals", "ingest/lines/kind=quarantine"):
        assert os.path.isdir(os.path.join(root, sub)), sub
    totals = spark.read.parquet(os.path.join(root, "totals")).first()
    assert (totals.absent_hhmm, totals.absence_pct_text) == ("17:15", "71.88%")


def test_incremental_refresh_replaces_only_touched_months(spark, scratch):
    import datetime as dt

    from workforce.schemas import ABSENCE_EVENTS

    early, late = dt.datetime(2024, 2, 5), dt.datetime(2024, 5, 1)
    rows = [
        ("2024-01-10", "1", "A", "c", "S", "e", "1", "8", "f1", 2, early),
        ("2024-02-10", "1", "A", "c", "S", "e", "2", "8", "f1", 3, early),
        ("2024-01-11", "1", "A", "c", "S", "e", "4", "8", "fix", 2, late),  # late correction for January
    ]
    events, cutoff = spark.createDataFrame(rows, ABSENCE_EVENTS), "2024-04-01 00:00:00"
    store = absence_jobs.monthly_store(spark, tempfile.mkdtemp(prefix="refresh-", dir=scratch))
    absence_jobs.build_monthly_store(events.where(F.col("loaded_at") < F.to_timestamp_ntz(F.lit(cutoff))), store)
    absence_jobs.refresh_monthly_store(events, store, cutoff)
    first = _sorted(store.read())
    assert first == [("2024-01", 5.0, 16.0, 31.25, True), ("2024-02", 2.0, 8.0, 25.0, False)]
    added = spark.read.parquet(store.versions.current()["rows"][-1])
    assert [r.year_month for r in added.collect()] == ["2024-01"]  # February was not written again
    absence_jobs.refresh_monthly_store(events, store, cutoff)
    assert _sorted(store.read()) == first


def test_spells_ingest_keeps_every_row_and_flags_bad_dates(spark, table_dir, scratch):
    folder = table_dir(spark, spell_tables())
    spells = spark.read.parquet(f"{folder}/employment_spells.parquet")
    store = SpellStore(spark, tempfile.mkdtemp(prefix="spells-", dir=scratch))
    store.load(spells)
    store.load(spells)
    rows = store.rows().collect()
    assert len(rows) == 9
    late = spells.limit(1).withColumn("badge", F.lit("B99"))  # a new person with a load time seen before
    store.load(late, export="late")
    store.load(late, export="late")
    assert sorted(r.badge for r in store.rows().collect()).count("B99") == 1
    assert sorted(r.badge for r in rows if not r.date_ok) == ["B7"]
    assert [r.badge for r in store.quarantine().collect()] == ["B7"]


def test_skill_matrix_report_refuses_colliding_role_names(spark, scratch):
    from workforce.schemas import JOB_ROLES

    tables = skills_tables()
    ratings = spark.createDataFrame(*tables["skill_ratings"])
    staff = spark.createDataFrame(*tables["staff"])
    roles = spark.createDataFrame([(1, "Weld"), (2, "Name")], JOB_ROLES)
    root = os.path.join(tempfile.mkdtemp(prefix="matrix-", dir=scratch), "out")
    with pytest.raises(ValueError):
        skills_jobs.run_skill_matrix_report(spark, ratings, staff, roles, root)
    assert not os.path.exists(root)


def test_skill_matrix_report_stores_matching_wide_and_long(spark, scratch):
    tables = skills_tables()
    ratings, staff, roles = (spark.createDataFrame(*tables[n]) for n in ("skill_ratings", "staff", "job_roles"))
    root = os.path.join(tempfile.mkdtemp(prefix="matrix-", dir=scratch), "out")
    long = skills_jobs.run_skill_matrix_report(spark, ratings, staff, roles, root)
    wide = spark.read.parquet(os.path.join(root, "matrix_wide"))
    melted = {(r.employee_id, r.role, r.level) for r in wide.unpivot(["employee_id", "name"], ["Weld", "Paint", "`Op. CNC`"], "role", "level").collect()}
    assert melted == {(r.employee_id, r.role, r.level) for r in long.collect()}


def test_lines_of_a_month_are_written_in_parts_each_line_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_PART", 150)
    events = spark.read.parquet(f"{sf0001}/absence_events.parquet")
    lines = checked_lines(events.union(events), for_write=True).withColumn("task", F.spark_partition_id()).cache()
    assert lines.count() == events.select("source_file", "sheet_row").distinct().count()
    assert lines.groupBy("year_month").agg(F.count_distinct("task").alias("tasks")).agg(F.max("tasks")).first()[0] > 1
    assert lines.where("reason IS NULL AND raw_work_date IS NOT NULL").isEmpty()  # only failing lines carry their texts
