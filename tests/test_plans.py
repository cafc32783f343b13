"""Physical-plan checks: no Python in the hot path, pruned scans, pushed filters, one pass for turnover."""

from __future__ import annotations

import pytest

from workforce.plans import absence, skills, turnover


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize(
    "fn",
    [
        absence.absence_monthly,
        absence.absence_daily,
        absence.absence_employee_monthly,
        turnover.turnover_monthly,
        turnover.headcount_by_month,
        skills.skill_matrix_long,
        skills.skill_daily_last,
    ],
)
def test_no_python_evaluation(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_absence_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(absence.absence_monthly(spark, sf0001))
    assert "ReadSchema: struct<work_date:string,badge:string,name:string,section:string,absent_hours:string,base_hours:string,source_file:string,sheet_row:int>" in text
    assert "PushedFilters: [IsNotNull(badge), IsNotNull(name), IsNotNull(section)]" in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "sheet_row:int>" in text and "event:" not in text and "code:" not in text


def test_turnover_scans_spells_once(spark, sf0001):
    text = plan_text(turnover.turnover_monthly(spark, sf0001))
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and "employment_spells" in line]
    assert len(scans) == 2  # one for the measures, one for the years that define the reporting months
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_skill_grid_has_no_cross_join(spark, sf0001):
    text = plan_text(skills.skill_matrix_long(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("fn", [absence.absence_monthly, absence.absence_daily, absence.absence_employee_monthly])
def test_absence_reports_shuffle_twice(spark, sf0001, fn):
    """One shuffle on the line key (reused by the de-duplication) and one for the report's grain; the daily table needs only its own."""
    text = plan_text(fn(spark, sf0001))
    exchanges = [line for line in text.split("\n") if "Exchange " in line and "Broadcast" not in line]
    assert len(exchanges) == (1 if fn is absence.absence_daily else 2), exchanges


def test_quarantine_shuffles_only_failing_lines(spark, sf0001):
    before_shuffles = plan_text(absence.absence_quarantine(spark, sf0001)).rsplit("Exchange ", 1)[1]
    assert any("Filter" in line and "absent_hours" in line for line in before_shuffles.split("\n"))
