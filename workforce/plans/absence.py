"""Absence reports over the ``absence_events`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
caller's action runs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import absence as ops
from workforce.operators.forecast import section_rate_forecast
from workforce.session import materialize, new_run_dir
from workforce.schemas import ABSENCE_LINE_KEY
from workforce.sources import read_table, spread_narrow_input, tasks_for
from workforce.sources.ingest import AbsenceStore, quarantined_absence
from workforce.sources.keyed import KeyedTable
from workforce.sources.tables import ROWS_PER_TASK
from workforce.sources.versions import VersionedTables
from workforce.sources.workbooks import absence_workbook_lines

ABSENCE = "absence_events"
REPORT_COLUMNS = ["source_file", "sheet_row", "work_date", "badge", "name", "section", "absent_hours", "base_hours"]


def _events(spark: SparkSession, data_dir: str, columns=REPORT_COLUMNS) -> DataFrame:
    events = ops.check_required_columns(read_table(spark, data_dir, ABSENCE)).select(*columns)
    return spread_narrow_input(events, ABSENCE_LINE_KEY)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kept_lines(_events(spark, data_dir))


def _lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ops.check_required_columns(read_table(spark, data_dir, ABSENCE)).select(*REPORT_COLUMNS)
    return ops.lines_by_day(events, tasks_for(events, ROWS_PER_TASK // 2))  # each task groups its rows twice


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the eight required columns the absence table has (schema only)."""
    return ops.required_columns_report(read_table(spark, data_dir, ABSENCE))


def absence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent and base hours and the absence rate per (badge, name, section, day), with the day's month."""
    return ops.daily(_lines_by_day(spark, data_dir))


def absence_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent and base hours per calendar month and the rate of those sums (not an average of daily rates)."""
    return ops.monthly(_lines(spark, data_dir))


def absence_employee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours and rate per ``name - badge`` label, pooled across the sections an employee worked in."""
    return ops.employee_monthly(_lines(spark, data_dir))


def absence_section_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours and rate per section as written (spelling variants stay separate)."""
    return ops.section_monthly(_lines(spark, data_dir))


def absence_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row of grand totals over every kept line, with ``HH:MM`` and percent text."""
    return ops.totals(_lines(spark, data_dir))


def absence_totals_for_months(spark: SparkSession, data_dir: str, months: Sequence[str]) -> DataFrame:
    """The grand totals restricted to chosen ``YYYY-MM`` months (one row, zeros when nothing is kept)."""
    chosen = ops.kept_lines(_events(spark, data_dir), chosen=lambda lines: ops.filter_months(lines, months))
    return ops.totals(chosen)


def absence_employee_filter(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, employees: Column | str | DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Monthly hours of chosen employees in chosen months.

    ``employees`` is a list or table of ``name - badge`` labels, or a condition on the lines.
    """

    def choose(lines: DataFrame) -> DataFrame:
        return ops.filter_employees(ops.filter_months(lines, months), employees)

    return ops.employee_monthly(ops.kept_lines(_events(spark, data_dir), chosen=choose))


def absence_event_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent hours per month and event type, with each event's share of the month's absent hours."""
    lines = ops.kept_lines(_events(spark, data_dir, REPORT_COLUMNS + ["event"]), extra=["event"])
    return ops.event_monthly(lines)


# Size of the per-month ranking of employees by absent hours.
TOP_EMPLOYEES = 10


def absence_top_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten employees with the most absent hours, ranked (ties broken by label)."""
    return ops.top_employees(_lines(spark, data_dir), TOP_EMPLOYEES)


def absence_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct months present, numbered in ascending order (the month picker's options)."""
    return ops.months_present(_lines(spark, data_dir))


def absence_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ``name - badge`` labels, numbered ignoring case (the employee picker's options)."""
    return ops.employee_labels(_lines(spark, data_dir))


def absence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals numbered in calendar order, the data of the monthly trend chart."""
    return ops.trend(_lines(spark, data_dir))


def absence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absence episodes per employee: how often and how long someone stays away, days off not counting as a return."""
    return ops.episodes(_lines(spark, data_dir))


def absence_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and source file, lines loaded on or after the first day of the second month after their work month."""
    return ops.late_lines(read_table(spark, data_dir, ABSENCE, ["source_file", "sheet_row", "work_date", "loaded_at"]))


def absence_reload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook lines (source_file, sheet_row) present more than once, with their number of copies."""
    lines = read_table(spark, data_dir, ABSENCE, ["source_file", "sheet_row"])
    return ops.reload_duplicates(spread_narrow_input(lines, ABSENCE_LINE_KEY))


def absence_distinct_employees_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct badges per month (HyperLogLog++, 1% relative standard deviation)."""
    return ops.distinct_employees_approx(_events(spark, data_dir))


def absence_daily_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the daily rates of each month."""
    return ops.daily_rate_quantiles(_lines_by_day(spark, data_dir))


# --- jobs that write -----------------------------------------------------------------------------

# Loads at or after this instant are the "late" part of the incremental refresh report.
REFRESH_CUTOFF = "2024-01-01 00:00:00"


def run_absence_report(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Whole absence job: ingest (typed lines + quarantine), daily table, monthly, employee-monthly, totals.

    Fails before writing anything when a required column is missing. The
    coarser reports are rolled up from the stored daily table (smaller than
    the lines, and read back from storage rather than recomputed).
    """
    ops.check_required_columns(events)
    store = AbsenceStore(spark, f"{root}/ingest")
    store.load(events)
    daily_path = f"{root}/daily"
    daily_rows = ops.daily(store.lines()).hint("rebalance", "year_month")
    daily_rows.write.mode("errorifexists").partitionBy("year_month").parquet(daily_path)
    daily = spark.read.parquet(daily_path).withColumn("year_month", F.col("year_month").cast("string"))
    ops.monthly(daily).write.mode("errorifexists").parquet(f"{root}/monthly")
    ops.employee_monthly(daily).write.mode("errorifexists").parquet(f"{root}/employee_monthly")
    ops.totals(daily).coalesce(1).write.mode("errorifexists").parquet(f"{root}/totals")
    return spark.read.parquet(f"{root}/monthly")


def monthly_store(spark: SparkSession, root: str) -> KeyedTable:
    """The stored monthly table: hours and rate per month, and whether a refresh has touched it."""
    return KeyedTable(spark, root, ["year_month"])


def build_monthly_store(events: DataFrame, store: KeyedTable) -> None:
    """Store the months of all lines."""
    store.upsert(ops.monthly(ops.kept_lines(events)).withColumn("touched", F.lit(False)))


def refresh_monthly_store(events: DataFrame, store: KeyedTable, cutoff: str) -> None:
    """Recompute, from all lines, every month touched by a line loaded at or after ``cutoff``.

    The months, bounded by the calendar, are found first, so that only their lines
    are shuffled; the store's other months stay.
    """
    late = ops.parsed_lines(events.where(F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(cutoff)))).where(ops.has_keys())
    touched = F.broadcast(late.select(ops.year_month("work_date").alias("_month")).distinct())

    def in_touched(lines: DataFrame) -> DataFrame:
        return lines.join(touched, ops.year_month("work_date") == F.col("_month"), "left_semi")

    store.upsert(ops.monthly(ops.kept_lines(events, chosen=in_touched)).withColumn("touched", F.lit(True)))


def absence_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed absence lines after loading the table into a fresh store (quarantine written alongside)."""
    store = AbsenceStore(spark, new_run_dir(spark, "absence_ingest"))
    store.load(read_table(spark, data_dir, ABSENCE))
    return store.lines()


def absence_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable lines with the first failing check."""
    return quarantined_absence(ops.check_required_columns(read_table(spark, data_dir, ABSENCE)))


def absence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole absence job into a fresh folder and returns the stored monthly report."""
    return run_absence_report(spark, read_table(spark, data_dir, ABSENCE), new_run_dir(spark, "absence_report"))


def absence_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly table built from loads before the cutoff, then refreshed for months touched after it."""
    store = monthly_store(spark, new_run_dir(spark, "absence_refresh"))
    events = _events(spark, data_dir, REPORT_COLUMNS + ["loaded_at"])
    build_monthly_store(events.where(F.col("loaded_at") < F.to_timestamp_ntz(F.lit(REFRESH_CUTOFF))), store)
    refresh_monthly_store(events, store, REFRESH_CUTOFF)
    return store.read().select("year_month", "absent_hours", "base_hours", "absence_pct", "touched")


def refresh_revised_monthly(store: AbsenceStore, report: VersionedTables) -> DataFrame:
    """Bring the stored monthly report up to date with the store's loads and replacements since it was written.

    Only months that have, or had, lines of changed files are computed anew.
    The report and the place in the order of loads that it covers are committed
    together, so a job stopped before that computes them again.
    """
    covered, last = report.read("covered"), store.last_sequence()
    since = covered.first()["sequence"] if covered is not None else 0
    if last > since or covered is None:
        changed = store.commits().where(F.col("sequence") > since).select("source_file").distinct()
        lines = store.all_lines()
        months = lines.join(changed, "source_file", "left_semi").select("year_month").distinct()
        # One row per calendar month at most.
        renewed = ops.revised_monthly(lines.join(F.broadcast(months), "year_month", "left_semi"))
        old = report.read("monthly")
        if old is not None:
            renewed = old.join(F.broadcast(months), "year_month", "left_anti").unionByName(renewed)
        mark = store.spark.createDataFrame([(last,)], "sequence long")
        report.commit(rewrite={"monthly": renewed.coalesce(1), "covered": mark})
    return report.read("monthly")


def run_workbook_reissue(spark: SparkSession, events: DataFrame, workbooks: DataFrame, root: str) -> DataFrame:
    """Load ``events``, let each workbook replace the lines its file delivered, and return the refreshed monthly report.

    All workbooks are decoded first, so one without a required column fails the
    job before the store changes. Every step skips what an earlier run has
    committed: a restart goes on where the job stopped, and the same workbooks change nothing.
    """
    lines = materialize(absence_workbook_lines(workbooks), "workbook-lines")
    store, report = AbsenceStore(spark, f"{root}/lines"), VersionedTables(spark, f"{root}/report")
    store.load(events)
    store.replace_files(workbooks.select("source_file", F.sha2("content", 256).alias("issue")), lines)
    return refresh_revised_monthly(store, report)


def absence_workbook_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly absence after reissued workbooks replaced their files' lines, with each month's rate before."""
    events, workbooks = read_table(spark, data_dir, ABSENCE), read_table(spark, data_dir, "absence_workbooks")
    return run_workbook_reissue(spark, events, workbooks, new_run_dir(spark, "absence_workbook_reissue"))


def read_absence_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the reissued attendance workbooks, every cell as text."""
    return absence_workbook_lines(read_table(spark, data_dir, "absence_workbooks"))


# Forecast: fit over this many trailing months, and forecast this many months ahead.
FORECAST_WINDOW_MONTHS = 12
FORECAST_HORIZON_MONTHS = 3


def absence_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each section's absence rate forecast for the three months after the data ends."""
    monthly = ops.section_monthly(_lines(spark, data_dir))
    return section_rate_forecast(monthly, FORECAST_WINDOW_MONTHS, FORECAST_HORIZON_MONTHS)
