"""Absenteeism: workbook lines to daily, monthly, per-employee and per-section figures.

Rules shared by every report:

* A workbook line is identified by (source_file, sheet_row); a line loaded twice
  counts once. Copies are exact, so every per-row check gives the same answer
  for all copies of a line, and filters may run before the de-duplication.
* ``work_date`` is a day only when it is a real ``YYYY-MM-DD`` (optionally with
  ``HH:MM:SS``); hours are numbers only when they read ``-?digits(.digits)?``.
  Everything else is null.
* Lines with a null badge, name, section or day are dropped. Hours sum their
  non-null values, 0 when there are none. Identical content on other sheet
  rows is a separate line and counts.
* The rate is ``absent / base * 100`` of the sums at each grain, 0 when the base
  is 0, uncapped.

Every aggregate below runs directly on the kept lines with map-side partial
aggregation, rather than stacking a monthly roll-up on the daily one, so each
report costs one de-duplication shuffle plus one small aggregation shuffle. The
daily table is nearly as long as the lines, so it is made with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import (
    absence_label,
    absence_rate,
    hours_hhmm,
    parse_day,
    parse_number,
    percent_text,
    year_month,
)
from workforce.operators.numbering import number_rows, running_sum
from workforce.schemas import ABSENCE_DAY_KEY, ABSENCE_LINE_KEY, ABSENCE_REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an absence input lacks required columns; lists every missing name."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing required absence columns: {', '.join(self.missing)}")


def missing_required_columns(columns: Iterable[str]) -> list[str]:
    """Required absence columns absent from ``columns`` (exact names), in report order."""
    have = set(columns)
    return [c for c in ABSENCE_REQUIRED_COLUMNS if c not in have]


def check_required_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError` before any row is read."""
    missing = missing_required_columns(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def required_columns_report(df: DataFrame) -> DataFrame:
    """One row per required column: (position, column_name, present). Reads only the schema."""
    have = set(df.columns)
    rows = [(i + 1, c, c in have) for i, c in enumerate(ABSENCE_REQUIRED_COLUMNS)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, present boolean")


def parsed_lines(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Lines with typed day and hours; raw texts are replaced. No de-duplication, no key filter."""
    return events.select(
        *ABSENCE_LINE_KEY,
        "badge",
        "name",
        "section",
        parse_day("work_date").alias("work_date"),
        parse_number("absent_hours").alias("absent_hours"),
        parse_number("base_hours").alias("base_hours"),
        *extra,
    )


def has_keys() -> Column:
    """The line has a badge, name, section and a readable day."""
    return F.col("badge").isNotNull() & F.col("name").isNotNull() & F.col("section").isNotNull() & F.col(
        "work_date"
    ).isNotNull()


def kept_lines(
    events: DataFrame, extra: Sequence[str] = (), chosen: Callable[[DataFrame], DataFrame] = lambda lines: lines
) -> DataFrame:
    """Lines that feed the reports: readable day and keys, each (source_file, sheet_row) once.

    The null-key test runs before the de-duplication (and reaches the Parquet
    scan); the readable-day test runs after it, on the parsed column, so each
    line's text is parsed exactly once. ``chosen`` filters the parsed lines before
    they are shuffled; copies of a line are equal, so the result is the same.
    """
    keyed = parsed_lines(events, extra).where(
        F.col("badge").isNotNull() & F.col("name").isNotNull() & F.col("section").isNotNull()
    )
    return chosen(keyed).dropDuplicates(list(ABSENCE_LINE_KEY)).where(F.col("work_date").isNotNull())


def lines_by_day(events: DataFrame, tasks: int) -> DataFrame:
    """The :func:`kept_lines`, all lines of an employee-day in one of ``tasks`` tasks.

    Copies of a line are equal, so they meet there too: the de-duplication and
    the sums of :func:`daily` need no further shuffle.
    """
    keyed = parsed_lines(events).where(has_keys()).repartition(tasks, *ABSENCE_DAY_KEY)
    return keyed.dropDuplicates([*ABSENCE_DAY_KEY, *ABSENCE_LINE_KEY])


def _hour_sums() -> list[Column]:
    return [
        F.coalesce(F.sum("absent_hours"), F.lit(0.0)).alias("absent_hours"),
        F.coalesce(F.sum("base_hours"), F.lit(0.0)).alias("base_hours"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("absence_pct", absence_rate("absent_hours", "base_hours"))


def daily(lines: DataFrame) -> DataFrame:
    """One row per (badge, name, section, work_date) with hour sums, rate and year_month."""
    out = _with_rate(lines.groupBy(*ABSENCE_DAY_KEY).agg(*_hour_sums()))
    return out.withColumn("year_month", year_month("work_date"))


def monthly(lines: DataFrame) -> DataFrame:
    """One row per year_month: hour sums over the month and the rate of the sums."""
    return _with_rate(lines.groupBy(year_month("work_date").alias("year_month")).agg(*_hour_sums()))


def revised_monthly(lines: DataFrame) -> DataFrame:
    """Monthly hours and rate of the ``current`` lines, with the rate of the lines as first ``delivered``.

    Months without a current line are left out; ``previous_absence_pct`` is null where nothing was delivered.
    """

    def hours(which: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(which), F.col(column))), F.lit(0.0))

    sums = lines.groupBy("year_month").agg(
        hours("current", "absent_hours").alias("absent_hours"),
        hours("current", "base_hours").alias("base_hours"),
        hours("delivered", "absent_hours").alias("_absent"),
        hours("delivered", "base_hours").alias("_base"),
        F.bool_or("current").alias("_current"),
        F.bool_or("delivered").alias("_delivered"),
    )
    previous = F.when(F.col("_delivered"), absence_rate("_absent", "_base")).alias("previous_absence_pct")
    return _with_rate(sums.where("_current")).select("year_month", "absent_hours", "base_hours", "absence_pct", previous)


def employee_monthly(lines: DataFrame) -> DataFrame:
    """One row per (year_month, ``name - badge`` label), pooled across sections."""
    return _with_rate(
        lines.groupBy(
            year_month("work_date").alias("year_month"),
            absence_label("name", "badge").alias("employee_label"),
        ).agg(*_hour_sums())
    )


def section_monthly(lines: DataFrame) -> DataFrame:
    """One row per (section, year_month); section spellings are kept apart."""
    return _with_rate(
        lines.groupBy("section", year_month("work_date").alias("year_month")).agg(*_hour_sums())
    )


def event_monthly(lines: DataFrame) -> DataFrame:
    """One row per (year_month, event): absent hours, their share of the month's absent hours, lines.

    Shows which kinds of absence drive a month's rate. Events are compared as
    written; a null event is its own group. The share is 0 when the month has
    no absent hours.
    """
    per_event = lines.groupBy(year_month("work_date").alias("year_month"), "event").agg(
        F.coalesce(F.sum("absent_hours"), F.lit(0.0)).alias("absent_hours"),
        F.count(F.lit(1)).alias("lines"),
    )
    # Events include free-text notes, so a month may hold very many of them: the
    # month totals come from their own aggregate (one row per calendar month,
    # small enough to broadcast) rather than a window over each month's events.
    totals = per_event.groupBy("year_month").agg(F.sum("absent_hours").alias("_month_total"))
    month_total = F.col("_month_total")
    return per_event.join(F.broadcast(totals), "year_month").select(
        "year_month",
        "event",
        "absent_hours",
        F.when(month_total != 0, F.col("absent_hours") / month_total * F.lit(100.0)).otherwise(F.lit(0.0)).alias(
            "share_pct"
        ),
        "lines",
    )


def top_employees(lines: DataFrame, k: int) -> DataFrame:
    """Per month, the ``k`` employee labels with the most absent hours (ties: label order), ranked from 1.

    A month holds every employee who worked in it, but each task hands on only
    its own first ``k`` of a month (Spark applies the limit on the rank before the shuffle).
    """
    best_first = Window.partitionBy("year_month").orderBy(F.desc("absent_hours"), "employee_label")
    ranked = employee_monthly(lines).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select(
        "year_month", "rank", "employee_label", "absent_hours", "base_hours", "absence_pct"
    )


def filter_months(lines: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Keep lines whose ``YYYY-MM`` is in ``months``; ``None`` keeps all, ``[]`` keeps none."""
    if months is None:
        return lines
    return lines.where(year_month("work_date").isin(list(months)))


def filter_employees(lines: DataFrame, labels: Column | str | DataFrame | Sequence[str] | None) -> DataFrame:
    """Keep lines of chosen employee labels.

    ``labels`` is a predicate on the lines (a column or SQL text), a DataFrame with an ``employee_label``
    column (semi-joined, for selections too large to inline), a list, or ``None``
    for everyone.
    """
    if labels is None:
        return lines
    if isinstance(labels, Column | str):
        return lines.where(labels)
    label = absence_label("name", "badge")
    if isinstance(labels, DataFrame):
        chosen = labels.select(F.col("employee_label").alias("_label")).distinct()
        return lines.join(chosen, label == F.col("_label"), "left_semi")
    return lines.where(label.isin(list(labels)))


def totals(lines: DataFrame) -> DataFrame:
    """Exactly one row of grand totals, zeros when no line is kept, with display text."""
    out = _with_rate(lines.agg(*_hour_sums()))
    return out.select(
        "absent_hours",
        "base_hours",
        "absence_pct",
        hours_hhmm("absent_hours").alias("absent_hhmm"),
        percent_text("absence_pct").alias("absence_pct_text"),
    )


def months_present(lines: DataFrame) -> DataFrame:
    """Distinct months, numbered in ascending order.

    The month list is bounded by the calendar (a few hundred rows), so a single
    ordered window over it is cheap.
    """
    months = lines.select(year_month("work_date").alias("year_month")).distinct()
    return months.select(F.row_number().over(Window.orderBy("year_month")).alias("position"), "year_month")


def trend(lines: DataFrame) -> DataFrame:
    """Monthly totals numbered in calendar order (calendar-bounded, like :func:`months_present`)."""
    m = monthly(lines)
    return m.select(
        F.row_number().over(Window.orderBy("year_month")).alias("position"),
        "year_month",
        "absent_hours",
        "base_hours",
        "absence_pct",
    )


def employee_labels(lines: DataFrame) -> DataFrame:
    """Distinct ``name - badge`` labels numbered by lower-cased label, then exact label."""
    labels = lines.select(absence_label("name", "badge").alias("employee_label")).distinct()
    numbered = number_rows(labels, [F.lower("employee_label"), F.col("employee_label")])
    return numbered.select("position", "employee_label")


def episodes(lines: DataFrame) -> DataFrame:
    """Absence episodes per badge: runs of absent days with no attended day between them.

    A day is absent if its absent hours are above 0 over all its lines, else attended if
    its base hours are, else off; days off don't end an episode. All absent days of an
    episode have the same number of attended days before them, so a running count of
    those names it, however many tasks a badge's days are spread over.
    """
    days = lines.groupBy("badge", "work_date").agg(*_hour_sums())
    absent = F.col("absent_hours") > 0
    worked = days.where(absent | (F.col("base_hours") > 0)).withColumn("_attended", F.when(absent, 0).otherwise(1))
    counted = running_sum(worked, "_attended", ["work_date"], ["badge"], "_episode")
    return counted.where("_attended = 0").groupBy("badge", "_episode").agg(
        F.min("work_date").alias("start_date"),
        F.max("work_date").alias("end_date"),
        F.count(F.lit(1)).alias("absent_days"),
        F.sum("absent_hours").alias("absent_hours"),
    ).drop("_episode")


def late_lines(events: DataFrame) -> DataFrame:
    """Lines loaded on or after the first day of the second month after their work month.

    One row per (year_month, source_file) with a late line: the number of late
    lines and the largest delay in days from the end of the work month to the
    load date. Only the day must be readable; keys may be null.
    """
    lines = events.select(
        *ABSENCE_LINE_KEY, parse_day("work_date").alias("work_date"), "loaded_at"
    ).where(F.col("work_date").isNotNull())
    due = F.add_months(F.trunc("work_date", "month"), 2)
    late = lines.where(F.to_date("loaded_at") >= due).dropDuplicates(list(ABSENCE_LINE_KEY))
    return late.groupBy(year_month("work_date").alias("year_month"), "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.datediff(F.to_date("loaded_at"), F.last_day("work_date"))).cast("int").alias("max_delay_days"),
    )


def reload_duplicates(events: DataFrame) -> DataFrame:
    """(source_file, sheet_row) pairs present in more than one row, with the number of copies."""
    keys = events.select(*ABSENCE_LINE_KEY).where(
        F.col("source_file").isNotNull() & F.col("sheet_row").isNotNull()
    )
    return keys.groupBy(*ABSENCE_LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def distinct_employees_approx(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct badges per month (HyperLogLog++), over kept lines.

    A distinct count does not change when a line is counted twice, so this
    skips the de-duplication shuffle; only the sketch is shuffled.
    """
    lines = parsed_lines(events).where(has_keys())
    return lines.groupBy(year_month("work_date").alias("year_month")).agg(
        F.approx_count_distinct("badge", relative_sd).alias("employees")
    )


def daily_rate_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily rates per month.

    ``percentile_approx`` keeps a bounded quantile sketch per month (merged
    map-side), and returns values that occur in the data.
    """
    d = daily(lines)
    q = F.percentile_approx("absence_pct", [0.5, 0.9], accuracy)
    return d.groupBy("year_month").agg(q.alias("_q")).select(
        "year_month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
