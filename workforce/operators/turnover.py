"""Turnover: hires, exits, closing headcount and rate per month from employment spells.

A spell is one row of the HR export. Rows are counted, not people, and every
row counts, repeats included. Hire and exit instants are parsed from text;
unreadable values are null.

For month [s, n):

* hires  = spells hired in [s, n); exits = spells that exited in [s, n);
* active = spells with a non-null hire <= n and (no exit, or exit >= n): the
  closing headcount tested at 00:00 on the first day of the next month, so a
  hire or exit at exactly that instant is active in the earlier month;
* rate   = (hires + exits) / 2 / active * 100, 0 when nobody is active.

Instead of testing every spell against every month (a range join costing
spells x months), each spell becomes at most four month events: its hire, its
exit, a +1 when it becomes active and a -1 when it stops. Events are summed per
month with map-side partial aggregation, and the headcount of a month is the
running sum of the +1/-1 deltas up to it. The running window sees one row per
calendar month (per group), a calendar-bounded size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import month_bounds, month_label, parse_instant, percent_text, turnover_rate, year_month
from workforce.schemas import TURNOVER_EXCLUDED_EXIT_REASON, TURNOVER_EXCLUDED_STATUS

SPELL_TEXT_COLUMNS = ["badge", "name", "section", "status", "exit_reason"]


def typed_spells(spells: DataFrame) -> DataFrame:
    """Spells with parsed instants and ``date_ok`` (false when a present date text did not parse)."""
    hired = parse_instant("hired_at")
    exited = parse_instant("exited_at")
    bad = (F.col("hired_at").isNotNull() & hired.isNull()) | (F.col("exited_at").isNotNull() & exited.isNull())
    return spells.select(
        *SPELL_TEXT_COLUMNS,
        hired.alias("hired_at"),
        exited.alias("exited_at"),
        "loaded_at",
        (~bad).alias("date_ok"),
    )


def counted_spells(spells: DataFrame) -> DataFrame:
    """Drop inactive records (status ``I``) and internship ends; null status or reason is kept."""
    return spells.where(
        ~F.col("status").eqNullSafe(F.lit(TURNOVER_EXCLUDED_STATUS))
        & ~F.col("exit_reason").eqNullSafe(F.lit(TURNOVER_EXCLUDED_EXIT_REASON))
    )


def filter_sections(spells: DataFrame, sections: Sequence[str | None] | None) -> DataFrame:
    """Keep the chosen sections; ``None`` in the list selects the null section. ``None`` keeps all."""
    if sections is None:
        return spells
    named = [s for s in sections if s is not None]
    keep = F.col("section").isin(named) if named else F.lit(False)
    if any(s is None for s in sections):
        keep = keep | F.col("section").isNull()
    return spells.where(keep)


def hired_in(start: Column, next_start: Column) -> Column:
    """The spell's hire falls in the month [start, next_start)."""
    return (F.col("hired_at") >= start) & (F.col("hired_at") < next_start)


def exited_in(start: Column, next_start: Column) -> Column:
    """The spell's exit falls in the month [start, next_start)."""
    return (F.col("exited_at") >= start) & (F.col("exited_at") < next_start)


def active_at(next_start: Column) -> Column:
    """The spell counts in the closing headcount taken at ``next_start`` (both ends inclusive)."""
    return (F.col("hired_at") <= next_start) & (F.col("exited_at").isNull() | (F.col("exited_at") >= next_start))


def measures_for_month(spells: DataFrame, year: int, month: int) -> DataFrame:
    """One month's measures by the literal predicates: one filtered aggregate, for single-month lookups."""
    start, nxt = month_bounds(year, month)
    out = spells.agg(
        F.count(F.when(hired_in(start, nxt), 1)).alias("hires"),
        F.count(F.when(exited_in(start, nxt), 1)).alias("exits"),
        F.count(F.when(active_at(nxt), 1)).alias("active"),
    )
    return out.withColumn("turnover_pct", turnover_rate("hires", "exits", "active"))


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def month_events(spells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, month): hires, exits and the headcount delta starting that month."""
    hire_month = _month(F.col("hired_at"))
    exit_month = _month(F.col("exited_at"))
    # Active from the month whose next-month start is at or after the hire: a hire
    # at exactly 00:00 on the 1st is already active at the end of the month before.
    at_month_start = F.col("hired_at") == F.to_timestamp_ntz(hire_month)
    first = F.when(at_month_start, F.add_months(hire_month, -1)).otherwise(hire_month)
    # Active up to the month before the exit month.
    opens = first.isNotNull() & (exit_month.isNull() | (exit_month > first))
    events = F.array(
        F.struct(hire_month.alias("month"), F.lit(1).alias("hires"), F.lit(0).alias("exits"), F.lit(0).alias("delta")),
        F.struct(exit_month.alias("month"), F.lit(0).alias("hires"), F.lit(1).alias("exits"), F.lit(0).alias("delta")),
        F.struct(F.when(opens, first).alias("month"), F.lit(0).alias("hires"), F.lit(0).alias("exits"), F.lit(1).alias("delta")),
        F.struct(
            F.when(opens & exit_month.isNotNull(), exit_month).alias("month"),
            F.lit(0).alias("hires"),
            F.lit(0).alias("exits"),
            F.lit(-1).alias("delta"),
        ),
    )
    exploded = spells.select(*by, F.inline(events)).where(F.col("month").isNotNull())
    return exploded.groupBy(*by, "month").agg(
        F.sum("hires").cast("long").alias("hires"),
        F.sum("exits").cast("long").alias("exits"),
        F.sum("delta").cast("long").alias("delta"),
    )


def measures_from_events(events: DataFrame, months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn summed month events into measures for the requested (group, month) rows.

    ``months`` has the ``by`` columns and ``month`` (first day, DATE). Requested
    months with no event still get a row. The running sum covers every earlier
    event month before the requested ones are kept.
    """
    zeros = months.select(
        *by, "month", F.lit(0).cast("long").alias("hires"), F.lit(0).cast("long").alias("exits"),
        F.lit(0).cast("long").alias("delta"), F.lit(True).alias("_wanted")
    )
    allrows = events.withColumn("_wanted", F.lit(False)).unionByName(zeros)
    per_month = allrows.groupBy(*by, "month").agg(
        F.sum("hires").alias("hires"),
        F.sum("exits").alias("exits"),
        F.sum("delta").alias("delta"),
        F.max("_wanted").alias("_wanted"),
    )
    upto = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_month.withColumn("active", F.sum("delta").over(upto).cast("long"))
    return running.where("_wanted").select(
        *by,
        "month",
        year_month("month").alias("year_month"),
        "hires",
        "exits",
        "active",
        turnover_rate("hires", "exits", "active").alias("turnover_pct"),
    )


def turnover_measures(spells: DataFrame, months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measures per requested month (and group) from counted spells."""
    return measures_from_events(month_events(spells, by), months, by)


def retention(counted: DataFrame, as_of: dt.date) -> DataFrame:
    """Per hire year and number of years: the hires, and those still employed after that many years.

    A spell's completed years are counted once; those who reached an anniversary are the sum over
    this and all later ones, in a window over calendar years. A 29 February counts as the
    28th in other years. Only anniversaries that all hires of a year reached by ``as_of`` are shown.
    An exit before the hire never remains.
    """
    last = (as_of + dt.timedelta(days=1)).year - 1
    begun = F.year("exited_at") - F.year("hired_at")
    reached = F.col("exited_at") >= F.col("hired_at") + F.make_ym_interval(begun)
    years = F.lit(last) - F.year("hired_at")
    completed = F.when(F.col("exited_at").isNull(), years).otherwise(F.least(begun - F.when(reached, 0).otherwise(1), years))
    spells = counted.where(F.year("hired_at") < last).select(
        F.year("hired_at").alias("hire_year"), F.greatest(completed, F.lit(0)).alias("years")
    )
    ended = spells.groupBy("hire_year", "years").agg(F.count(F.lit(1)).alias("n"))
    steps = ended.select("hire_year").distinct().select("hire_year", F.explode(F.sequence(F.lit(1), F.lit(last) - F.col("hire_year"))).alias("years"))
    all_steps = ended.unionByName(steps.withColumn("n", F.lit(0).cast("long"))).groupBy("hire_year", "years").agg(F.sum("n").alias("n"))
    hires = Window.partitionBy("hire_year")
    later = hires.orderBy(F.desc("years"))
    out = all_steps.select("hire_year", "years", F.sum("n").over(hires).alias("hires"), F.sum("n").over(later).alias("remaining"))
    return out.where("years > 0").withColumn("retention_pct", F.col("remaining") / F.col("hires") * 100)


def exit_reasons(counted: DataFrame) -> DataFrame:
    """Exits per (year of exit, exit reason as written), over counted spells with a readable exit."""
    exits = counted.where(F.col("exited_at").isNotNull())
    return exits.groupBy(F.year("exited_at").cast("int").alias("year"), "exit_reason").agg(
        F.count(F.lit(1)).alias("exits")
    )


def years_present(typed: DataFrame) -> DataFrame:
    """Distinct non-null years of every parsed hire and exit instant."""
    years = typed.select(F.explode(F.array(F.year("hired_at"), F.year("exited_at"))).alias("year"))
    return years.where(F.col("year").isNotNull()).distinct().select(F.col("year").cast("int").alias("year"))


def latest_year(typed: DataFrame) -> DataFrame:
    """Exactly one row: the largest hire or exit year, null when there is none."""
    return typed.agg(F.greatest(F.max(F.year("hired_at")), F.max(F.year("exited_at"))).cast("int").alias("year"))


def reporting_months(years: DataFrame, as_of_year: int, as_of_month: int) -> DataFrame:
    """(year, month) pairs: 1-12 for years before ``as_of``'s year, else 1 to ``as_of``'s month."""
    last = F.when(F.col("year") < F.lit(as_of_year), F.lit(12)).otherwise(F.lit(as_of_month))
    return years.select("year", F.explode(F.sequence(F.lit(1), last)).alias("month")).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    )


def month_starts(year_months: DataFrame) -> DataFrame:
    """``month`` (first day) from (year, month) rows."""
    return year_months.select(F.make_date("year", "month", F.lit(1)).alias("month"))


def month_range(spark, first: str, last: str) -> DataFrame:
    """Months from ``first`` to ``last`` (``YYYY-MM``), inclusive, as first days."""
    seq = F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(seq).alias("month"))


def with_labels(measures: DataFrame) -> DataFrame:
    """Add ``month_label`` (``Jan 2024``) and ``turnover_pct_text`` (``12.50%``)."""
    return measures.withColumn("month_label", month_label("month")).withColumn(
        "turnover_pct_text", percent_text("turnover_pct")
    )


def employment_periods(spells: DataFrame, open_until: str) -> DataFrame:
    """Per badge: distinct spells, rehires and distinct calendar days employed.

    Exact repeats of a raw row count once. A spell covers its hire date to its exit date
    inclusive, or to ``open_until`` when it has no exit; one with no hire, or
    ending before it starts, covers nothing. Overlapping spells are merged
    (gaps and islands over each badge's own spells) so no day counts twice.
    """
    spells = typed_spells(spells.distinct())
    start = F.to_date("hired_at")
    end = F.coalesce(F.to_date("exited_at"), F.to_date(F.lit(open_until)))
    covers = F.col("hired_at").isNotNull() & (
        F.col("exited_at").isNull() | (F.col("exited_at") >= F.col("hired_at"))
    ) & (end >= start)
    iv = spells.select("badge", F.when(covers, start).alias("s"), F.when(covers, end).alias("e"))
    w = Window.partitionBy("badge").orderBy(F.col("s").asc_nulls_last(), "e")
    prior_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = iv.withColumn("_new", F.when(F.col("s").isNull(), 0).when(
        prior_end.isNull() | (F.col("s") > prior_end), 1).otherwise(0))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = marked.groupBy("badge", "_island").agg(
        F.count(F.lit(1)).alias("_spells"),
        F.min("s").alias("_s"),
        F.max("e").alias("_e"),
    )
    return islands.groupBy("badge").agg(
        F.sum("_spells").cast("long").alias("spells"),
        F.coalesce(F.sum(F.datediff("_e", "_s") + F.lit(1)), F.lit(0)).cast("long").alias("days_employed"),
    ).select("badge", "spells", (F.col("spells") - 1).alias("rehires"), "days_employed")
