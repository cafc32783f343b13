"""Turnover reports over the ``employment_spells`` table of a data folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import turnover as ops
from workforce.session import new_run_dir
from workforce.sources import read_table
from workforce.sources.ingest import SpellStore

SPELLS = "employment_spells"

# Headcount history window.
HEADCOUNT_FIRST_MONTH = "1995-01"
HEADCOUNT_LAST_MONTH = "2024-06"


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_spells(read_table(spark, data_dir, SPELLS))


def _reporting_months(typed: DataFrame, as_of: dt.date | None) -> DataFrame:
    """First days of the months of all years present, up to the month of ``as_of`` (today, unless given)."""
    as_of = as_of or dt.date.today()
    months = ops.reporting_months(ops.years_present(typed), as_of.year, as_of.month)
    return ops.month_starts(months.where(F.col("year") <= as_of.year))


def turnover_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years of every readable hire and exit, over all rows (the year picker's options)."""
    return ops.years_present(_typed(spark, data_dir))


def turnover_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest hire or exit year, the default reporting year."""
    return ops.latest_year(_typed(spark, data_dir))


def turnover_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sections over all rows, null included (the section picker's options)."""
    return read_table(spark, data_dir, SPELLS, ["section"]).distinct()


def reporting_months(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Reportable (year, month) pairs: whole years before the year of ``as_of`` (today, unless given), then months up to its month."""
    as_of = as_of or dt.date.today()
    return ops.reporting_months(ops.years_present(_typed(spark, data_dir)), as_of.year, as_of.month)


def turnover_monthly(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every reporting month of every year present up to the month of ``as_of``, all sections pooled."""
    typed = _typed(spark, data_dir)
    out = ops.turnover_measures(ops.counted_spells(typed), _reporting_months(typed, as_of))
    return out.select("year_month", "hires", "exits", "active", "turnover_pct")


def turnover_monthly_by_section(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The same months for each section alone (null is its own section)."""
    typed = _typed(spark, data_dir)
    months = _reporting_months(typed, as_of).agg(F.collect_set("month")).scalar()  # calendar-bounded
    grid = typed.select("section").distinct().select("section", F.explode(months).alias("month"))
    out = ops.turnover_measures(ops.counted_spells(typed), grid, by=["section"])
    return out.select("section", "year_month", "hires", "exits", "active", "turnover_pct")


def turnover_for_sections(
    spark: SparkSession, data_dir: str, sections: Sequence[str | None] | None = None, year: int | None = None,
    months: Sequence[int] = tuple(range(1, 13)),
) -> DataFrame:
    """Chosen months of a year (the latest, unless given) for chosen sections taken together.

    ``None`` among the sections is the null section; without ``sections`` all count.
    """
    typed = _typed(spark, data_dir)
    year = year or ops.latest_year(typed).first()["year"]
    chosen = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("m"))
    chosen = chosen.select(F.make_date(F.lit(year), "m", F.lit(1)).alias("month")).where("month is not null").distinct()
    out = ops.turnover_measures(ops.filter_sections(ops.counted_spells(typed), sections), chosen)
    return out.select("year_month", "hires", "exits", "active", "turnover_pct")


def turnover_retention(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each year's hires still employed after one year, two years and so on, as known on ``as_of`` (today, unless given)."""
    return ops.retention(ops.counted_spells(_typed(spark, data_dir)), as_of or dt.date.today())


def turnover_exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per year and exit reason, after the turnover exclusions (why people leave, year by year)."""
    return ops.exit_reasons(ops.counted_spells(_typed(spark, data_dir)))


def headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing headcount for every month from January 1995 to June 2024."""
    typed = _typed(spark, data_dir)
    months = ops.month_range(spark, HEADCOUNT_FIRST_MONTH, HEADCOUNT_LAST_MONTH)
    return ops.turnover_measures(ops.counted_spells(typed), months).select("year_month", "active")


def turnover_series(
    spark: SparkSession, data_dir: str, year: int, months: Sequence[int], sections: Sequence[str | None] | None = None
) -> DataFrame:
    """Measures for the months of one year in the order given, with labels and positions; for all or chosen sections."""
    typed = _typed(spark, data_dir)
    chosen = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(m) for m in months])).alias("_pos", "_m")
    ).select((F.col("_pos") + 1).cast("int").alias("position"), F.make_date(F.lit(year), "_m", F.lit(1)).alias("month"))
    spells = ops.filter_sections(ops.counted_spells(typed), sections)
    measures = ops.turnover_measures(spells, chosen.select("month"))
    out = chosen.join(measures, "month")
    return ops.with_labels(out).select("position", "month_label", "hires", "exits", "active", "turnover_pct")


def employment_periods(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per badge: distinct spells, rehires and distinct days employed across overlapping spells; open ones run to ``as_of``."""
    return ops.employment_periods(read_table(spark, data_dir, SPELLS), (as_of or dt.date.today()).isoformat())


# --- jobs that write -----------------------------------------------------------------------------


def run_turnover_report(spark: SparkSession, spells: DataFrame, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly measures of the latest year (up to the month of ``as_of``), with labels, stored under ``root``."""
    as_of = as_of or dt.date.today()
    typed = ops.typed_spells(spells)
    year = ops.latest_year(typed).first()["year"]
    path = f"{root}/turnover_monthly"
    if year is None:
        months = spark.range(0).select(F.lit(None).cast("date").alias("month"))
    else:
        last = 12 if year < as_of.year else as_of.month
        months = ops.month_range(spark, f"{year:04d}-01", f"{year:04d}-{last:02d}")
    out = ops.with_labels(ops.turnover_measures(ops.counted_spells(typed), months))
    out.select(
        "year_month", "month_label", "hires", "exits", "active", "turnover_pct", "turnover_pct_text"
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def turnover_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Runs the turnover job into a fresh folder and returns the stored monthly series of the latest year."""
    return run_turnover_report(spark, read_table(spark, data_dir, SPELLS), new_run_dir(spark, "turnover_report"), as_of)


def spells_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spell rows (every row kept, ``date_ok`` flags unreadable dates) after a load into a fresh store."""
    store = SpellStore(spark, new_run_dir(spark, "spells_ingest"))
    store.load(read_table(spark, data_dir, SPELLS))
    return store.rows().select(
        "badge", "name", "section", "status", "exit_reason", "hired_at", "exited_at", "loaded_at", "date_ok"
    )
