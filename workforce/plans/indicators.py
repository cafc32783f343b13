"""Indicators over several tables: one scorecard of absence, headcount and turnover per section and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import absence_rate
from workforce.operators import absence, turnover
from workforce.session import new_run_dir
from workforce.sources import read_table

HOURS = ["absent_hours", "base_hours"]
COUNTS = ["hires", "exits", "active", "turnover_pct"]


def scorecard(events: DataFrame, spells: DataFrame) -> DataFrame:
    """Every section of either table in every month with a kept absence line; measures without data are 0.

    Sections are compared as written, and null is a section of its own. Absence and
    turnover are added up on their own and meet on the grid of sections and
    months by a union and a sum, which also matches null sections.
    """
    typed = turnover.typed_spells(spells)
    hours = absence.section_monthly(absence.kept_lines(events)).select("section", "year_month", *HOURS)
    months = hours.agg(F.collect_set(F.to_date(F.concat("year_month", F.lit("-01"))))).scalar()  # calendar-bounded
    sections = events.select("section").union(typed.select("section")).distinct()
    grid = sections.select("section", F.explode(months).alias("month"))
    moves = turnover.turnover_measures(turnover.counted_spells(typed), grid, by=["section"]).select("section", "year_month", *COUNTS)
    both = moves.unionByName(hours, allowMissingColumns=True).groupBy("section", "year_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in HOURS], *[F.max(c).alias(c) for c in COUNTS]
    )
    return both.select("section", "year_month", *HOURS, absence_rate(*HOURS).alias("absence_pct"), *COUNTS)


def run_section_indicators(spark: SparkSession, events: DataFrame, spells: DataFrame, root: str) -> DataFrame:
    """Store the scorecard below ``root`` and return it; fails before writing when an absence column is missing."""
    path = f"{root}/section_indicators"
    scorecard(absence.check_required_columns(events), spells).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def section_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the indicators job into a fresh folder and returns the stored scorecard per section and month."""
    events, spells = read_table(spark, data_dir, "absence_events"), read_table(spark, data_dir, "employment_spells")
    return run_section_indicators(spark, events, spells, new_run_dir(spark, "section_indicators"))
