"""Streaming turnover: monthly hires, exits and headcount kept current as spell rows arrive.

Every spell row counts (no de-duplication). Each row becomes at most four month
events (see :mod:`workforce.operators.turnover`), which Spark's streaming
aggregation sums per month; its state is one row per calendar month. Each
micro-batch rewrites the whole, calendar-bounded event table (complete mode),
so a replay is harmless. A late row changes the events of its own months, and
the running headcount of every later month follows when the measures are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from workforce.operators.turnover import counted_spells, measures_from_events, month_events, month_range, typed_spells
from workforce.schemas import EMPLOYMENT_SPELLS
from workforce.sources.versions import VersionedTables
from workforce.streaming.common import overwrite_sink, parquet_stream, start


def event_stream(spells: DataFrame) -> DataFrame:
    """Month events summed per month over the stream so far."""
    typed = counted_spells(typed_spells(spells))
    return month_events(typed)


def start_monthly(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    src = parquet_stream(spark, landing_dir, EMPLOYMENT_SPELLS, max_files_per_trigger)
    return start(event_stream(src), overwrite_sink(f"{root}/month_events"), f"{root}/checkpoint", "complete")


def read_monthly(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """Measures for months ``first``..``last`` (``YYYY-MM``) from the stored events."""
    events = VersionedTables(spark, f"{root}/month_events").read("rows")
    out = measures_from_events(events, month_range(spark, first, last))
    return out.select("year_month", "hires", "exits", "active", "turnover_pct")
