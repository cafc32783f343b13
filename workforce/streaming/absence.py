"""Streaming absence reports: monthly totals and the daily table, kept current as lines arrive.

Lines arrive in load order; a line may belong to any earlier month (late
corrections), and a line loaded twice arrives as exact copies. A line counts
however late it arrives, and once however often.

Each micro-batch sums its own new lines and adds them to a stored table. The keys
of the lines it counted are stored in the same commit, and later batches look
up those of their own workbooks there. So nothing is held in memory between
batches, and the work for a batch follows from its own lines. A batch that
is replayed after a failure finds its lines counted and adds nothing; the checkpoint
records what was consumed, so a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from workforce.functions import absence_rate
from workforce.operators import absence as ops
from workforce.schemas import ABSENCE_DAY_KEY, ABSENCE_EVENTS, ABSENCE_LINE_KEY
from workforce.sources.keyed import SummedTable
from workforce.sources.tables import ROWS_PER_TASK, tasks_for
from workforce.streaming.common import parquet_stream, start

MONTH_KEY = ["year_month"]
HOURS = ["absent_hours", "base_hours"]


def monthly_hours(lines: DataFrame) -> DataFrame:
    """Hours per month over unique lines."""
    return ops.monthly(ops.kept_lines(lines)).select(*MONTH_KEY, *HOURS)


def daily_hours(lines: DataFrame) -> DataFrame:
    """Hours per (badge, name, section, work_date) over unique lines."""
    tasks = tasks_for(lines, ROWS_PER_TASK // 2)  # each task groups its rows twice
    return ops.daily(ops.lines_by_day(lines, tasks)).select(*ABSENCE_DAY_KEY, *HOURS)


def adding_sink(path: str, keys: Sequence[str], hours: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the ``hours`` of each micro-batch's new lines to the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table = SummedTable(batch.sparkSession, path, keys, ABSENCE_LINE_KEY)
        table.add(hours(table.uncounted(batch)), batch)

    return write


def start_monthly(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<root>/monthly`` current from lines landing in ``landing_dir``."""
    src = parquet_stream(spark, landing_dir, ABSENCE_EVENTS, max_files_per_trigger)
    return start(src, adding_sink(f"{root}/monthly", MONTH_KEY, monthly_hours), f"{root}/checkpoint", "append")


def start_daily(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<root>/daily`` current from lines landing in ``landing_dir``."""
    src = parquet_stream(spark, landing_dir, ABSENCE_EVENTS, max_files_per_trigger)
    return start(src, adding_sink(f"{root}/daily", ABSENCE_DAY_KEY, daily_hours), f"{root}/checkpoint", "append")


def _read(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    hours = SummedTable(spark, path, keys, ABSENCE_LINE_KEY).read()
    return hours.select(*keys, *HOURS, absence_rate(*HOURS).alias("absence_pct"))


def read_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/monthly", MONTH_KEY)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root}/daily", ABSENCE_DAY_KEY)
