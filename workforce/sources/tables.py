"""Reading the workforce tables and writing job outputs.

Tables are Parquet, one folder or file per table below a data folder. Reads
select only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Rows that one task groups after a narrow scan was spread.
ROWS_PER_TASK = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; optionally only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder written by a job, or ``None`` when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def tasks_for(df: DataFrame, rows_per_task: int | None = None) -> int:
    """How many tasks to spread the rows of a scan over: the whole cluster, at most about ``rows_per_task`` (if not given, ``ROWS_PER_TASK``) rows to a task.

    Rows are counted from the file footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / (rows_per_task or ROWS_PER_TASK)))


def spread_narrow_input(df: DataFrame, keys: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Hash-spread a scan that yields too few partitions for the cluster or for its rows.

    A table stored as one file with one row group is read by a single
    task, so everything up to the first shuffle would run on one core, and a
    well compressed file can hold more rows than a task can group in memory. Such
    inputs are spread over ``tasks`` (if not given, :func:`tasks_for`) by ``keys`` when the next step groups on them (so that step needs no
    second shuffle). Inputs that already scan in enough partitions are returned
    unchanged.
    """
    target = tasks or tasks_for(df)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
