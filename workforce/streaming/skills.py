"""Streaming current skill levels, kept up to date as rating rows arrive.

Ratings arrive in rating_id order and are joined to the static staff and role
tables (stream-static joins; the role catalog is broadcast). Spark's streaming
aggregation keeps, per (employee_id, role_id), the record with the highest
rating_id, so rows arriving out of order still resolve correctly. Changed
pairs are upserted into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.operators.skills import checked_roles
from workforce.schemas import SKILL_RATINGS
from workforce.sources.keyed import KeyedTable
from workforce.streaming.common import parquet_stream, start, upsert_sink

PAIR = ["employee_id", "role_id"]


def current_level_stream(ratings: DataFrame, staff: DataFrame, roles: DataFrame) -> DataFrame:
    recs = ratings.join(staff.select("employee_id").distinct(), "employee_id").join(
        checked_roles(roles.select("role_id").distinct()), "role_id"
    )
    cur = recs.groupBy("employee_id", "role_id").agg(
        F.max_by("level", "rating_id").alias("level"),
        F.max_by("rated_at", "rating_id").alias("rated_at"),
        F.max("rating_id").alias("rating_id"),
    )
    return cur.select(
        "employee_id",
        "role_id",
        "level",
        "rated_at",
        "rating_id",
    )


def start_current_levels(
    spark: SparkSession,
    landing_dir: str,
    staff: DataFrame,
    roles: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = parquet_stream(spark, landing_dir, SKILL_RATINGS, max_files_per_trigger)
    sink = upsert_sink(f"{root}/current_levels", PAIR)
    return start(current_level_stream(src, staff, roles), sink, f"{root}/checkpoint", "update")


def read_current_levels(spark: SparkSession, root: str) -> DataFrame:
    return KeyedTable(spark, f"{root}/current_levels", PAIR).read().select("employee_id", "role_id", "level", "rated_at")
