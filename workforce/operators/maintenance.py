"""Skills-table maintenance as set-based batch jobs.

The skills tables are an append-only log plus two dimensions. Changes arrive
as request tables (roles to add, change batches, removals) and are applied in
bulk: every function returns new DataFrames; writers store them as new table
versions. Ids are never reused: new ids continue from the highest id ever
seen, numbered over the incoming rows only, in a stated order.

Change batches (``rating_updates``): exact repeated rows count once and each
``batch_id`` is one save. A batch is rejected, first reason wins, when

1. a non-null employee_id is not in staff          -> ``unknown_employee``
2. it has no employee_id and its name is null, empty or differs between rows
                                                   -> ``missing_name``
3. a role is not exactly a catalog role name       -> ``unknown_role``
4. a level is null                                 -> ``null_level``

Levels outside 0-5 are stored as given. A rejected batch writes nothing. An
applied batch without an employee_id creates one new staff member.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions import cut_to_second
from workforce.operators.numbering import number_rows
from workforce.operators.skills import checked_roles
from workforce.schemas import LEVEL_MAX, LEVEL_MIN

UPDATE_COLUMNS = ["batch_id", "submitted_at", "employee_id", "name", "role", "level"]


def _max_id(*columns: DataFrame) -> int:
    """Largest value over single-column DataFrames (0 when all are empty); one small aggregate each."""
    best = 0
    for df in columns:
        v = df.agg(F.max(df.columns[0])).first()[0]
        if v is not None and v > best:
            best = v
    return int(best)


# --- roles ---------------------------------------------------------------------------------------


def add_roles(roles: DataFrame, requests: DataFrame, id_floor: int = 0) -> tuple[DataFrame, DataFrame]:
    """New role catalog and the roles it adds.

    Null or empty names are refused; blank or padded names are kept as typed.
    A name already in the catalog, or requested earlier, is skipped (exact
    comparison). New ids continue after the highest role_id (or ``id_floor``,
    the highest id ever issued, if larger), in order of first request time,
    then name.
    """
    valid = requests.where(F.col("role").isNotNull() & (F.col("role") != ""))
    firsts = valid.groupBy("role").agg(F.min("requested_at").alias("first_requested_at"))
    fresh = firsts.join(roles.select("role"), "role", "left_anti")
    start = max(_max_id(roles.select("role_id")), id_floor)
    numbered = number_rows(fresh, [F.col("first_requested_at"), F.col("role")])
    added = numbered.select((F.lit(start) + F.col("position")).cast("long").alias("role_id"), "role")
    catalog = roles.select("role_id", "role").unionByName(added)
    return catalog, added


def resolve_role_ids(updates: DataFrame, roles: DataFrame) -> DataFrame:
    """Each distinct role text of the change requests (null included) with its exact-match id, else null."""
    names = updates.select("role").distinct()
    lookup = roles.groupBy("role").agg(F.min("role_id").alias("role_id"))
    return names.join(checked_roles(lookup), "role", "left")


# --- change batches ------------------------------------------------------------------------------


@dataclass
class BatchOutcome:
    """Result of validating and numbering a set of change batches.

    ``batches``: batch_id, status, reason, employee_id, name, is_new, rows.
    ``ratings``: rating_id, batch_id, employee_id, role_id, level, rated_at (applied batches only).
    ``new_staff``: batch_id, employee_id, name (applied batches that create an employee).
    """

    batches: DataFrame
    ratings: DataFrame
    new_staff: DataFrame


def apply_batches(
    updates: DataFrame,
    staff: DataFrame,
    ratings: DataFrame,
    roles: DataFrame,
    employee_id_floor: int = 0,
    rating_id_floor: int = 0,
) -> BatchOutcome:
    """Validate change batches, assign new employee and rating ids, and build the rows to append.

    New ids continue after the highest id in the tables, or after the floors
    (the highest ids ever issued, kept by the caller) when those are larger,
    so ids of removed rows are never reused.
    """
    rows = updates.select(*UPDATE_COLUMNS).distinct()
    known = staff.select("employee_id").distinct().withColumn("_known", F.lit(True))
    lookup = roles.groupBy("role").agg(F.min("role_id").alias("role_id"))
    rows = rows.join(known, "employee_id", "left").join(checked_roles(lookup), "role", "left")

    per_batch = rows.groupBy("batch_id").agg(
        F.count("employee_id").alias("_ids"),
        F.max("employee_id").alias("employee_id"),
        F.max(F.col("employee_id").isNotNull() & F.col("_known").isNull()).alias("_unknown"),
        F.max(F.col("name").isNull() | (F.col("name") == "")).alias("_blank_name"),
        F.countDistinct("name").alias("_names"),
        F.min("name").alias("name"),
        F.max(F.col("role_id").isNull()).alias("_bad_role"),
        F.max(F.col("level").isNull()).alias("_null_level"),
        F.count(F.lit(1)).alias("rows"),
    )
    is_new = F.col("_ids") == 0
    reason = (
        F.when(F.col("_unknown"), F.lit("unknown_employee"))
        .when(is_new & (F.col("_blank_name") | (F.col("_names") > 1)), F.lit("missing_name"))
        .when(F.col("_bad_role"), F.lit("unknown_role"))
        .when(F.col("_null_level"), F.lit("null_level"))
    )
    validated = per_batch.select(
        "batch_id",
        is_new.alias("is_new"),
        reason.alias("reason"),
        "employee_id",
        F.when(is_new, F.col("name")).alias("name"),
        "rows",
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")))

    first_employee = max(_max_id(staff.select("employee_id"), ratings.select("employee_id")), employee_id_floor)
    creating = validated.where((F.col("status") == "applied") & F.col("is_new")).select("batch_id")
    new_ids = number_rows(creating, [F.col("batch_id")]).select(
        "batch_id", (F.lit(first_employee) + F.col("position")).cast("long").alias("_new_id")
    )
    batches = validated.join(new_ids, "batch_id", "left").select(
        "batch_id",
        "status",
        "reason",
        F.coalesce("employee_id", "_new_id").alias("employee_id"),
        "name",
        "is_new",
        "rows",
    )

    applied = batches.where(F.col("status") == "applied").select(
        "batch_id", F.col("employee_id").alias("_target")
    )
    first_rating = max(_max_id(ratings.select("rating_id")), rating_id_floor)
    to_add = rows.join(applied, "batch_id").select(
        "batch_id",
        F.col("_target").alias("employee_id"),
        "role_id",
        "level",
        cut_to_second("submitted_at").alias("rated_at"),
        F.col("employee_id").alias("_given_id"),
        F.col("name").alias("_given_name"),
    )
    numbered = number_rows(
        to_add,
        [F.col(c) for c in ("batch_id", "role_id", "level", "rated_at", "_given_id", "_given_name")],
    )
    new_ratings = numbered.select(
        (F.lit(first_rating) + F.col("position")).cast("long").alias("rating_id"),
        "batch_id",
        "employee_id",
        "role_id",
        "level",
        "rated_at",
    )
    new_staff = batches.where((F.col("status") == "applied") & F.col("is_new")).select(
        "batch_id", "employee_id", "name"
    )
    return BatchOutcome(batches=batches, ratings=new_ratings, new_staff=new_staff)


def batch_log(outcome: BatchOutcome) -> DataFrame:
    """One row per batch: status, reason, affected employee (null for a rejected new one), ratings added."""
    return outcome.batches.select(
        "batch_id",
        "status",
        "reason",
        F.when(F.col("is_new") & (F.col("status") == "rejected"), F.lit(None).cast("long"))
        .otherwise(F.col("employee_id"))
        .alias("employee_id"),
        F.when(F.col("status") == "applied", F.col("rows")).otherwise(F.lit(0)).cast("long").alias("ratings_added"),
    )


# --- removals ------------------------------------------------------------------------------------


def removed_ids(removals: DataFrame) -> DataFrame:
    """The distinct employee ids of the removal requests."""
    return removals.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of other employees than ``ids``."""
    return rows.join(ids, "employee_id", "left_anti").select(*rows.columns)


def removal_report(ids: DataFrame, staff: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per requested id: whether staff has it and how many ratings (orphans included) go with it."""
    found = staff.select("employee_id").distinct().withColumn("found", F.lit(True))
    counts = ratings.select("employee_id").join(ids, "employee_id", "left_semi").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("ratings_removed")
    )
    return ids.join(found, "employee_id", "left").join(counts, "employee_id", "left").select(
        "employee_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("ratings_removed", F.lit(0)).cast("long").alias("ratings_removed"),
    )


# --- audit ---------------------------------------------------------------------------------------


def _violations(table: str, id_col: str, rule: str, condition_rows: DataFrame) -> DataFrame:
    return condition_rows.select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"), F.lit(rule).alias("rule")
    )


def _duplicates(df: DataFrame, table: str, id_col: str, key: str, rule: str) -> DataFrame:
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return _violations(table, id_col, rule, df.join(repeated.select(key), key, "left_semi"))


def _nulls(df: DataFrame, table: str, id_col: str) -> DataFrame:
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return _violations(table, id_col, "null_value", df.where(any_null))


def constraint_violations(roles: DataFrame, staff: DataFrame, ratings: DataFrame) -> DataFrame:
    """Broken declared rules of the skills tables: (table_name, row_id, rule), each once.

    Rules: duplicate_id, null_value, duplicate_role, orphan_employee,
    orphan_role, level_out_of_range. ``row_id`` is the row's first column.
    """
    roles = roles.select("role_id", "role")
    staff = staff.select("employee_id", "name")
    ratings = ratings.select("rating_id", "employee_id", "role_id", "level", "rated_at")
    parts = [
        _duplicates(roles, "job_roles", "role_id", "role_id", "duplicate_id"),
        _nulls(roles, "job_roles", "role_id"),
        _duplicates(roles, "job_roles", "role_id", "role", "duplicate_role"),
        _duplicates(staff, "staff", "employee_id", "employee_id", "duplicate_id"),
        _nulls(staff, "staff", "employee_id"),
        _duplicates(ratings, "skill_ratings", "rating_id", "rating_id", "duplicate_id"),
        _nulls(ratings, "skill_ratings", "rating_id"),
        _violations(
            "skill_ratings", "rating_id", "orphan_employee",
            ratings.where(F.col("employee_id").isNotNull()).join(
                staff.select("employee_id").where(F.col("employee_id").isNotNull()).distinct(),
                "employee_id", "left_anti"),
        ),
        _violations(
            "skill_ratings", "rating_id", "orphan_role",
            ratings.where(F.col("role_id").isNotNull()).join(
                checked_roles(roles.select("role_id").where(F.col("role_id").isNotNull()).distinct()),
                "role_id", "left_anti"),
        ),
        _violations(
            "skill_ratings", "rating_id", "level_out_of_range",
            ratings.where(F.col("level").isNotNull() & ~F.col("level").between(LEVEL_MIN, LEVEL_MAX)),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
