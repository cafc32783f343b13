"""Skills-matrix reports over ``skill_ratings``, ``staff`` and ``job_roles`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import skills as ops
from workforce.session import new_run_dir
from workforce.sources import read_table

# The "matrix as it stood" report looks at this instant.
MATRIX_AS_OF = "2023-01-01 00:00:00"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "skill_ratings"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "job_roles"),
    )


def _records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ratings, staff, roles = _tables(spark, data_dir)
    return ops.records(ratings, staff, roles), roles


def skill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of a known employee in a known role, with the staff name and role name."""
    recs, _ = _records(spark, data_dir)
    return recs.select("rating_id", "employee_id", "name", "role", "level", "rated_at")


def skill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's records numbered oldest first (rating time, then rating id)."""
    recs, _ = _records(spark, data_dir)
    return ops.history(recs).select("employee_id", "position", "rating_id", "role", "level", "rated_at")


def skill_current_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and time of each (employee, role)'s newest record (highest rating id)."""
    recs, _ = _records(spark, data_dir)
    return ops.current_levels(recs).select("employee_id", "role_id", "role", "level", "rated_at")


def skill_first_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest recorded level per rated employee and every role, 0 where unrated."""
    recs, roles = _records(spark, data_dir)
    first = ops.first_levels(recs).select("employee_id", "name", "role_id", "level")
    return ops.grid(first, roles).select("employee_id", "role_id", "role", F.col("level").alias("first_level"))


def skill_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated employee against every role with the current level, 0 where unrated."""
    recs, roles = _records(spark, data_dir)
    return ops.matrix_long(recs, roles)


def skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix: one row per rated employee, one level column per role name in catalog order."""
    recs, roles = _records(spark, data_dir)
    return ops.matrix_wide(recs, roles)


def skill_matrix_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix melted back to one row per employee and role (equals the long matrix)."""
    recs, roles = _records(spark, data_dir)
    return ops.matrix_unpivot(ops.matrix_wide(recs, roles))


def skill_matrix_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long matrix as it stood before 2023-01-01, from the records rated before then."""
    recs, roles = _records(spark, data_dir)
    return ops.matrix_long(ops.as_of(recs, MATRIX_AS_OF), roles)


def skill_daily_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last level per employee, role and day (same-second ties go to the higher rating id)."""
    recs, _ = _records(spark, data_dir)
    return ops.daily_last(recs).select("employee_id", "role", "rated_on", "level", "day_text")


def skill_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily levels with a missing level carried forward within each employee and role."""
    recs, _ = _records(spark, data_dir)
    return ops.forward_fill(ops.daily_last(recs)).select("employee_id", "role", "rated_on", "level")


def employee_id_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated name resolved to the employee of its oldest record."""
    recs, _ = _records(spark, data_dir)
    return ops.id_by_name(recs)


def skill_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rated name, the daily levels of the employee it resolves to, numbered by day then role."""
    recs, _ = _records(spark, data_dir)
    return ops.timeline(recs).select("name", "employee_id", "position", "role", "rated_on", "level", "day_text")


def skill_evolution_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each role's skill base develops: rated employees and their average level at every month's end."""
    recs, _ = _records(spark, data_dir)
    return ops.evolution(recs)


def skill_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose level differs from the previous record of the same employee and role."""
    recs, _ = _records(spark, data_dir)
    return ops.level_changes(recs)


def skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows per name (namesakes together), numbered strongest level first."""
    recs, roles = _records(spark, data_dir)
    return ops.profile(ops.matrix_long(recs, roles)).select("name", "position", "employee_id", "role", "level")


def skill_matrix_for_roles(spark: SparkSession, data_dir: str, roles: list[str] | None = None) -> DataFrame:
    """Current levels of every rated employee in the chosen roles (exact names; ``None`` for all), 0 where unrated.

    Employees rated only in other roles appear too. A name that is not in the
    catalog gives no rows.
    """
    recs, catalog = _records(spark, data_dir)
    levels = ops.current_levels(recs).select("employee_id", "name", "role_id", "level")
    return ops.grid(levels, ops.filter_roles(catalog, roles)).select("role", "employee_id", "name", "level")


def skill_profile_for_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """All roles of the employees with exactly this name, numbered strongest first.

    Without a name, the first rated one in code point order is shown.
    """
    recs, roles = _records(spark, data_dir)
    if name is None:
        name = recs.agg(F.min("name")).first()[0]
    chosen = recs.limit(0) if name is None else ops.filter_name(recs, name)
    return ops.profile(ops.matrix_long(chosen, roles)).select("position", "employee_id", "name", "role", "level")


def role_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows per role, numbered by employee name."""
    recs, roles = _records(spark, data_dir)
    return ops.roster(ops.matrix_long(recs, roles)).select("role", "position", "employee_id", "name", "level")


def role_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rated employees at each level of each role."""
    recs, roles = _records(spark, data_dir)
    return ops.level_counts(ops.matrix_long(recs, roles))


def rated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff members with at least one record."""
    ratings, staff, roles = _tables(spark, data_dir)
    return ops.rated_employees(ratings, staff, roles)


def rated_employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names of rated employees, numbered in code point order."""
    ratings, staff, roles = _tables(spark, data_dir)
    return ops.names_in_order(ops.rated_employees(ratings, staff, roles))


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated employees numbered by name ignoring case, with ``id - name`` labels."""
    ratings, staff, roles = _tables(spark, data_dir)
    return ops.directory(ops.rated_employees(ratings, staff, roles))


def staff_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff members with no record, who therefore never appear in the matrix."""
    ratings, staff, roles = _tables(spark, data_dir)
    return ops.unrated_staff(ratings, staff, roles)


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by two or more staff rows, with the number of ids and the smallest id."""
    return ops.namesakes(read_table(spark, data_dir, "staff"))


def role_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role catalog numbered by role id."""
    return ops.catalog_in_order(read_table(spark, data_dir, "job_roles"))


def matrix_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roles shown in the matrix: the whole catalog once anyone has a record."""
    recs, roles = _records(spark, data_dir)
    return ops.shown_roles(recs, roles)


# --- jobs that write -----------------------------------------------------------------------------


def run_skill_matrix_report(spark: SparkSession, ratings: DataFrame, staff: DataFrame, roles: DataFrame, root: str) -> DataFrame:
    """Store the long and wide matrices under ``root``; returns the stored long matrix.

    Fails before writing when role names collide (ignoring case) with each
    other or with the key columns. Writes nothing when there is no record.
    """
    ops.check_matrix_columns([name for _, name in ops.role_list(roles)])
    recs = ops.records(ratings, staff, roles)
    long_path, wide_path = f"{root}/matrix_long", f"{root}/matrix_wide"
    if recs.isEmpty():
        return ops.matrix_long(recs, roles).limit(0)
    ops.matrix_long(recs, roles).write.mode("errorifexists").parquet(long_path)
    ops.matrix_wide(recs, roles).write.mode("errorifexists").parquet(wide_path)
    return spark.read.parquet(long_path)


def skill_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the skills-matrix job into a fresh folder and returns the stored long matrix."""
    ratings, staff, roles = _tables(spark, data_dir)
    return run_skill_matrix_report(spark, ratings, staff, roles, new_run_dir(spark, "skill_matrix_report"))
