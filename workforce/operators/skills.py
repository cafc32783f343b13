"""Skills matrix: current levels, the employee x role grid, its wide form and timelines.

A *record* is a rating whose employee is in ``staff`` and whose role is in
``job_roles``, carrying the staff name and the role name; other ratings
(orphans) are ignored. Ratings are an append-only log, so the *current* level
of an (employee, role) pair is that of its record with the highest
``rating_id``.

The role catalog is a small dimension of fixed size. It is broadcast after its
size is checked, and joined like any other table beyond that. Its rows are brought to the
driver only to name the columns of the wide matrix, which refuses a catalog
larger than :data:`MAX_ROLES`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import day_text, staff_label
from workforce.operators.numbering import number_rows

# Largest role catalog that is broadcast, and that the wide matrix takes as columns.
MAX_ROLES = 10_000
# Roles of the grid that are laid out together.
BLOCK_ROLES = 2_000
# Key columns of the wide matrix; role names may not collide with them.
MATRIX_KEY_COLUMNS = ("employee_id", "name")


def checked_roles(roles: DataFrame) -> DataFrame:
    """The role catalog, broadcast-hinted once its size is known to be small.

    A catalog above :data:`MAX_ROLES` rows is joined without the hint, so the
    planner picks a shuffle join.
    """
    n = roles.count()
    return F.broadcast(roles) if n <= MAX_ROLES else roles


def role_list(roles: DataFrame) -> list[tuple[int, str]]:
    """(role_id, role) of the whole catalog in id order; refuses an oversized catalog."""
    rows = roles.select("role_id", "role").orderBy("role_id").limit(MAX_ROLES + 1).collect()
    if len(rows) > MAX_ROLES:
        raise ValueError(f"role catalog exceeds {MAX_ROLES} roles")
    return [(r["role_id"], r["role"]) for r in rows]


def records(ratings: DataFrame, staff: DataFrame, roles: DataFrame) -> DataFrame:
    """Ratings of known employees in known roles, with staff name and role name."""
    r = ratings.select("rating_id", "employee_id", "role_id", "level", "rated_at")
    return r.join(staff.select("employee_id", "name"), "employee_id").join(
        checked_roles(roles.select("role_id", "role")), "role_id"
    )


def current_levels(recs: DataFrame) -> DataFrame:
    """Per (employee_id, role_id): level and rated_at of the record with the highest rating_id."""
    # rating_id is unique, so each max_by picks from the same record; fixed-width
    # values keep this a hash aggregation (a struct value would force sorting).
    return recs.groupBy("employee_id", "name", "role_id", "role").agg(
        F.max_by("level", "rating_id").alias("level"),
        F.max_by("rated_at", "rating_id").alias("rated_at"),
        F.max("rating_id").alias("rating_id"),
    )


def first_levels(recs: DataFrame) -> DataFrame:
    """Per (employee_id, role_id): the level of the record with the lowest rating_id."""
    return recs.groupBy("employee_id", "name", "role_id", "role").agg(
        F.min_by("level", "rating_id").alias("level")
    )


def grid(levels: DataFrame, roles: DataFrame, value: str = "level") -> DataFrame:
    """Every employee present in ``levels`` against every catalog role; 0 where unrated.

    The catalog is laid out in blocks of up to about :data:`BLOCK_ROLES` roles. Each employee's
    levels are gathered into a map (at most one entry per role), which meets
    every block once: no cross join, and no join back to the levels.
    """
    size = roles.count()
    blocks = size // BLOCK_ROLES + 1

    def block(role_id: Column) -> Column:
        return F.pmod(role_id, F.lit(blocks))

    catalog = roles.groupBy(block(F.col("role_id")).alias("_block")).agg(F.collect_list(F.struct("role_id", "role")).alias("_roles"))
    per_employee = levels.groupBy("employee_id", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("role_id", value))).alias("_levels")
    )
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    spread = per_employee.select("employee_id", "name", "_levels", F.explode(numbers).alias("_block"))
    if blocks > 1:
        spread = spread.withColumn("_levels", F.map_filter("_levels", lambda role_id, _: block(role_id) == F.col("_block")))
    cells = spread.join(F.broadcast(catalog) if size <= MAX_ROLES else catalog, "_block").select(
        "employee_id", "name", "_levels", F.inline("_roles")
    )
    return cells.select(
        "employee_id",
        "name",
        "role_id",
        "role",
        F.coalesce(F.element_at("_levels", F.col("role_id")), F.lit(0)).cast("int").alias(value),
    )


def matrix_long(recs: DataFrame, roles: DataFrame) -> DataFrame:
    """The long skills matrix: rated employees x all roles with the current level, 0 where unrated."""
    return grid(current_levels(recs).select("employee_id", "name", "role_id", "level"), roles)


def check_matrix_columns(role_names: list[str]) -> None:
    """Refuse role names that collide, ignoring case, with a key column or with each other."""
    seen: dict[str, str] = {k.lower(): k for k in MATRIX_KEY_COLUMNS}
    clashes = []
    for name in role_names:
        k = name.lower()
        if k in seen:
            clashes.append((seen[k], name))
        else:
            seen[k] = name
    if clashes:
        text = ", ".join(f"{a!r}/{b!r}" for a, b in clashes)
        raise ValueError(f"role names collide with matrix columns (ignoring case): {text}")


def matrix_wide(recs: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per rated employee, one level column per role name (catalog order), 0 where unrated."""
    catalog = role_list(roles)
    check_matrix_columns([n for _, n in catalog])
    ids = [i for i, _ in catalog]
    cur = current_levels(recs).select("employee_id", "name", "role_id", "level")
    wide = cur.groupBy("employee_id", "name").pivot("role_id", ids).agg(F.first("level"))
    return wide.select(
        "employee_id",
        "name",
        *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("int").alias(n) for i, n in catalog],
    )


def matrix_unpivot(wide: DataFrame) -> DataFrame:
    """Melt a wide matrix back to (employee_id, name, role, level)."""
    role_cols = [c for c in wide.columns if c not in MATRIX_KEY_COLUMNS]
    if not role_cols:
        return wide.select(*MATRIX_KEY_COLUMNS, F.lit(None).cast("string").alias("role"), F.lit(None).cast("int").alias("level")).limit(0)
    return wide.unpivot(
        list(MATRIX_KEY_COLUMNS), [F.col(f"`{c}`").alias(c) for c in role_cols], "role", "level"
    )


def daily_last(recs: DataFrame) -> DataFrame:
    """Per (employee_id, role, day): the level of the latest record that day (ties: higher rating_id)."""
    last = F.max_by("level", F.struct("rated_at", "rating_id"))
    return recs.groupBy("employee_id", "name", "role", F.to_date("rated_at").alias("rated_on")).agg(
        last.alias("level")
    ).withColumn("day_text", day_text("rated_on"))


def forward_fill(days: DataFrame) -> DataFrame:
    """Carry the last non-null level forward within each (employee_id, role), in day order.

    The window holds one employee-role pair's days, bounded by the calendar.
    """
    w = Window.partitionBy("employee_id", "role").orderBy("rated_on").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.withColumn("level", F.last("level", ignorenulls=True).over(w))


def id_by_name(recs: DataFrame) -> DataFrame:
    """Each rated name resolved to the employee of its record with the lowest rating_id."""
    return recs.groupBy("name").agg(F.min_by("employee_id", "rating_id").alias("employee_id"))


def timeline(recs: DataFrame) -> DataFrame:
    """Daily levels of the employee each name resolves to, numbered per name by day then role.

    A name resolves to one employee, so each window holds one employee's days.
    """
    days = daily_last(recs).join(id_by_name(recs), ["name", "employee_id"], "left_semi")
    w = Window.partitionBy("name").orderBy("rated_on", "role")
    return days.withColumn("position", F.row_number().over(w))


def history(recs: DataFrame) -> DataFrame:
    """Each employee's records numbered oldest first (rated_at, then rating_id).

    One window per employee: a person's own save history.
    """
    w = Window.partitionBy("employee_id").orderBy("rated_at", "rating_id")
    return recs.withColumn("position", F.row_number().over(w))


def level_changes(recs: DataFrame) -> DataFrame:
    """Records whose level differs from the pair's previous record (or that have none)."""
    w = Window.partitionBy("employee_id", "role_id").orderBy("rating_id")
    prev = recs.withColumn("old_level", F.lag("level").over(w))
    return prev.where(F.col("old_level").isNull() | (F.col("old_level") != F.col("level"))).select(
        "rating_id", "employee_id", "role_id", "old_level", F.col("level").alias("new_level"), "rated_at"
    )


def profile(long: DataFrame) -> DataFrame:
    """Grid rows numbered per name: level descending, then role, then employee_id.

    Names may be shared by many employees, so a name's rows are numbered with
    the range-partitioned :func:`number_rows`, not a per-name window.
    """
    return number_rows(long, [F.col("level").desc(), F.col("role"), F.col("employee_id")], ["name"])


def roster(long: DataFrame) -> DataFrame:
    """Grid rows numbered per role by name, then employee_id (each role holds every rated employee)."""
    return number_rows(long, [F.col("name"), F.col("employee_id")], ["role"], few_groups=True)


def evolution(recs: DataFrame) -> DataFrame:
    """Per role and month, from its first record to the last of any role: rated employees and their average level at month's end.

    An employee's level in a role changes only in months with a newer record (by
    ``rating_id``) than all before. Each change adds or replaces a level in the role's
    sums from that month on, so months without records need no rows per employee.
    """
    month = F.trunc("rated_at", "month").alias("month")
    last = recs.groupBy("employee_id", "role_id", "role", month).agg(
        F.max("rating_id").alias("rating_id"), F.max_by("level", "rating_id").alias("level")
    )
    # One person's months in one role.
    before = Window.partitionBy("employee_id", "role_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = F.max("rating_id").over(before)
    held = F.max_by("level", "rating_id").over(before)
    changes = last.select(
        "role_id", "role", "month",
        F.when(known.isNull(), 1).otherwise(0).alias("employees"),
        F.when(known.isNull(), F.col("level")).when(F.col("rating_id") > known, F.col("level") - held).otherwise(0).alias("levels"),
    ).groupBy("role_id", "role", "month").agg(F.sum("employees").alias("employees"), F.sum("levels").alias("levels"))
    end = recs.agg(F.max(F.trunc("rated_at", "month"))).scalar()
    first = changes.groupBy("role_id", "role").agg(F.min("month").alias("_first"))
    months = first.select("role_id", "role", F.explode(F.sequence("_first", end, F.expr("interval 1 month"))).alias("month"))
    filled = months.join(changes, ["role_id", "role", "month"], "left")
    upto = Window.partitionBy("role_id").orderBy("month")  # one row per calendar month
    sums = filled.select(
        "role_id", "role", F.date_format("month", "yyyy-MM").alias("year_month"),
        F.sum("employees").over(upto).alias("employees"), F.sum("levels").over(upto).alias("levels"),
    )
    return sums.select("role_id", "role", "year_month", "employees", (F.col("levels") / F.col("employees")).alias("avg_level"))


def filter_roles(long: DataFrame, roles: list[str] | None) -> DataFrame:
    """Keep grid rows of the chosen role names (exact); ``None`` keeps all."""
    return long if roles is None else long.where(F.col("role").isin(list(roles)))


def filter_name(long: DataFrame, name: str | None) -> DataFrame:
    """Keep grid rows of one exact name, namesakes included; ``None`` keeps all."""
    return long if name is None else long.where(F.col("name") == F.lit(name))


def level_counts(long: DataFrame) -> DataFrame:
    """Grid rows per (role, level)."""
    return long.groupBy("role", "level").agg(F.count(F.lit(1)).alias("employees"))


def rated_ids(ratings: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct employee ids having a rating in a catalog role."""
    return ratings.select("employee_id", "role_id").join(
        checked_roles(roles.select("role_id")), "role_id", "left_semi"
    ).select("employee_id").distinct()


def rated_employees(ratings: DataFrame, staff: DataFrame, roles: DataFrame) -> DataFrame:
    """Staff rows with at least one record."""
    return staff.select("employee_id", "name").join(rated_ids(ratings, roles), "employee_id", "left_semi")


def unrated_staff(ratings: DataFrame, staff: DataFrame, roles: DataFrame) -> DataFrame:
    """Staff rows with no record, who therefore never appear in the matrix."""
    return staff.select("employee_id", "name").join(rated_ids(ratings, roles), "employee_id", "left_anti")


def directory(rated: DataFrame) -> DataFrame:
    """Rated employees numbered by lower-cased name, then id, with ``id - name`` labels."""
    labelled = rated.withColumn("employee_label", staff_label("employee_id", "name"))
    return number_rows(labelled, [F.lower("name"), F.col("employee_id")]).select(
        "position", "employee_id", "name", "employee_label"
    )


def names_in_order(rated: DataFrame) -> DataFrame:
    """Distinct rated names numbered in code point order."""
    return number_rows(rated.select("name").distinct(), [F.col("name")]).select("position", "name")


def namesakes(staff: DataFrame) -> DataFrame:
    """Names held by two or more staff rows, with the number of ids and the smallest id."""
    return staff.groupBy("name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("employee_id").alias("employees"),
        F.min("employee_id").alias("first_id"),
    ).where(F.col("_rows") >= 2).select("name", "employees", "first_id")


def catalog_in_order(roles: DataFrame) -> DataFrame:
    """The role catalog numbered by role_id (a fixed-size dimension)."""
    return roles.select(F.row_number().over(Window.orderBy("role_id")).alias("position"), "role_id", "role")


def shown_roles(recs: DataFrame, roles: DataFrame) -> DataFrame:
    """The whole catalog when at least one record exists, else nothing."""
    anyone = not recs.isEmpty()
    return roles.select("role_id", "role").where(F.lit(anyone))


def as_of(recs: DataFrame, instant: str) -> DataFrame:
    """Records that existed before ``instant`` (``rated_at < instant``)."""
    return recs.where(F.col("rated_at") < F.to_timestamp_ntz(F.lit(instant)))
