"""Declared schemas and names of the workforce tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns an absence workbook must carry, in report order.
ABSENCE_REQUIRED_COLUMNS = (
    "work_date",
    "badge",
    "name",
    "code",
    "section",
    "event",
    "absent_hours",
    "base_hours",
)

# One workbook line is identified by its file and sheet row.
ABSENCE_LINE_KEY = ("source_file", "sheet_row")

# Grain of the daily absence table.
ABSENCE_DAY_KEY = ("badge", "name", "section", "work_date")

ABSENCE_EVENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ABSENCE_REQUIRED_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

EMPLOYMENT_SPELLS = T.StructType(
    [
        T.StructField("badge", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("exit_reason", T.StringType()),
        T.StructField("hired_at", T.StringType()),
        T.StructField("exited_at", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

JOB_ROLES = T.StructType([T.StructField("role_id", T.LongType()), T.StructField("role", T.StringType())])

STAFF = T.StructType([T.StructField("employee_id", T.LongType()), T.StructField("name", T.StringType())])

SKILL_RATINGS = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("role_id", T.LongType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]
)

RATING_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)

STAFF_REMOVALS = T.StructType(
    [T.StructField("employee_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType())]
)

ROLE_REQUESTS = T.StructType(
    [T.StructField("role", T.StringType()), T.StructField("requested_at", T.TimestampNTZType())]
)

TABLES = {
    "absence_events": ABSENCE_EVENTS,
    "employment_spells": EMPLOYMENT_SPELLS,
    "job_roles": JOB_ROLES,
    "staff": STAFF,
    "skill_ratings": SKILL_RATINGS,
    "rating_updates": RATING_UPDATES,
    "staff_removals": STAFF_REMOVALS,
    "role_requests": ROLE_REQUESTS,
}

# Status code of inactive records that turnover ignores.
TURNOVER_EXCLUDED_STATUS = "I"
# Exit reason that turnover ignores (end of an internship contract).
TURNOVER_EXCLUDED_EXIT_REASON = "Término do Contrato de Estágio"

# Valid skill levels.
LEVEL_MIN = 0
LEVEL_MAX = 5
