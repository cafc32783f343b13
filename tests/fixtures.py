"""Small hand-made tables with the edge cases the reports must handle.

All rows are invented for the tests. Expected results are worked out by hand
from the rules each report states.
"""

from __future__ import annotations

import datetime as dt

from workforce.schemas import ABSENCE_EVENTS, EMPLOYMENT_SPELLS, JOB_ROLES, SKILL_RATINGS, STAFF

LOADED = dt.datetime(2024, 4, 1, 9, 0, 0)


def _absence_row(row, sheet_row):
    work_date, badge, name, code, section, event, absent, base = row
    return (work_date, badge, name, code, section, event, absent, base, "plant/absence_2024.xlsx", sheet_row, LOADED)


# (work_date, badge, name, code, section, event, absent_hours, base_hours)
ABSENCE_LINES = [
    ("2024-01-10 08:00:00", "101", "Bia", "1", "Prod", "late", "1.5", "4"),  # two events on one day
    ("2024-01-10 14:00:00", "101", "Bia", "2", "Prod", "sick", "0.5", "4"),
    ("2024-01-11 00:00:00", "101", "Bia", "1", "Log", "late", "x", "8"),  # bad number sums to 0
    ("2024-01-11 00:00:00", "102", "ana", "2", "Prod", "sick", "4", "0"),  # zero base
    ("2024-02-01 00:00:00", "102", "ana", "2", "Prod", "sick", "10.25", "8"),  # rate above 100
    ("2024-02-02 00:00:00", "102", "ana", "2", None, "sick", "8", "8"),  # null key, dropped
    ("n/a", "101", "Bia", "2", "Prod", "sick", "8", "8"),  # bad date, dropped
    ("2024-03-05 00:00:00", "103", "Bia", "1", "Log", "late", "1", None),  # namesake, null base
]


def absence_tables():
    rows = [_absence_row(r, i + 2) for i, r in enumerate(ABSENCE_LINES)]
    # The same workbook line loaded a second time must count once.
    rows.append(rows[0])
    return {"absence_events": (rows, ABSENCE_EVENTS)}


# (section, status, exit_reason, hired_at, exited_at)
SPELLS = [
    ("Prod", "A", None, "2023-06-15 00:00:00", None),
    ("Prod", "D", "Resigned", "2023-03-01 00:00:00", "2024-02-01 00:00:00"),  # active in Jan, exit in Feb
    ("Log", "A", None, "2024-02-01 00:00:00", None),  # active in Jan, hire in Feb
    ("Log", "D", "Resigned", "2024-01-10 00:00:00", "2024-01-20 00:00:00"),
    ("Prod", "I", None, "2021-01-05 00:00:00", None),  # excluded, still supplies 2021
    ("Prod", "D", "Término do Contrato de Estágio", "2023-08-01 00:00:00", "2024-02-15 00:00:00"),  # excluded
    (None, None, None, "2024-02-01 08:00:00", None),  # nulls kept; not active in Jan
    ("Log", "D", "Resigned", "n/a", "2024-03-10 00:00:00"),  # no hire date, exit still counts
    ("Adm", "D", "Resigned", "2024-03-20 00:00:00", "2024-01-05 00:00:00"),  # exit before hire
]


def spell_tables():
    rows = [
        (f"B{i}", f"Person {i}", section, status, reason, hired, exited, LOADED)
        for i, (section, status, reason, hired, exited) in enumerate(SPELLS)
    ]
    return {"employment_spells": (rows, EMPLOYMENT_SPELLS)}


ROLES = [(1, "Weld"), (2, "Paint"), (3, "Op. CNC")]
STAFF_ROWS = [(1, "Bia"), (2, "ana"), (3, "Bia"), (4, "Caio")]


def _t(text):
    return dt.datetime.fromisoformat(text)


RATINGS = [
    (1, 1, 1, 1, _t("2024-01-10 09:00:00")),  # first level
    (2, 1, 2, 0, _t("2024-01-10 09:00:00")),  # explicit zero
    (3, 2, 1, 5, _t("2024-01-10 10:00:00")),
    (4, 1, 1, 2, _t("2024-01-10 15:00:00")),  # same-second tie, loses
    (5, 1, 1, 4, _t("2024-01-10 15:00:00")),  # same-second tie, wins
    (6, 3, 2, 2, _t("2024-01-11 08:00:00")),  # namesake's rating
    (7, 1, 1, 3, _t("2024-02-02 09:00:00")),  # latest is not the highest
    (8, 9, 1, 2, _t("2024-02-03 09:00:00")),  # unknown employee
]


def skills_tables():
    return {
        "job_roles": (ROLES, JOB_ROLES),
        "staff": (STAFF_ROWS, STAFF),
        "skill_ratings": (RATINGS, SKILL_RATINGS),
    }
