"""Maintenance jobs: role additions, change batches, removals, audit, reruns and id reuse.

All names, requests and batches below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.fixtures import skills_tables
from workforce.operators import maintenance as ops
from workforce.plans import maintenance as jobs
from workforce.schemas import RATING_UPDATES, ROLE_REQUESTS, SKILL_RATINGS, STAFF_REMOVALS

T0 = dt.datetime(2024, 7, 1, 8, 0, 0)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def requests_tables(roles=(), updates=(), removals=()):
    return {
        "role_requests": (list(roles), ROLE_REQUESTS),
        "rating_updates": (list(updates), RATING_UPDATES),
        "staff_removals": (list(removals), STAFF_REMOVALS),
    }


def folder_with(spark, table_dir, **requests):
    tables = skills_tables()
    tables.update(requests_tables(**requests))
    return table_dir(spark, tables)


def new_store(spark, data_dir, scratch):
    return jobs.SkillsStore(spark, data_dir, tempfile.mkdtemp(prefix="store-", dir=scratch))


def test_add_roles_skips_repeats_and_is_idempotent(spark, table_dir, scratch):
    roles = [("Weld", _at(1)), ("weld", _at(2)), ("Pack", _at(3)), ("Pack", _at(4)), ("", _at(5)), (None, _at(6)), ("  ", _at(7))]
    folder = folder_with(spark, table_dir, roles=roles)
    store = new_store(spark, folder, scratch)
    first = sorted(tuple(r) for r in jobs.run_add_roles(store).collect())
    assert first[3:] == [(4, "weld"), (5, "Pack"), (6, "  ")]
    second = sorted(tuple(r) for r in jobs.run_add_roles(store).collect())
    assert second == first
    assert store.tables.latest_version() == 1


def test_a_batch_with_an_unknown_role_writes_nothing(spark, table_dir, scratch):
    updates = [
        (1, _at(1), 2, None, "Weld", 4),
        (1, _at(1), 2, None, "Paint", 1),
        (2, _at(2), 3, None, "Weld", 2),
        (2, _at(2), 3, None, "Sew", 2),  # unknown role rejects batch 2 entirely
        (3, _at(3), None, "Dora", "Paint", 3),  # new employee
        (3, _at(3), None, "Dora", "Paint", 3),  # resubmitted row counts once
        (4, _at(4), 77, None, "Weld", 1),  # unknown employee
        (5, _at(5), None, None, "Weld", 1),  # new employee without a name
        (6, _at(6), 1, None, "Weld", None),  # null level
    ]
    folder = folder_with(spark, table_dir, updates=updates)
    log, ratings, staff = jobs.run_change_batches(new_store(spark, folder, scratch))
    status = {r.batch_id: (r.status, r.reason, r.employee_id, r.ratings_added) for r in log.collect()}
    assert status == {
        1: ("applied", None, 2, 2),
        2: ("rejected", "unknown_role", 3, 0),
        3: ("applied", None, 10, 1),  # ids continue after the orphan rating's employee 9
        4: ("rejected", "unknown_employee", 77, 0),
        5: ("rejected", "missing_name", None, 0),
        6: ("rejected", "null_level", 1, 0),
    }
    got = sorted((r.rating_id, r.batch_id, r.employee_id, r.role_id, r.level) for r in ratings.collect())
    assert got == [(9, 1, 2, 1, 4), (10, 1, 2, 2, 1), (11, 3, 10, 2, 3)]
    assert [(r.batch_id, r.employee_id, r.name) for r in staff.collect()] == [(3, 10, "Dora")]


def test_delete_employees_leaves_no_orphans(spark, table_dir, scratch):
    folder = folder_with(spark, table_dir, removals=[(1, _at(1)), (1, _at(2)), (42, _at(3))])
    store = new_store(spark, folder, scratch)
    report = {r.employee_id: (r.found, r.ratings_removed) for r in jobs.run_removals(store).collect()}
    assert report == {1: (True, 5), 42: (False, 0)}
    assert sorted(r.employee_id for r in store.read("staff").collect()) == [2, 3, 4]
    assert sorted(r.rating_id for r in store.read("skill_ratings").collect()) == [3, 6, 8]


def test_removed_ids_are_never_reused(spark, table_dir, scratch):
    # Remove the highest employee and its ratings, then create a new employee in a later run.
    folder = folder_with(spark, table_dir, removals=[(9, _at(1)), (4, _at(1))])
    store = new_store(spark, folder, scratch)
    jobs.run_removals(store)
    later = folder_with(spark, table_dir, updates=[(1, _at(9), None, "Eva", "Weld", 2)])
    store.data_dir = later
    _, ratings, staff = jobs.run_change_batches(store)
    assert [r.employee_id for r in staff.collect()] == [10]
    assert [r.rating_id for r in ratings.collect()] == [9]


def test_maintenance_rerun_changes_nothing(spark, table_dir, scratch):
    folder = folder_with(
        spark,
        table_dir,
        roles=[("Pack", _at(0))],
        updates=[(1, _at(1), None, "Dora", "Pack", 3), (2, _at(2), 2, None, "Weld", 5)],
        removals=[(3, _at(3))],
    )
    store = new_store(spark, folder, scratch)
    log1 = sorted(tuple(r) for r in jobs.run_maintenance(store).collect())
    v1 = store.tables.latest_version()
    tables1 = {n: sorted(tuple(r) for r in store.read(n).collect()) for n in jobs.SKILL_TABLES}
    log2 = sorted(tuple(r) for r in jobs.run_maintenance(store).collect())
    assert log2 == log1 and store.tables.latest_version() == v1
    assert {n: sorted(tuple(r) for r in store.read(n).collect()) for n in jobs.SKILL_TABLES} == tables1
    assert log1 == [(1, "applied", None, 10, 1), (2, "applied", None, 2, 1)]
    assert (4, "Pack") in tables1["job_roles"]
    assert all(r[1] != 3 for r in tables1["skill_ratings"]) and all(r[0] != 3 for r in tables1["staff"])


def test_audit_reports_each_broken_rule_once(spark):
    from workforce.schemas import JOB_ROLES, SKILL_RATINGS, STAFF

    t = dt.datetime(2024, 1, 1)
    roles = spark.createDataFrame([(1, "Weld"), (1, "Paint"), (2, "Weld"), (3, None)], JOB_ROLES)
    staff = spark.createDataFrame([(1, "Bia"), (2, None)], STAFF)
    ratings = spark.createDataFrame(
        [(1, 1, 1, 3, t), (2, 9, 1, 3, t), (3, 1, 7, 3, t), (4, 1, 1, 55, t), (4, 1, 1, -1, t)], SKILL_RATINGS
    )
    got = sorted(tuple(r) for r in ops.constraint_violations(roles, staff, ratings).collect())
    assert got == sorted(
        [
            ("job_roles", 1, "duplicate_id"),
            ("job_roles", 1, "duplicate_role"),
            ("job_roles", 2, "duplicate_role"),
            ("job_roles", 3, "null_value"),
            ("staff", 2, "null_value"),
            ("skill_ratings", 2, "orphan_employee"),
            ("skill_ratings", 3, "orphan_role"),
            ("skill_ratings", 4, "duplicate_id"),
            ("skill_ratings", 4, "level_out_of_range"),
        ]
    )


@pytest.mark.parametrize("name", ["Weld", "weld"])
def test_resolve_role_ids_is_exact(spark, name):
    from workforce.schemas import JOB_ROLES

    roles = spark.createDataFrame([(1, "Weld")], JOB_ROLES)
    updates = spark.createDataFrame([(1, T0, 1, None, name, 1), (1, T0, 1, None, None, 1)], RATING_UPDATES)
    got = {r.role: r.role_id for r in ops.resolve_role_ids(updates, roles).collect()}
    assert got == {name: 1 if name == "Weld" else None, None: None}


def test_a_removal_rewrites_only_files_with_the_employee(spark, table_dir, scratch):
    folder = folder_with(spark, table_dir, removals=[(1, _at(1))])
    store = jobs.SkillsStore(spark, folder, tempfile.mkdtemp(prefix="removal-", dir=scratch))
    parts = [(i, i, 1, 2, _at(1)) for i in (1, 2, 3)]
    segments = [spark.createDataFrame([p], SKILL_RATINGS).coalesce(1) for p in parts]
    for s in segments:
        store.tables.commit(append={"skill_ratings": s}, initial={"staff": [f"{folder}/staff.parquet"]})
    before = store.tables.current()["skill_ratings"]
    jobs.run_removals(store)
    after = store.tables.current()["skill_ratings"]
    assert sorted(r.employee_id for r in store.read("skill_ratings").collect()) == [2, 3]
    assert [any(s in f for f in after) for s in before] == [False, True, True]
