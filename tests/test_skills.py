"""Skills matrix on hand-made tables: ties, namesakes, explicit zeros and orphans."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import skills_tables
from workforce.operators import skills as ops
from workforce.plans import skills as plans


@pytest.fixture(scope="module")
def skills_dir(spark, scratch):
    import tempfile

    folder = tempfile.mkdtemp(prefix="skills-", dir=scratch)
    for name, (rows, schema) in skills_tables().items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_wide_matrix(spark, skills_dir):
    wide = plans.skill_matrix(spark, skills_dir)
    assert wide.columns == ["employee_id", "name", "Weld", "Paint", "Op. CNC"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, "Bia", 3, 0, 0), (2, "ana", 5, 0, 0), (3, "Bia", 0, 2, 0)]


def test_unpivot_reproduces_the_long_matrix(spark, skills_dir):
    long = {(r.employee_id, r.name, r.role, r.level) for r in plans.skill_matrix_long(spark, skills_dir).collect()}
    melted = [(r.employee_id, r.name, r.role, r.level) for r in plans.skill_matrix_unpivot(spark, skills_dir).collect()]
    assert len(melted) == 9 and set(melted) == long


def test_record_counts(spark, skills_dir):
    assert plans.skill_records(spark, skills_dir).count() == 7
    assert plans.skill_matrix_long(spark, skills_dir).count() == 9


def test_first_level_is_the_oldest_rating(spark, skills_dir):
    first = plans.skill_first_level(spark, skills_dir).where("employee_id = 1")
    assert {r.role: r.first_level for r in first.collect()} == {"Weld": 1, "Paint": 0, "Op. CNC": 0}


def test_daily_last_breaks_same_second_ties_by_rating_id(spark, skills_dir):
    tl = plans.skill_timeline(spark, skills_dir).where("name = 'Bia'")
    got = [(r.employee_id, r.position, r.role, r.rated_on, r.level, r.day_text) for r in tl.orderBy("position").collect()]
    assert got == [
        (1, 1, "Paint", dt.date(2024, 1, 10), 0, "10/01/2024"),
        (1, 2, "Weld", dt.date(2024, 1, 10), 4, "10/01/2024"),
        (1, 3, "Weld", dt.date(2024, 2, 2), 3, "02/02/2024"),
    ]


def test_profile_lists_namesakes_together(spark, skills_dir):
    prof = plans.skill_profile(spark, skills_dir).where("name = 'Bia'").orderBy("position").collect()
    assert len(prof) == 6
    assert [(r.employee_id, r.role, r.level) for r in prof[:2]] == [(1, "Weld", 3), (3, "Paint", 2)]


def test_orphans_and_unrated_staff(spark, skills_dir):
    assert {r.employee_id for r in plans.rated_employees(spark, skills_dir).collect()} == {1, 2, 3}
    assert [(r.employee_id, r.name) for r in plans.staff_without_ratings(spark, skills_dir).collect()] == [(4, "Caio")]
    assert {r.name: r.employee_id for r in plans.employee_id_by_name(spark, skills_dir).collect()} == {"Bia": 1, "ana": 2}


def test_level_changes_skip_rewrites(spark, skills_dir):
    changes = {r.rating_id: (r.old_level, r.new_level) for r in plans.skill_level_changes(spark, skills_dir).collect()}
    assert changes == {1: (None, 1), 2: (None, 0), 3: (None, 5), 4: (1, 2), 5: (2, 4), 6: (None, 2), 7: (4, 3)}


def test_role_name_collisions_are_refused():
    with pytest.raises(ValueError):
        ops.check_matrix_columns(["Weld", "NAME"])
    with pytest.raises(ValueError):
        ops.check_matrix_columns(["Weld", "weld"])
    ops.check_matrix_columns(["Weld", "Op. CNC", "Pintura Líquida"])


def test_directory_and_names_order(spark, skills_dir):
    names = [(r.position, r.name) for r in plans.rated_employee_names(spark, skills_dir).orderBy("position").collect()]
    assert names == [(1, "Bia"), (2, "ana")]
    d = [(r.position, r.employee_id, r.employee_label) for r in plans.employee_directory(spark, skills_dir).orderBy("position").collect()]
    assert d == [(1, 2, "2 - ana"), (2, 1, "1 - Bia"), (3, 3, "3 - Bia")]


def test_role_and_name_filters(spark, skills_dir):
    long = plans.skill_matrix_long(spark, skills_dir)
    assert ops.filter_roles(long, ["Weld"]).count() == 3
    assert ops.filter_name(long, "Bia").count() == 6
    assert ops.filter_name(long, "bia").count() == 0


def test_create_skill_tables_leaves_existing_tables(spark, scratch):
    import tempfile

    from workforce.plans.maintenance import create_skill_tables

    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    assert create_skill_tables(spark, folder) == ["job_roles", "staff", "skill_ratings"]
    assert create_skill_tables(spark, folder) == []
    assert spark.read.parquet(f"{folder}/skill_ratings.parquet").count() == 0


def test_grid_of_a_very_large_catalog(spark):
    roles = spark.range(12_000).selectExpr("id AS role_id", "concat('role ', id) AS role")
    levels = spark.createDataFrame([(1, "A", 0, 3), (1, "A", 11_999, 5), (2, "B", 7, 1)], "employee_id long, name string, role_id long, level int")
    cells = ops.grid(levels, roles)
    assert cells.count() == cells.select("employee_id", "role").distinct().count() == 24_000
    assert {(r.employee_id, r.role, r.level) for r in cells.where("level > 0").collect()} == {
        (1, "role 0", 3), (1, "role 11999", 5), (2, "role 7", 1)
    }


def test_missing_levels_are_carried_forward_within_employee_and_role(spark):
    first, day = dt.date(2024, 1, 1), dt.timedelta(days=1)
    rows = [
        (1, "Weld", first, None), (1, "Weld", first + 1 * day, 3), (1, "Weld", first + 4 * day, None), (1, "Weld", first + 6 * day, 0),
        (1, "Weld", first + 7 * day, None), (1, "Paint", first + 5 * day, None), (2, "Weld", first + 2 * day, None),
    ]
    filled = ops.forward_fill(spark.createDataFrame(rows, "employee_id long, role string, rated_on date, level int"))
    assert [r.level for r in filled.where("employee_id = 1 AND role = 'Weld'").orderBy("rated_on").collect()] == [None, 3, 3, 0, 0]
    assert {r.level for r in filled.where("employee_id = 2 OR role = 'Paint'").collect()} == {None}
