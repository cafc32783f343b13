"""The skills reports for chosen roles and for one name, on rows worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from workforce.plans import skills


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Made-up staff: two namesakes, one person without ratings, and a rating of nobody known."""
    path = tempfile.mkdtemp(prefix="skills-", dir=scratch)
    tables = {
        "staff": ([(1, "Bia"), (2, "Ana"), (3, "Ana"), (4, "Aaa")], "employee_id long, name string"),
        "job_roles": ([(1, "Weld"), (2, "Mill"), (3, "Paint")], "role_id long, role string"),
        "skill_ratings": (
            [(1, 1, 1, 5), (2, 1, 1, 2), (3, 2, 2, 3), (4, 3, 3, 3), (5, 9, 1, 4)],
            "rating_id long, employee_id long, role_id long, level int",
        ),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "skill_ratings":
            table = table.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS rated_at")
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_matrix_for_roles(spark, folder):
    found = skills.skill_matrix_for_roles(spark, folder, ["Weld", "weld", "Forge"]).collect()
    assert sorted(map(tuple, found)) == [("Weld", 1, "Bia", 2), ("Weld", 2, "Ana", 0), ("Weld", 3, "Ana", 0)]
    assert skills.skill_matrix_for_roles(spark, folder, []).count() == 0
    assert skills.skill_matrix_for_roles(spark, folder).count() == 9


def test_profile_for_name(spark, folder):
    found = [tuple(r) for r in skills.skill_profile_for_name(spark, folder).orderBy("position").collect()]
    assert found == [
        (1, 2, "Ana", "Mill", 3),
        (2, 3, "Ana", "Paint", 3),
        (3, 3, "Ana", "Mill", 0),
        (4, 2, "Ana", "Paint", 0),
        (5, 2, "Ana", "Weld", 0),
        (6, 3, "Ana", "Weld", 0),
    ]
    assert skills.skill_profile_for_name(spark, folder, "ana").count() == 0
