"""Absence reports on hand-made lines with every edge case of the rules."""

from __future__ import annotations

import pytest

from tests.fixtures import absence_tables
from workforce.operators import absence as ops
from workforce.plans import absence as plans


@pytest.fixture(scope="module")
def lines_dir(spark, scratch):
    import tempfile

    folder = tempfile.mkdtemp(prefix="absence-", dir=scratch)
    for name, (rows, schema) in absence_tables().items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily(spark, lines_dir):
    d = plans.absence_daily(spark, lines_dir)
    assert rows(d, "badge", "name", "section", "absent_hours", "base_hours", "absence_pct", "year_month") == sorted(
        [
            ("101", "Bia", "Prod", 2.0, 8.0, 25.0, "2024-01"),
            ("101", "Bia", "Log", 0.0, 8.0, 0.0, "2024-01"),
            ("102", "ana", "Prod", 4.0, 0.0, 0.0, "2024-01"),
            ("102", "ana", "Prod", 10.25, 8.0, 128.125, "2024-02"),
            ("103", "Bia", "Log", 1.0, 0.0, 0.0, "2024-03"),
        ]
    )


def test_monthly_rate_is_of_the_sums(spark, lines_dir):
    m = plans.absence_monthly(spark, lines_dir)
    assert rows(m, "year_month", "absent_hours", "base_hours", "absence_pct") == [
        ("2024-01", 6.0, 16.0, 37.5),
        ("2024-02", 10.25, 8.0, 128.125),
        ("2024-03", 1.0, 0.0, 0.0),
    ]


def test_employee_monthly_pools_sections(spark, lines_dir):
    m = plans.absence_employee_monthly(spark, lines_dir)
    assert rows(m, "year_month", "employee_label", "absent_hours", "base_hours", "absence_pct") == [
        ("2024-01", "Bia - 101", 2.0, 16.0, 12.5),
        ("2024-01", "ana - 102", 4.0, 0.0, 0.0),
        ("2024-02", "ana - 102", 10.25, 8.0, 128.125),
        ("2024-03", "Bia - 103", 1.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "months, expected",
    [
        (None, (17.25, 24.0, 71.875, "17:15", "71.88%")),
        (["2024-02"], (10.25, 8.0, 128.125, "10:15", "128.12%")),
        ([], (0.0, 0.0, 0.0, "00:00", "0.00%")),
    ],
)
def test_totals_have_exactly_one_row(spark, lines_dir, months, expected):
    lines = ops.kept_lines(plans._events(spark, lines_dir))
    out = ops.totals(ops.filter_months(lines, months)).collect()
    assert len(out) == 1
    assert tuple(out[0]) == expected


def test_employee_labels_sort_ignoring_case(spark, lines_dir):
    labels = plans.absence_employees(spark, lines_dir)
    assert rows(labels, "position", "employee_label") == [(1, "ana - 102"), (2, "Bia - 101"), (3, "Bia - 103")]


def test_missing_columns_fail_listing_every_name(spark, lines_dir):
    events = spark.read.parquet(f"{lines_dir}/absence_events.parquet").drop("code", "event")
    with pytest.raises(ops.MissingColumnsError) as err:
        ops.check_required_columns(events)
    assert err.value.missing == ["code", "event"]
    report = ops.required_columns_report(events).collect()
    assert [(r.position, r.column_name, r.present) for r in report][2:6] == [
        (3, "name", True),
        (4, "code", False),
        (5, "section", True),
        (6, "event", False),
    ]


def test_quarantine_gives_the_first_failing_reason(spark, lines_dir):
    q = plans.absence_quarantine(spark, lines_dir)
    assert rows(q, "sheet_row", "reason") == [(4, "bad_absent_hours"), (7, "missing_key"), (8, "bad_date")]


def test_reload_duplicates(spark, lines_dir):
    d = plans.absence_reload_duplicates(spark, lines_dir)
    assert rows(d, "sheet_row", "copies") == [(2, 2)]
