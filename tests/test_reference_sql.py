"""Every report with reference SQL gives the same rows as DuckDB over the same tables.

The SQL states each report literally (range predicates per month, window
functions per group), independently of how the Spark jobs compute it. Runs on
the smallest scale and on the table copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from pathlib import Path

import duckdb
import pytest

from workforce.plans import absence, indicators, maintenance, skills, turnover

SQL_DIR = Path(absence.__file__).resolve().parent / "sql"
MODULES = (absence, turnover, indicators, skills, maintenance)
# The choices that the SQL states as fixed values.
AS_OF = {"as_of": dt.date(2024, 6, 30)}
CHOICES = {
    "absence_totals_for_months": {"months": [f"2023-{m:02d}" for m in range(1, 13)]},
    "absence_employee_filter": {"months": [f"2022-{m:02d}" for m in range(1, 13)], "employees": "endswith(badge, '7')"},
    "employment_periods": AS_OF,
    "reporting_months": AS_OF,
    "turnover_for_sections": {"sections": ["PRODUÇÃO", "MONTAGEM", None], "year": 2023},
    "turnover_monthly": AS_OF,
    "turnover_monthly_by_section": AS_OF,
    "turnover_report": AS_OF,
    "turnover_retention": AS_OF,
    "turnover_series": {"year": 2023, "months": [12, 1, 6, 3]},
}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def plan_for(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return folder, con


def test_every_sql_file_names_a_report():
    for name in NAMES:
        assert plan_for(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = plan_for(name)(spark, folder, **CHOICES.get(name, {}))
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    assert list(df.columns) == list(rel.columns)
    assert _rows(df.collect()) == _rows(rel.fetchall())
