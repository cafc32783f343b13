"""Properties that must hold on real-sized tables, whatever the data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from workforce.operators import absence as ops
from workforce.plans import absence, skills, turnover


def test_monthly_hours_add_up_to_the_totals(spark, sf0001):
    monthly = absence.absence_monthly(spark, sf0001).agg(F.sum("absent_hours"), F.sum("base_hours")).first()
    totals = absence.absence_totals(spark, sf0001).first()
    assert math.isclose(monthly[0], totals.absent_hours) and math.isclose(monthly[1], totals.base_hours)


def test_daily_rolls_up_to_monthly(spark, sf0001):
    daily = absence.absence_daily(spark, sf0001)
    rolled = {r.year_month: (r.a, r.b) for r in daily.groupBy("year_month").agg(F.sum("absent_hours").alias("a"), F.sum("base_hours").alias("b")).collect()}
    monthly = {r.year_month: (r.absent_hours, r.base_hours) for r in absence.absence_monthly(spark, sf0001).collect()}
    assert rolled == monthly


def test_long_matrix_is_rated_employees_times_roles(spark, sf0001):
    long = skills.skill_matrix_long(spark, sf0001).count()
    rated = skills.rated_employees(spark, sf0001).count()
    roles = spark.read.parquet(f"{sf0001}/job_roles.parquet").count()
    assert long == rated * roles


def test_repartitioning_the_input_changes_nothing(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/absence_events.parquet")
    a = sorted(tuple(r) for r in ops.monthly(ops.kept_lines(events)).collect())
    b = sorted(tuple(r) for r in ops.monthly(ops.kept_lines(events.repartition(13, "badge"))).collect())
    assert a == b


def test_headcount_is_never_negative(spark, sf0001):
    assert turnover.headcount_by_month(spark, sf0001).where("active < 0").count() == 0


def test_approximate_reports_stay_within_their_bounds(spark, sf0001):
    approx = {r.year_month: r.employees for r in absence.absence_distinct_employees_approx(spark, sf0001).collect()}
    lines = ops.parsed_lines(spark.read.parquet(f"{sf0001}/absence_events.parquet")).where(ops.has_keys())
    exact = {r.year_month: r.n for r in lines.groupBy(F.date_format("work_date", "yyyy-MM").alias("year_month")).agg(F.countDistinct("badge").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= max(1, round(0.05 * exact[m])) for m in exact)
    q = absence.absence_daily_rate_quantiles(spark, sf0001).collect()
    daily = absence.absence_daily(spark, sf0001).select("year_month", "absence_pct").collect()
    for r in q:
        values = [d.absence_pct for d in daily if d.year_month == r.year_month]
        assert r.p50 in values and r.p90 in values and r.p50 <= r.p90
