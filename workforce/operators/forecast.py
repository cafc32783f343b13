"""Absence-rate forecast per section: a least-squares trend over its recent months.

For each section, the monthly rate (of the month's sums, as in the section
report) is fitted against the month over the section's own last ``window``
calendar months with data, and the trend goes on from there for ``horizon`` months. They
are the months after the data ends, also for a section without recent lines.
The data ends with the last month that has at least a tenth of an average
month's base hours, so a mistyped future date moves nothing.

The fit needs only five sums per section (n, x, y, xy, x^2), so it is one
grouped aggregation with map-side partial sums. A section with one month in the window, or with all its
months equal, gets a flat forecast at its mean. Forecasts are floored at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import year_month


def month_index(ym: F.Column) -> F.Column:
    """``YYYY-MM`` text to a month count (year * 12 + month - 1)."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def section_rate_forecast(section_monthly: DataFrame, window: int = 12, horizon: int = 3) -> DataFrame:
    """(section, year_month, forecast_pct, months_fitted, slope_per_month) for each future month."""
    months = section_monthly.groupBy(month_index(F.col("year_month")).alias("x")).agg(F.sum("base_hours").alias("base"))
    usual = months.agg((F.avg("base") / 10).alias("least"))
    last = months.join(F.broadcast(usual), F.col("base") >= F.col("least")).agg(F.max("x")).first()[0]
    if last is None:
        return section_monthly.sparkSession.createDataFrame(
            [], "section string, year_month string, forecast_pct double, months_fitted long, slope_per_month double"
        )
    m = section_monthly.select("section", month_index(F.col("year_month")).alias("x"), F.col("absence_pct").alias("y"))
    # A section has one row per calendar month.
    own = m.where(F.col("x") <= last).withColumn("_end", F.max("x").over(Window.partitionBy("section")))
    recent = own.where(F.col("x") > F.col("_end") - window).withColumn("x", (F.col("x") - F.col("_end")).cast("double"))
    sums = recent.groupBy("section").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    steps = fit.select("section", "n", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = last + F.col("h")
    month = F.make_date((future / 12).cast("int"), (future % 12 + 1).cast("int"), F.lit(1))
    return steps.select(
        "section",
        year_month(month).alias("year_month"),
        F.greatest(F.col("intercept") + F.col("slope") * F.col("h"), F.lit(0.0)).alias("forecast_pct"),
        F.col("n").cast("long").alias("months_fitted"),
        F.col("slope").alias("slope_per_month"),
    )
