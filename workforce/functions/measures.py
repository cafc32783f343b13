"""Rates shown in the reports, as null-safe, ANSI-safe Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def absence_rate(absent_hours: Column | str, base_hours: Column | str) -> Column:
    """Absent hours as a percentage of base hours; 0 when the base is 0.

    Divides first, then multiplies by 100. Uncapped: it may exceed 100 or be negative.
    """
    a = F.col(absent_hours) if isinstance(absent_hours, str) else absent_hours
    b = F.col(base_hours) if isinstance(base_hours, str) else base_hours
    return F.when(b != 0, a / b * F.lit(100.0)).otherwise(F.lit(0.0))


def turnover_rate(hires: Column | str, exits: Column | str, active: Column | str) -> Column:
    """Mean of hires and exits over closing headcount, in percent; 0 when nobody is active."""
    h = F.col(hires) if isinstance(hires, str) else hires
    e = F.col(exits) if isinstance(exits, str) else exits
    a = F.col(active) if isinstance(active, str) else active
    return F.when(a > 0, (h + e) / F.lit(2.0) / a * F.lit(100.0)).otherwise(F.lit(0.0))
