"""Display text and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(day: Column | str) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date or timestamp, as DATE (independent of the session zone)."""
    return F.trunc(F.to_date(_col(day)), "month")


def hours_hhmm(hours: Column | str) -> Column:
    """Decimal hours as ``HH:MM``.

    Hours truncate toward zero; minutes are the remainder times 60 rounded half
    to even and never carry into the hours (7.999 gives ``07:60``). Each part has
    at least two digits, the sign kept (-1.5 gives ``-1:-30``).
    """
    x = _col(hours)
    h = x.cast("long")
    m = F.bround((x - h) * F.lit(60.0), 0).cast("long")
    return F.format_string("%02d:%02d", h, m)


def percent_text(pct: Column | str) -> Column:
    """Percentage with two decimals and a ``%`` sign.

    Rounds the exact binary value half to even (128.125 gives ``128.12%``); no
    grouping separators.
    """
    return F.concat(F.call_function("format_number", _col(pct), F.lit("0.00")), F.lit("%"))


def month_label(month: Column | str) -> Column:
    """English short month name and year, e.g. ``Jan 2024``."""
    return F.date_format(_col(month), "MMM yyyy")


def day_text(day: Column | str) -> Column:
    """A date as ``dd/MM/yyyy``."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def absence_label(name: Column | str, badge: Column | str) -> Column:
    """Absence picker label: ``name - badge``, both as given."""
    return F.concat(_col(name), F.lit(" - "), _col(badge))


def staff_label(employee_id: Column | str, name: Column | str) -> Column:
    """Skills picker label: ``employee_id - name``."""
    return F.concat(_col(employee_id).cast("string"), F.lit(" - "), _col(name))


def cut_to_second(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ with its fraction of a second dropped, staying TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t).cast("decimal(8,6)")
    )


def month_bounds(year: Column | str | int, month: Column | str | int) -> tuple[Column, Column]:
    """First instant of a month and of the next one, as TIMESTAMP_NTZ (the half-open month [start, next))."""
    y = F.lit(year) if isinstance(year, int) else _col(year)
    m = F.lit(month) if isinstance(month, int) else _col(month)
    start = F.make_date(y, m, F.lit(1))
    return F.to_timestamp_ntz(start), F.to_timestamp_ntz(F.add_months(start, 1))


def month_name(day: Column | str) -> Column:
    """English full month name, e.g. ``January``."""
    return F.date_format(_col(day), "MMMM")
