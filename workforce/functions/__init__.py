"""Column expressions shared by the workforce jobs."""

from workforce.functions.measures import absence_rate, turnover_rate
from workforce.functions.parse import parse_day, parse_instant, parse_number, text_present_but_invalid
from workforce.functions.text import (
    absence_label,
    cut_to_second,
    day_text,
    hours_hhmm,
    month_bounds,
    month_label,
    month_name,
    month_start,
    percent_text,
    staff_label,
    year_month,
)

__all__ = [
    "absence_label",
    "absence_rate",
    "cut_to_second",
    "day_text",
    "hours_hhmm",
    "month_bounds",
    "month_label",
    "month_name",
    "month_start",
    "parse_day",
    "parse_instant",
    "parse_number",
    "percent_text",
    "staff_label",
    "text_present_but_invalid",
    "turnover_rate",
    "year_month",
]
