"""Parsing raw workbook text into typed values.

Workbooks deliver every cell as text. A value is accepted only when, after
trimming spaces, it has exactly the expected shape; anything else becomes
null, so that one bad cell never fails a job. All checks are built-in Column
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day, optionally followed by a time of day.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
# Plain decimal number with '.' as separator, optional leading minus.
NUMBER_PATTERN = r"^-?\d+(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a real instant, as TIMESTAMP_NTZ; else null.

    One regular-expression test per value; the parts are then cut by position
    and validated by ``try_make_timestamp_ntz``, so the result never depends
    on the session time zone.
    """
    t = F.trim(_col(text))

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    with_time = F.length(t) == 19
    hour = F.when(with_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(with_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(with_time, part(18, 2)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    # make_timestamp_ntz rolls a seconds value of 60 into the next minute; it is not a real instant.
    return F.when(t.rlike(INSTANT_PATTERN) & (second < F.lit(60)), made)


def parse_day(text: Column | str) -> Column:
    """The calendar day of :func:`parse_instant`, as DATE; null when the text is not a real instant."""
    return F.to_date(parse_instant(text))


def parse_number(text: Column | str) -> Column:
    """Decimal text (``-?digits(.digits)?`` after trimming) as DOUBLE; else null.

    Rejects what a lenient cast would accept (``NaN``, ``1e1``, ``8d``) and
    what it would misread (``1,5``, ``08:00``).
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def text_present_but_invalid(text: Column | str, parsed: Column) -> Column:
    """True when a cell holds text that did not parse (null text is not a failure)."""
    return _col(text).isNotNull() & parsed.isNull()
