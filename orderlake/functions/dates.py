"""Calendar expressions.  All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(ts: Column | str) -> Column:
    """First instant of the UTC calendar month of ``ts`` (a timestamp)."""
    return F.date_trunc("month", F.col(ts) if isinstance(ts, str) else ts)


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Whole UTC calendar days from the date of ``start`` to the date of ``end``.

    Counts midnights crossed: 23:00 to 02:00 the next day is 1; 01:00 to 23:00
    the same day is 0; negative when ``end`` precedes ``start``.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.date_diff(F.to_date(e), F.to_date(s)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds (bigint)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_seconds(e) - F.unix_seconds(s)


MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)


def floor_days(start: Column | str, end: Column | str) -> Column:
    """floor((end - start) / 1 day), exact integer arithmetic (negative when end < start)."""
    us = micros_between(start, end)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double (microsecond precision)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / 3.6e9
