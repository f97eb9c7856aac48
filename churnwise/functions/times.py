"""Parsing and differencing of purchase and request times.

Accepted time text is ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS``, each
optionally followed by a fraction of up to six digits.  The layout is checked
by a pattern first, so partial dates, surrounding spaces or day-first text
never parse, and the cast then rejects impossible calendar values such as
month 13 or February 30.  Everything stays a JVM expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for time text: date, a space or 'T', time, optional fraction.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_time(text: Column | str) -> Column:
    """Time text to ``TIMESTAMP_NTZ``; anything not in an accepted layout is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive datetime or accepted time text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_timestamp(value: dt.datetime | str | Column) -> Column:
    """Accept a Column, a datetime or time text as a ``TIMESTAMP_NTZ`` column."""
    if isinstance(value, Column):
        return value
    return ts_literal(value)


def days_before(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))


def days_after(ts: Column, days: int) -> Column:
    return ts + F.make_dt_interval(F.lit(days))


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end``, free of time-zone shifts."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (23:00 to 01:00 is 0)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds, with fractions, from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)
