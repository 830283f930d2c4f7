"""Calendar arithmetic on zone-less order times and on broker instants.

Order times are wall-clock values (timestamp_ntz).  Broker times are
instants (timestamp); where they meet order times they are read as UTC
wall-clock values.  Nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    """The wall-clock date of a zone-less timestamp."""
    return _col(ts).cast("date")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("int")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end (23:59 across midnight is 0)."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def months_between_starts(start_month: str | Column, end_month: str | Column) -> Column:
    """Whole calendar months between two month-start dates (negative if end is earlier)."""
    s, e = _col(start_month), _col(end_month)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    since = _col(ts) - F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    part = {unit: F.extract(F.lit(unit), since) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("bigint")


def instant_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant (timestamp with zone)."""
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(instant_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def as_date(value: str | dt.date) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def sortable(micros: Column, number: Column) -> Column:
    """One decimal that sorts like the pair of a time in microseconds and a bigint, NULLs first.

    Least and greatest values of fixed width are kept in a hash table; those of a struct would have every row sorted.
    """
    wide = "decimal(38,0)"
    least_micros, least_number = F.lit(-4 * 10**18), F.lit(Decimal(-2**63 - 1)).cast(wide)
    return (F.coalesce(micros, least_micros).cast(wide) * F.lit(Decimal(2 * 10**19)) + F.coalesce(number.cast(wide), least_number)).cast(wide)
