"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (a zone-aware timestamp)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(as_of: dt.date | str) -> dt.date:
    """First day of the month of ``as_of``."""
    d = as_date(as_of)
    return d.replace(day=1)


def date_label(value: dt.date | str) -> str:
    """``YYYY-MM-DD`` label of a run date, as used for snapshot partitions."""
    return as_date(value).isoformat()


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, read the same under any session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less timestamp."""
    return F.trunc(_col(ts).cast("date"), "MM")
