"""Calendar helpers for marts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    return F.trunc(_c(c), "month")


def year_start(c) -> Column:
    return F.trunc(_c(c), "year")


def month_label(c) -> Column:
    """'Jan 25' for a month start."""
    return F.date_format(_c(c), "MMM yy")


def short_month_label(c) -> Column:
    """'Jan' for a month start; two years share a label."""
    return F.date_format(_c(c), "MMM")


def padded_weekday(c) -> Column:
    """English day name right-padded to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(_c(c), "EEEE"), 9, " ")


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``; NULL if either is NULL."""
    micros = F.unix_micros(_c(end).cast("timestamp")) - F.unix_micros(_c(start).cast("timestamp"))
    return micros.cast("double") / F.lit(60_000_000.0)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps the day, like SQL ``add_months``."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    import calendar
    day = min(d.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day)
