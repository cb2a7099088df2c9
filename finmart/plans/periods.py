"""Reporting periods and the one-scan comparison of a period with the one before it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_TIME_START = dt.date(2020, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def previous(self) -> "Period":
        """The period of the same number of days ending the day before ``start``."""
        prev_end = self.start - dt.timedelta(days=1)
        return Period(prev_end - dt.timedelta(days=self.days - 1), prev_end)

    def contains(self, c: Column) -> Column:
        return c.between(F.lit(self.start), F.lit(self.end))

    @classmethod
    def preset(cls, name: str, today: dt.date) -> "Period":
        """Dashboard presets relative to ``today``.

        'last_30_days' and the other trailing presets include both ends, so
        they span one day more than their name.
        """
        if name == "month_to_date":
            return cls(today.replace(day=1), today)
        if name == "last_30_days":
            return cls(today - dt.timedelta(days=30), today)
        if name == "last_90_days":
            return cls(today - dt.timedelta(days=90), today)
        if name == "this_year":
            return cls(today.replace(month=1, day=1), today)
        if name == "last_12_months":
            return cls(today - dt.timedelta(days=365), today)
        if name == "all_time":
            return cls(ALL_TIME_START, today)
        raise ValueError(f"unknown period preset {name!r}")


def period(start, end) -> Period:
    def d(x):
        return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))
    return Period(d(start), d(end))


def in_period(df: DataFrame, date_col: str, p: Period) -> DataFrame:
    """Rows of the period. The filter on ``month`` lets tables stored by month skip the other months."""
    return df.filter(p.contains(F.col(date_col)) & Period(p.start.replace(day=1), p.end).contains(F.col("month")))


def in_either(df: DataFrame, date_col: str, p: Period) -> DataFrame:
    """Rows of the period or of its previous period, as one range."""
    return in_period(df, date_col, Period(p.previous().start, p.end))
