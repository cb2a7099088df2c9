"""Guarded ratios and percentage changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(current, previous) -> Column:
    """(current - previous) * 100 / previous as double, NULL unless previous > 0."""
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    return F.when(prev > 0, (cur - prev) * 100.0 / prev)


def share_pct(part, whole) -> Column:
    """100 * part / whole as double, NULL if whole is 0 or NULL."""
    p, w = _c(part).cast("double"), _c(whole).cast("double")
    return F.when(w != 0, p * 100.0 / w)


def ratio(num, den) -> Column:
    """num / den as double, NULL if den is 0 or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def millions(c) -> Column:
    """A decimal sum shown in millions, as double (divided in double so no digits are cut)."""
    return _c(c).cast("double") / F.lit(1_000_000.0)
