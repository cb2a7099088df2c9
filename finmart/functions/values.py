"""Missing values, money and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"

# Text tokens that the feeds use for a missing value.
MISSING_TOKENS = ("NaN", "nan", "NaT")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Float NaN becomes NULL; other values pass through."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def token_to_null(c) -> Column:
    """The missing-value texts NaN, nan and NaT become NULL; empty text stays."""
    c = _c(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def money(c) -> Column:
    """A double amount as decimal(18,2), rounded half away from zero; NaN is NULL."""
    return nan_to_null(c).cast(MONEY)


def money_text(c) -> Column:
    """A text amount as decimal(18,2); NaN, empty and unparsable text are NULL."""
    return _c(c).try_cast(MONEY)


def parse_timestamp(c) -> Column:
    """ISO-like text to a zone-less timestamp.

    A trailing ``Z`` or ``+01:00`` offset is dropped, not converted, so the wall
    clock the feed printed is kept. ``NaT`` and unparsable text give NULL.
    """
    c = _c(c)
    return c.try_cast("timestamp_ntz")


def major_units(c) -> Column:
    """Minor units (kobo) as naira, decimal(18,2)."""
    c = _c(c)
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def zero_total(c) -> Column:
    """A sum as decimal(38,2) with NULL as 0, for KPI cells that show 0."""
    return F.coalesce(_c(c).cast(TOTAL), F.lit(0).cast(TOTAL))
