"""Names, labels and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL when the text is empty after trimming spaces, else the trimmed text."""
    t = F.trim(_c(c))
    return F.when(t != "", t)


def person_name(first, last) -> Column:
    """First and last name joined by a space, NULLs skipped, trimmed; NULL if empty."""
    return blank_to_null(F.concat_ws(" ", _c(first), _c(last)))


def customer_display_name(business, first, last) -> Column:
    """Trimmed business name, else the person's name, else NULL."""
    return F.coalesce(blank_to_null(business), person_name(first, last))


def unknown_if_blank(c) -> Column:
    """'Unknown' for NULL or blank names; other names exactly as stored."""
    c = _c(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("Unknown")).otherwise(c)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace of every kind (tabs, newlines)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def replace_bare_nan(c) -> Column:
    """Turn bare ``NaN`` JSON tokens (not inside quotes) into ``null``."""
    return F.regexp_replace(_c(c), r"([:\[,]\s*)NaN(\s*[,}\]])", "$1null$2")


def md5_key(*parts) -> Column:
    """Lower-hex md5 of the parts concatenated as text."""
    return F.md5(F.concat(*[_c(p).cast("string") for p in parts]))
