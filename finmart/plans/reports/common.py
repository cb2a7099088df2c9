"""Shared report helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.values import TOTAL


def total(c) -> Column:
    """A decimal sum as decimal(38,2)."""
    return F.sum(c).cast(TOTAL)


def zero_if_null(c) -> Column:
    return F.coalesce(c, F.lit(0).cast(TOTAL)) if not isinstance(c, str) else F.coalesce(
        F.col(c), F.lit(0).cast(TOTAL))


def top_k(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows under ``order`` and number them 1..n.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``n`` rows and only those reach the final merge, so the window that
    numbers them sees at most ``n`` rows.
    """
    kept = df.orderBy(*order).limit(n)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def whole() -> Window:
    """A window over all rows of a small, already aggregated result."""
    return Window.partitionBy()


def filter_lines(df: DataFrame, lines: Sequence[str] | None) -> DataFrame:
    return df.filter(F.col("service_line").isin(*lines)) if lines else df
