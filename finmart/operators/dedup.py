"""Keep one row per key.

``row_number() = 1`` over an explicit order chooses the winner, which
``dropDuplicates`` cannot. Spark plans the rank filter as a partial window group
limit before the shuffle, so each task already keeps only its best row per key
and exact re-reads never cross the network twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hashable_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() not in ("map", "variant")]


def row_fingerprint(df: DataFrame) -> Column:
    """A hash of the whole row, used only to break ties deterministically."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in _hashable_columns(df)])


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
              break_ties: bool = False) -> DataFrame:
    """One row per key: the first row under ``order_by`` (put the newest first).

    Exact copies always collapse to one row. With ``break_ties`` a hash of the
    whole row decides between differing rows that tie on ``order_by``, so reruns
    and incremental runs pick the same winner; it reads every column, so marts
    that prune columns leave it off and accept either tied row.
    """
    order = list(order_by) + ([row_fingerprint(df).desc()] if break_ties else [])
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def latest_version(df: DataFrame, key: str = "_id", version: str = "updatedAt",
                   break_ties: bool = False) -> DataFrame:
    """The current document per key: greatest ``version``, NULL versions last."""
    return keep_last(df, [key], [F.col(f"`{version}`").desc_nulls_last()], break_ties)
