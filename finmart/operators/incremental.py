"""Incremental maintenance: high-water marks, lookback slices, schema evolution,
keyed merges, key-group replacement and column backfills.

All of these are pure functions of DataFrames. The only value that reaches the
driver is the one-row high-water mark, which becomes a literal filter that
Spark pushes into the source scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.operators.dedup import keep_last


def high_water_mark(target: DataFrame | None, ts_col: str):
    """Latest parsable timestamp of ``ts_col``; None means load everything."""
    if target is None or ts_col not in target.columns:
        return None
    c = F.col(ts_col)
    if isinstance(target.schema[ts_col].dataType, T.StringType):
        c = c.try_cast("timestamp_ntz")
    return target.agg(F.max(c).alias("mark")).first()["mark"]


def lookback_slice(source: DataFrame, ts: Column, mark, days: float) -> DataFrame:
    """Rows with ``ts >= mark - days``; everything when there is no mark.

    Rows whose time is missing or cannot be parsed cannot be placed before or
    after the mark, so every slice re-reads them; the keyed merge makes that
    harmless, and no record is lost for want of a parsable time.
    """
    if mark is None:
        return source
    since = mark - dt.timedelta(days=days)
    return source.filter((ts >= F.lit(since).cast("timestamp_ntz")) | ts.isNull())


_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_WHOLE_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds every value of both, or None if only text does. Nullability is ignored."""
    if a.simpleString() == b.simpleString():
        return a
    if not (isinstance(a, _NUMBERS) and isinstance(b, _NUMBERS)):
        return None
    if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
        if isinstance(a, (T.FloatType, T.DoubleType)) or isinstance(b, (T.FloatType, T.DoubleType)):
            return None
        sizes = [(x.precision - x.scale, x.scale) if isinstance(x, T.DecimalType) else (_WHOLE_DIGITS[type(x)], 0)
                 for x in (a, b)]
        whole, scale = (max(x) for x in zip(*sizes))
        return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else None
    if T.LongType in (type(a), type(b)) and (isinstance(a, (T.FloatType, T.DoubleType))
                                             or isinstance(b, (T.FloatType, T.DoubleType))):
        return None  # a double does not hold every long
    if T.IntegerType in (type(a), type(b)) and T.FloatType in (type(a), type(b)):
        return T.DoubleType()
    return max(a, b, key=lambda t: _NUMBERS.index(type(t)))


def evolve_schema(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align a stored table and a new batch; returns ``(target, batch)``.

    New batch columns are added to the target as NULLs. Where types differ both
    sides take the wider number, or text if no other type holds all values.
    """
    def cast(df: DataFrame, name: str, to: T.DataType | None) -> DataFrame:
        c, own = F.col(f"`{name}`"), df.schema[name].dataType
        if to is not None:
            return df if own.simpleString() == to.simpleString() else df.withColumn(name, c.cast(to))
        nested = isinstance(own, (T.StructType, T.ArrayType, T.MapType))
        return df.withColumn(name, F.to_json(c) if nested else c.cast("string"))

    for field in batch.schema.fields:
        if field.name not in target.columns:
            target = target.withColumn(field.name, F.lit(None).cast(field.dataType))
            continue
        to = common_type(target.schema[field.name].dataType, field.dataType)
        target, batch = cast(target, field.name, to), cast(batch, field.name, to)
    return target, batch


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite matched ones.

    Key parts match NULL-safely, so a re-read with a NULL key part replaces its
    row instead of duplicating it. Columns absent from the batch keep their
    stored value; a NULL in the batch overwrites. Deduplicate the batch first.
    """
    if target is None:
        return batch
    target, batch = evolve_schema(target, batch)
    kept = target.join(batch, _key_match(target, batch, keys), "left_anti")
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        stored = target.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *missing)
        cond = None
        for k in keys:
            c = batch[k].eqNullSafe(stored[f"__k_{k}"])
            cond = c if cond is None else cond & c
        batch = batch.join(stored, cond, "left").drop(*[f"__k_{k}" for k in keys])
    return kept.unionByName(batch, allowMissingColumns=True)


def merge_keep_best(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                    order_by: Sequence[Column]) -> DataFrame:
    """Keyed merge that keeps, per key, the best row of stored and new rows together.

    With ``order_by`` putting the newest version first this is idempotent and
    order-free: replaying a batch, or receiving an older version after a newer
    one, leaves the same table.
    """
    if target is not None:
        target, batch = evolve_schema(target, batch)
        batch = target.unionByName(batch, allowMissingColumns=True)
    return keep_last(batch, keys, order_by, break_ties=True)


def replace_key_groups(target: DataFrame | None, rows: DataFrame, group_keys: Sequence[str],
                       version: str | None = None) -> DataFrame:
    """Replace every stored row of each group present in ``rows`` by the group's new rows.

    With ``version``, a group whose stored rows are newer than the new ones stays as it is.
    """
    if target is None:
        return rows
    target, rows = evolve_schema(target, rows)
    if version:
        stored = target.groupBy(*group_keys).agg(F.max(version).alias("__stored"))
        newer = rows.groupBy(*group_keys).agg(F.max(version).alias("__new"))
        outdated = newer.join(stored, _key_match(newer, stored, group_keys)).where("__new < __stored").select(
            *[newer[k] for k in group_keys])
        rows = rows.join(outdated, _key_match(rows, outdated, group_keys), "left_anti")
    touched = rows.select(*group_keys).distinct()
    kept = target.join(touched, _key_match(target, touched, group_keys), "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def backfill_column(target: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or recompute one derived column over stored rows, leaving the others alone."""
    if name in target.columns:
        return target.select(*[(expr if c == name else F.col(f"`{c}`")).alias(c) for c in target.columns])
    return target.withColumn(name, expr)
