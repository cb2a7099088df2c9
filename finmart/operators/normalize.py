"""Null normalisation, nested serialisation, timestamp filling and raw-layer stamping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions.values import MISSING_TOKENS


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Float NaN and the exact texts NaN, nan, NaT become NULL in every top-level column.

    Empty strings stay. One schema-driven ``select``: no per-row Python.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*MISSING_TOKENS), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def snake_case(name: str) -> str:
    """``totalPrice`` -> ``total_price``; ``_id`` -> ``id``."""
    out = []
    for i, ch in enumerate(name.lstrip("_")):
        if ch.isupper() and i > 0:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def rename_snake(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename top-level columns to lower snake case (nested field names are kept)."""
    return df.select(*[F.col(f"`{c}`").alias(c if c in keep else snake_case(c)) for c in df.columns])


def serialize_nested(df: DataFrame, time_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> DataFrame:
    """Objects and arrays become JSON text (NULL fields kept), times become ISO text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c, {"ignoreNullFields": "false", "timestampNTZFormat": time_format,
                              "timestampFormat": time_format})
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, time_format)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def fill_timestamps(df: DataFrame, default: dt.datetime, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fill missing values of every timestamp column (or the listed ones) with ``default``."""
    fill = F.lit(default).cast("timestamp_ntz")
    targets = set(columns) if columns else {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    return df.select(*[
        (F.coalesce(F.col(f"`{f.name}`"), fill.cast(f.dataType)) if f.name in targets else F.col(f"`{f.name}`"))
        .alias(f.name) for f in df.schema.fields])


def stamp_raw(df: DataFrame, key: str, loaded_at: dt.datetime) -> DataFrame:
    """Raw-layer copy: ``id_hash_key`` (md5 of the key as text) first, ``record_load_date`` last."""
    return df.select(F.md5(F.col(f"`{key}`").cast("string")).alias("id_hash_key"), "*",
                     F.lit(loaded_at).cast("timestamp").alias("record_load_date"))
