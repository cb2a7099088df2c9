"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDED = ("delivery_orders", "delivery_customers", "delivery_branches", "delivery_users", "menu_categories",
          "procurement_orders", "procurement_timelines", "procurement_customers", "procurement_products",
          "procurement_categories", "bank_transactions", "gateway_pages", "bank_accounts", "delivery_products",
          "delivery_revenue_ledgers")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return Decimal(v).normalize() + 0
    if isinstance(v, float):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def _equal(g, w) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def rows_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_duck(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql):
    got, want = rows_spark(spark_df), rows_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _equal(g, w), f"\n got  {g}\n want {w}"


def assert_same_keys(spark_df, con, sql, key_width: int = 1):
    """Same row count and the same keys; for inputs where differing rows tie and either may win."""
    got = sorted(_key(r[:key_width]) for r in rows_spark(spark_df))
    want = sorted(_key(r[:key_width]) for r in rows_duck(con, sql))
    assert got == want
