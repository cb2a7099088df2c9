"""Small hand-built inputs with hand-derived answers, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from finmart.operators.incremental import lookback_slice, merge_keep_best, upsert
from finmart.plans import finance
from finmart.plans.periods import period
from finmart.plans.reports import revenue as rrev


def _proc_order(i, delivered, method="credit", paid="unpaid", status="delivered", total=100.0):
    return (f"o{i}", f"r{i}", f"c{i}", None, "Biz", status, method, paid, None, 1, 1.0, 0.0, 0.0, 0.0, total, 0.0,
            [], dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, delivered, None)


def test_ar_buckets(spark):
    from finmart.sources.landed import LANDED_SCHEMAS
    as_of = dt.date(2026, 1, 1)
    ages = [-1, 0, 30, 31, 90, 91]
    rows = [_proc_order(i, dt.datetime.combine(as_of - dt.timedelta(days=a), dt.time(12))) for i, a in enumerate(ages)]
    rows.append(_proc_order(99, None))
    df = spark.createDataFrame(rows, LANDED_SCHEMAS["procurement_orders"])
    got = sorted((r.days_outstanding, r.bucket, r.bucket_order) for r in finance.fact_ar_aging(df, as_of).collect())
    assert got == [(-1, "Unknown", 5), (0, "0-30 days", 1), (30, "0-30 days", 1), (31, "31-60 days", 2),
                   (90, "61-90 days", 3), (91, "90+ days", 4)]


def test_cash_position_running_net(spark):
    bank = spark.createDataFrame([
        ("a", "credit", "successful", Decimal("100"), dt.datetime(2025, 1, 1, 10)),
        ("b", "debit", "successful", Decimal("30"), dt.datetime(2025, 1, 1, 11)),
        ("c", "debit", "successful", Decimal("20"), dt.datetime(2025, 1, 3, 9)),
        ("d", "credit", "failed", Decimal("500"), dt.datetime(2025, 1, 3, 9)),
        ("e", "credit", "Successful", Decimal("7"), dt.datetime(2025, 1, 3, 9)),
    ], "id string, type string, status string, amount decimal(18,2), completed_at timestamp_ntz")
    got = [(r.position_date.day, r.net, r.cumulative_net, r.txn_count)
           for r in finance.fact_cash_position(bank).orderBy("position_date").collect()]
    assert got == [(1, Decimal("70.00"), Decimal("70.00"), 2), (3, Decimal("-20.00"), Decimal("50.00"), 1)]


def test_upsert_keeps_absent_columns_and_overwrites_nulls(spark):
    target = spark.createDataFrame([(1, "a", 2), (2, "x", 3)], "id int, a string, b int")
    batch = spark.createDataFrame([(1, None), (3, "n")], "id int, a string")
    got = sorted(tuple(r) for r in upsert(target, batch, ["id"]).select("id", "a", "b").collect())
    assert got == [(1, None, 2), (2, "x", 3), (3, "n", None)]


def test_upsert_matches_null_key_parts(spark):
    target = spark.createDataFrame([("o1", None, 1)], "order_id string, line string, v int")
    batch = spark.createDataFrame([("o1", None, 2)], "order_id string, line string, v int")
    assert [tuple(r) for r in upsert(target, batch, ["order_id", "line"]).collect()] == [("o1", None, 2)]


def test_merge_keeps_newest_whatever_the_arrival_order(spark):
    newer = spark.createDataFrame([("k", "new", dt.datetime(2025, 2, 1))], "id string, v string, updated_at timestamp_ntz")
    older = spark.createDataFrame([("k", "old", dt.datetime(2025, 1, 1))], "id string, v string, updated_at timestamp_ntz")
    order = [F.col("updated_at").desc()]
    once = merge_keep_best(merge_keep_best(None, newer, ["id"], order), older, ["id"], order)
    replayed = merge_keep_best(once, newer, ["id"], order)
    assert [r.v for r in once.collect()] == ["new"]
    assert [r.v for r in replayed.collect()] == ["new"]


def test_lookback_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 8),), (dt.datetime(2025, 1, 7, 23, 59, 59),), (None,)],
                               "ts timestamp_ntz")
    got = lookback_slice(df, F.col("ts"), dt.datetime(2025, 1, 10), 2).collect()
    assert sorted(str(r.ts) for r in got) == ["2025-01-08 00:00:00", "None"]


def test_previous_period_has_same_length():
    p = period("2001-03-01", "2001-03-10").previous()
    assert (p.start, p.end) == (dt.date(2001, 2, 19), dt.date(2001, 2, 28))
    q = period("2001-03-10", "2001-03-10").previous()
    assert (q.start, q.end) == (dt.date(2001, 3, 9), dt.date(2001, 3, 9))


def test_growth_skips_empty_months(spark):
    rev = spark.createDataFrame([
        (dt.date(2025, 1, 5), dt.date(2025, 1, 1), "delivery", Decimal("100")),
        (dt.date(2025, 3, 5), dt.date(2025, 3, 1), "delivery", Decimal("150")),
    ], "order_date date, month date, service_line string, revenue decimal(18,2)")
    got = [r.growth_pct for r in rrev.revenue_growth(rev, period("2025-01-01", "2025-12-31")).orderBy("month").collect()]
    assert got == [0.0, 50.0]


def test_address_with_bare_nan(spark):
    from finmart.plans.delivery import address_parts
    df = spark.createDataFrame([('{"lga": NaN, "state": "Lagos"}',), ("{}",), (None,), ('{"lga": "NaNa"}',)],
                               "address string")
    got = [(r.a.lga if r.a else None, r.a.state if r.a else None)
           for r in df.select(address_parts(F.col("address")).alias("a")).collect()]
    assert got == [(None, "Lagos"), (None, None), (None, None), ("NaNa", None)]
