"""Status paths, baskets, active customers, restated months, balances and spellings on made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from finmart.plans import counterparties, finance, patterns
from finmart.sources.landed import LANDED_SCHEMAS


def at(day, minute=0, month=1):
    return dt.datetime(2025, month, day, 12, minute)


def rows_of(spark, feed, rows):
    schema = spark.createDataFrame([], LANDED_SCHEMAS[feed]).schema
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_steps_between_statuses(spark):
    event = lambda title, created, updated: (title, created, updated)
    orders = rows_of(spark, "delivery_orders", [
        {"_id": "a", "timeline": [event("Accepted", at(1, 0), at(9)), event("ready", at(1), at(1, 30)), event("delivered", at(1), at(1, 50)),
                                  event("READY", at(1), at(1, 40)), event(None, at(1), at(1)), event("shipped", at(1), None)]},
        {"_id": "b", "timeline": [event("accepted", at(1, 10), at(1)), event("ready", at(1), at(1, 0)), event("odd", at(1), at(1, 10))]},
        {"_id": "c", "timeline": []}, {"_id": "d"}])
    events = rows_of(spark, "procurement_timelines", [
        {"_id": str(i), "order": "a", "title": t, "createdAt": at(d)} for i, (t, d) in enumerate((("delivered", 3), ("accepted", 3), ("Delivered", 5)))])
    found = {tuple(r) for r in patterns.order_status_paths(orders, events).collect()}
    assert found == {("delivery", "accepted", "ready", 1, 30.0, 30.0, False), ("delivery", "ready", "delivered", 1, 20.0, 20.0, False),
                     ("delivery", "ready", "accepted", 1, 10.0, 10.0, True), ("delivery", "accepted", "odd", 1, 0.0, 0.0, False),
                     ("procurement", "accepted", "delivered", 1, 0.0, 0.0, False)}


def test_product_pairs_equal_counting_baskets(spark):
    rng = random.Random(1)
    baskets = {f"o{i}": [rng.choice(["p1", "p2", "P1", "p3", None]) for _ in range(rng.randrange(5))] for i in range(60)}
    orders = rows_of(spark, "delivery_orders", [{"_id": o, "status": "Delivered" if o != "o1" else "pending",
                                                 "products": [(p, 1, 1.0, None, None) for p in own]} for o, own in baskets.items()])
    sets = [s for o, own in baskets.items() if o != "o1" and (s := sorted({p for p in own if p}))]
    each = Counter(p for s in sets for p in s)
    pairs = Counter((a, b) for s in sets for i, a in enumerate(s) for b in s[i + 1:])
    found = {(r.product_a, r.product_b): r for r in patterns.products_ordered_together(orders).collect()}
    assert {k: (r.together, r.orders_a, r.orders_b) for k, r in found.items()} == {
        (a, b): (n, each[a], each[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.together * len(sets) / (r.orders_a * r.orders_b)) for r in found.values())


def test_rolling_customers_are_not_monthly_sums(spark):
    rng = random.Random(6)
    rows = [("delivery", dt.date(2025, m, 1), None if rng.random() < 0.1 else f"c{rng.randrange(3000)}")
            for m in (1, 2, 3, 7, 12) for _ in range(2000)]
    revenue = spark.createDataFrame(rows, "service_line string, month date, customer_id string")
    found = patterns.rolling_active_customers(patterns.monthly_customer_sketches(revenue)).collect()
    assert len(found) == 15
    for r in found:
        own = [c for _, m, c in rows if 0 <= r.month.month - m.month < r.window_months]
        assert r.orders == len(own) and r.active_customers == pytest.approx(len(set(own) - {None}), rel=0.05)


def test_months_restated_after_their_close(spark):
    def order(number, updated, price, status="delivered", created=at(10)):
        return {"_id": f"o{number}", "status": status, "totalPrice": price, "createdAt": created, "updatedAt": updated, "paymentStatus": "paid"}

    orders = [order(1, at(20), 10.0), order(1, at(20), 10.0),  # known in time
              order(2, at(5, month=2), 20.0), order(2, at(7, month=2), 25.0),  # changed after 6 February
              order(3, dt.datetime(2025, 2, 6), 40.0),  # delivered at the closing time, so too late
              order(4, at(20), 80.0), order(4, at(8, month=3), 80.0, "cancelled"),
              order(5, at(20), None), order(5, at(1, month=4), float("nan")),
              order(6, at(20), 5.0), order(6, at(20, month=2), 5.0, created=at(1, month=2))]  # moved to February
    found = {r.month.month: tuple(r)[2:] for r in patterns.month_close_restatements(
        rows_of(spark, "delivery_orders", orders), rows_of(spark, "procurement_orders", [])).collect()}
    assert found == {1: (5, 4, 1, 2, 1, D(115), D(75), D(-40)), 2: (1, 1, 0, 0, 0, D(5), D(5), D(0))}
    procured = patterns.month_close_restatements(rows_of(spark, "delivery_orders", []), rows_of(spark, "procurement_orders", orders[:1]))
    assert [tuple(r)[0] for r in procured.collect()] == ["procurement"]


def test_spellings_of_one_counterparty_meet(spark):
    names = {"Emeka Okafor Stores": 5, "OKAFOR, EMEKA STORES": 2, "emeka okafor store": 1, "Emeka Okafo Store 12": 1,
             "Ada Bello Foods": 3, "Ada Belo Foods": 1, "Zenith Power": 2, "Ada": 1, "???": 1}
    bank = spark.createDataFrame([(f"{name}-{i}", f"trf/{name}/1", D(10)) for name, n in names.items() for i in range(n)],
                                 "id string, narration string, amount decimal(18,2)").selectExpr(
        "*", "'successful' status", "'debit' type", "timestamp_ntz'2025-01-01 00:00:00' completed_at", "'' account_id", "'' category",
        "'' reference", "0.00BD fee")
    found = {r.spelling: (r.counterparty, r.payments, r.group_amount) for r in counterparties.group_counterparty_spellings(bank).collect()}
    emeka, ada = ("Emeka Okafor Stores", D(90)), ("Ada Bello Foods", D(40))
    assert {name: (c, total) for name, (c, _, total) in found.items()} == {
        "Emeka Okafor Stores": emeka, "OKAFOR, EMEKA STORES": emeka, "emeka okafor store": emeka, "Emeka Okafo Store 12": emeka,
        "Ada Bello Foods": ada, "Ada Belo Foods": ada, "Zenith Power": ("Zenith Power", D(20)), "Ada": ("Ada", D(10)), "???": ("???", D(10))}
    assert {name: n for name, (_, n, _) in found.items()} == names


def test_daily_flow_equals_totals_of_the_bank_table(spark):
    bank = spark.createDataFrame(
        [("1", "credit", D(5)), ("2", "debit", D(3)), ("3", None, D(7)), ("4", "credit", None)], "id string, type string, amount decimal(18,2)"
    ).selectExpr("*", "'successful' status", "'' narration", "timestamp_ntz'2025-01-01 00:00:00' completed_at", "'' account_id",
                 "'' category", "'' reference", "0.00BD fee")
    assert finance.daily_flow(finance.fact_cash_flow(bank)).collect() == finance.daily_totals(bank).collect()
