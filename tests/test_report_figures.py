"""Marts and reports over one small made-up business, with every figure worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from finmart.jobs import  reports
from finmart.sources.landed import LANDED_SCHEMAS


def at(text):
    return dt.datetime.fromisoformat(text)


def order(number, day, total, charge, method, status="delivered", **more):
    return {"_id": f"d{number}", "reference": f"R{number}", "customer": "c1", "branch": "b1", "status": status, "paymentMethod": method,
            "totalPrice": total, "serviceCharge": charge, "deliveryFee": 5.0, "createdAt": at(day), "updatedAt": at(day)} | more


def procured(number, day, total, paid, delivered, customer="k1", products=()):
    return {"_id": f"q{number}", "customerId": customer, "businessName": "Hotel", "status": "Delivered", "paymentMethod": "Credit",
            "paymentStatus": paid, "totalPrice": total, "products": list(products), "createdAt": at(day), "updatedAt": at(day),
            "deliveredAt": at(delivered)}


PROMO = json.dumps([{"title": "Promo", "type": "fixed", "value": 5}])
RICE = ("Rice", "m1", "b1", "c1", "kg", PROMO)
BUSINESS = {
    "delivery_orders": [
        order(1, "2025-01-10", 100.0, 10.0, "Chowdeck", user="u1", products=[("p1", 2, 30.0, None, RICE), ("p1", 1, 30.0, None, RICE)]),
        order(2, "2025-02-10", 300.0, 20.0, "card", "DELIVERED", products=[("p2", None, 50.0, "bag", ("Oil", "m9", None, None, "l", None))]),
        order(3, "2025-03-10", 900.0, 90.0, "card", "pending"), order(4, "2024-06-01", 200.0, 8.0, None)],
    "delivery_customers": [{"_id": "c1", "businessName": "Mama Put", "createdAt": at("2024-01-01"), "updatedAt": at("2024-01-01")}],
    "delivery_branches": [{"_id": "b1", "name": "Yaba", "createdAt": at("2024-01-01"), "updatedAt": at("2024-01-01")}],
    "delivery_users": [{"_id": "u1", "firstName": "Ada", "lastName": "Obi", "createdAt": at("2024-01-01"), "updatedAt": at("2024-01-01")}],
    "menu_categories": [{"_id": "m1", "name": " Food", "createdAt": at("2024-01-01"), "updatedAt": at("2024-01-01")}],
    "procurement_orders": [
        procured(1, "2025-01-15", 1000.0, "paid", "2025-01-16", products=[
            ("l1", "x", 2, "bag", None, ("x", "Flour", None, None, 300.0, None, None, None)),
            ("l2", "y", 5, "bag", None, ("y", "Salt", None, None, float("nan"), None, None, None))]),
        procured(2, "2025-12-15", 500.0, "unpaid", "2025-12-20"), procured(3, "2025-07-30", 250.0, None, "2025-08-01", "k2")],
    "bank_transactions": [
        {"id": str(i), "accountId": "a", "amount": amount, "type": kind, "status": "successful", "narration": "made up", "initiatedAt": day,
         "completedAt": day} for i, (kind, amount, day) in enumerate((
             ("credit", "1000", "2025-11-06T08:00:00Z"), ("debit", "300", "2025-10-05T08:00:00Z"), ("debit", "100", "2025-11-05T08:00:00Z")))],
    "delivery_wallets": [
        {"_id": str(i), "customer": "c1", "branch": "b1", "balance": b, "currentBalance": 1.0, "active": True, "createdAt": at(f"2025-01-01T0{i}:00"),
         "updatedAt": at("2025-01-02")} for i, b in enumerate((10.0, float("nan"), 2.5))],
    "delivery_revenue_ledgers": [
        {"_id": str(i), "amount": a, "reference": r, "createdAt": at(day), "updatedAt": at(day)} for i, (a, r, day) in enumerate((
            (10.0, "R1", "2025-01-10T09:00"), (-4.0, "R2", "2025-01-10T10:00"), (None, "R9", "2025-01-11")))],
}


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("business")
    for feed, rows in BUSINESS.items():
        schema = spark.createDataFrame([], LANDED_SCHEMAS[feed]).schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{feed}.parquet")
    return str(folder)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_profit_by_line_with_its_total(spark, business):
    assert rows(reports.profit_by_line(spark, business)) == {
        ("delivery", False, D(400), D(0), D(30), 2, D("7.5"), 200.0, D(200), D(8), 1, 100.0),
        ("procurement", False, D(1000), D(600), D(400), 1, D("40.0"), 1000.0, D(0), D(0), 0, None),
        (None, True, D(1400), D(600), D(430), 3, D("30.7"), 1400 / 3, D(200), D(8), 1, 600.0)}


def test_headlines_of_both_lines(spark, business):
    assert rows(reports.delivery_kpis(spark, business)) == {
        (2, D(400), D(10), D(30), 7.5, 200.0, 1, D(100), 1, D(300), 50.0, 1, D(200), 100.0)}
    assert rows(reports.procurement_kpis(spark, business)) == {
        (1, D(1000), D(600), D(400), 40.0, 1000.0, 1, D(1000), 0, D(0), 100.0, 0, D(0), None, D(750), 2, 2)}


def test_receivables_and_runway(spark, business):
    (total, invoices, customers, oldest, average, revenue, dso, over_90, alert), = rows(reports.ar_kpis(spark, business))
    assert (total, invoices, customers, oldest, average, revenue, dso, alert) == (D(750), 2, 2, 153, 82.5, D(1400), 196, "alert")
    assert over_90 == pytest.approx(100 / 3)
    assert rows(reports.burn_and_runway(spark, business)) == {(D(200), D(600), 3.0, 1_500_000.0, "warning")}


def test_monthly_revenue_and_customers(spark, business):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert rows(reports.revenue_growth(spark, business)) == {(jan, "Jan 25", 0.0011, 0.0), (feb, "Feb 25", 0.0003, -72.7)}
    shares = {(m, line): (r, total, round(share, 3)) for m, _, line, r, total, share in rows(reports.monthly_revenue_by_line(spark, business))}
    assert shares == {(jan, "delivery"): (0.0001, 0.0004, 28.571), (feb, "delivery"): (0.0003, 0.0004, 28.571),
                      (jan, "procurement"): (0.001, 0.001, 71.429)}
    assert rows(reports.top_customers_by_profit(spark, business)) == {
        (1, "Hotel", "procurement", D(1000), D(400), 1, D("40.0"), D("71.4")), (2, "Mama Put", "delivery", D(400), D(30), 2, D("7.5"), D("28.6"))}
