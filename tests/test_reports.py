"""Reports over a few made-up orders and payments, and over marts stored by month."""

import datetime as dt
from decimal import Decimal

import pytest

from finmart.jobs import reports
from finmart.jobs.build import build_marts
from finmart.jobs.marts import StoredMarts
from finmart.plans.periods import period
from finmart.plans.reports import expenses, revenue
from tests.compare import _equal, rows_spark

FEBRUARY = period("2025-02-01", "2025-02-28")


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse") / "run")
    assert build_marts(spark, sf001, folder=folder).where("rows > 0").count() > 30
    return StoredMarts(spark, folder)


PERIOD_REPORTS = ["revenue_period_comparison", "monthly_revenue_by_line", "monthly_revenue_pivot", "monthly_pnl",
                  "revenue_growth", "top_customers_by_profit", "profit_by_line", "monthly_gross_profit", "delivery_kpis",
                  "delivery_monthly", "delivery_channel_mix", "delivery_top_customers", "procurement_kpis",
                  "procurement_monthly", "procurement_top_customers", "procurement_payment_mix", "cash_kpis",
                  "daily_cash", "monthly_cash", "inflow_sources", "outflow_categories", "top_inflows", "top_outflows",
                  "expense_kpis", "expenses_by_group", "expenses_by_category", "monthly_expenses", "pnl_bridge",
                  "monthly_revenue_vs_expenses", "overview_kpis"]


@pytest.mark.parametrize("name", PERIOD_REPORTS)
def test_stored_marts_give_the_same_report(spark, sf001, stored, name):
    """Mid-month ends, so that a filter on whole months alone would show."""
    report = getattr(reports, name)
    found, wanted = (rows_spark(report(spark, source, start="2025-02-10", end="2025-04-20")) for source in (stored, sf001))
    assert found and len(found) == len(wanted)
    assert all(_equal(a, b) for a, b in zip(found, wanted))


@pytest.mark.parametrize("name", ["ar_kpis", "ar_by_bucket", "ar_top_customers", "ar_overdue", "burn_and_runway"])
def test_stored_marts_are_aged_anew(spark, sf001, stored, name):
    report, day = getattr(reports, name), dt.date(2025, 9, 1)
    assert rows_spark(report(spark, stored, as_of=day)) == rows_spark(report(spark, sf001, as_of=day))


def test_a_report_reads_only_its_months(spark, stored):
    plan = reports.delivery_monthly(spark, stored, "2025-02-01", "2025-02-28")._jdf.queryExecution().toString()
    scan = plan[plan.index("PartitionFilters: ["):]
    assert "month" in scan[:scan.index("PushedFilters")]


def orders(spark, rows):
    """Line, order, customer, day, revenue, cost and gross profit of made-up orders."""
    return spark.createDataFrame(
        [(line, order, who, dt.date.fromisoformat(day), dt.date.fromisoformat(day).replace(day=1),
          *[None if x is None else Decimal(x) for x in money]) for line, order, who, day, *money in rows],
        "service_line string, order_id string, customer_name string, order_date date, month date, "
        "revenue decimal(18,2), cogs decimal(18,2), gross_profit decimal(18,2)")


def test_profit_by_line_at_the_edges_of_a_period(spark):
    profit = orders(spark, [
        ("delivery", "a", "A", "2025-02-01", 100, 0, 10), ("delivery", "b", "A", "2025-02-28", 50, 0, 5),
        ("delivery", "c", "B", "2025-03-01", 999, 0, 99), ("delivery", "d", "B", "2025-01-04", 30, 0, 3),
        ("delivery", "e", "B", "2025-01-03", 999, 0, 99), ("procurement", "f", None, "2025-02-10", 200, 150, 50)])
    found = {r.service_line: (r.revenue, r.orders, r.gross_profit, r.prev_revenue)
             for r in revenue.revenue_period_comparison(profit, FEBRUARY).collect()}
    assert found == {"delivery": (150, 2, 15, 30), "procurement": (200, 1, 50, 0)}


def test_expenses_by_category_count_unpriced_rows(spark):
    rows = [("Fuel", "Logistics", "2025-02-01", 30), ("Fuel", "Logistics", "2025-02-28", None),
            ("Data", "Admin", "2025-02-03", 10), ("Data", "Admin", "2025-03-01", 500)]
    spent = spark.createDataFrame(
        [(c, g, dt.date.fromisoformat(d), dt.date.fromisoformat(d).replace(day=1), None if a is None else Decimal(a))
         for c, g, d, a in rows], "category string, expense_group string, expense_date date, month date, amount decimal(18,2)")
    found = {r.category: r.amount for r in expenses.expenses_by_category(spent, FEBRUARY).collect()}
    assert found == {"Fuel": 30, "Data": 10}
