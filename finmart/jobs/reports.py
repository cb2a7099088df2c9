"""Report jobs with their default parameters: the calendar year 2025, ``as_of`` 2026-01-01
and a live balance of 10,000,000.00.

``tables_dir`` is a folder of landed tables, or the ``StoredMarts`` of an earlier
``build_marts`` run, from which a report reads only the months it needs.
"""

from __future__ import annotations

import datetime as dt

from finmart.jobs.inputs import DEFAULT_AS_OF, DEFAULT_BALANCE, DEFAULT_END, DEFAULT_START
from finmart.jobs.marts import marts_of
from finmart.plans import finance
from finmart.plans.periods import period
from finmart.plans.reports import cash, expenses, overview, receivables, revenue


def _p(start=DEFAULT_START, end=DEFAULT_END):
    return period(start, end)


def revenue_period_comparison(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.revenue_period_comparison(marts_of(spark, tables_dir).profit(), _p(start, end))


def monthly_revenue_by_line(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.monthly_revenue_by_line(marts_of(spark, tables_dir).revenue(), _p(start, end))


def monthly_revenue_pivot(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.monthly_revenue_pivot(marts_of(spark, tables_dir).revenue(), _p(start, end))


def monthly_pnl(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lines=None):
    return revenue.monthly_pnl(marts_of(spark, tables_dir).profit(), _p(start, end), lines)


def revenue_growth(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lines=None):
    return revenue.revenue_growth(marts_of(spark, tables_dir).revenue(), _p(start, end), lines)


def top_customers_by_profit(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lines=None):
    return revenue.top_customers_by_profit(marts_of(spark, tables_dir).profit(), _p(start, end), lines)


def profit_by_line(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lines=None):
    return revenue.profit_by_line(marts_of(spark, tables_dir).profit(), _p(start, end), lines)


def monthly_gross_profit(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, line=finance.DELIVERY):
    return revenue.monthly_gross_profit(marts_of(spark, tables_dir).profit(), _p(start, end), line)


def delivery_kpis(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.delivery_kpis(marts_of(spark, tables_dir).profit(), _p(start, end))


def delivery_monthly(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.delivery_monthly(marts_of(spark, tables_dir).revenue(), _p(start, end))


def delivery_channel_mix(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.delivery_channel_mix(marts_of(spark, tables_dir).revenue(), _p(start, end))


def delivery_top_customers(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.delivery_top_customers(marts_of(spark, tables_dir).revenue(), _p(start, end))


def procurement_kpis(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF):
    m = marts_of(spark, tables_dir)
    return revenue.procurement_kpis(m.profit(), m.ar(as_of), _p(start, end))


def procurement_monthly(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.procurement_monthly(marts_of(spark, tables_dir).revenue(), _p(start, end))


def procurement_top_customers(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.procurement_top_customers(marts_of(spark, tables_dir).revenue(), _p(start, end))


def procurement_payment_mix(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return revenue.procurement_payment_mix(marts_of(spark, tables_dir).revenue(), _p(start, end))


def burn_and_runway(spark, tables_dir, as_of=DEFAULT_AS_OF, balance=DEFAULT_BALANCE):
    return cash.burn_and_runway(marts_of(spark, tables_dir).position(), as_of, balance)


def cash_kpis(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, balance=DEFAULT_BALANCE):
    return cash.cash_kpis(marts_of(spark, tables_dir).position(), _p(start, end), balance)


def daily_cash(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.daily_cash(marts_of(spark, tables_dir).position(), _p(start, end))


def monthly_cash(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.monthly_cash(marts_of(spark, tables_dir).position(), _p(start, end))


def inflow_sources(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.inflow_sources(marts_of(spark, tables_dir).cash_flow(), _p(start, end))


def outflow_categories(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.outflow_categories(marts_of(spark, tables_dir).cash_flow(), _p(start, end))


def top_inflows(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.top_inflows(marts_of(spark, tables_dir).cash_flow(), _p(start, end))


def top_outflows(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cash.top_outflows(marts_of(spark, tables_dir).cash_flow(), _p(start, end))


def expense_kpis(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    m = marts_of(spark, tables_dir)
    return expenses.expense_kpis(m.expenses(), m.revenue(), _p(start, end))


def expenses_by_group(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return expenses.expenses_by_group(marts_of(spark, tables_dir).expenses(), _p(start, end))


def expenses_by_category(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return expenses.expenses_by_category(marts_of(spark, tables_dir).expenses(), _p(start, end))


def monthly_expenses(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return expenses.monthly_expenses(marts_of(spark, tables_dir).expenses(), _p(start, end))


def expense_detail(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, groups=(), types=()):
    return expenses.expense_detail(marts_of(spark, tables_dir).expenses(), _p(start, end), groups, types)


def ar_kpis(spark, tables_dir, as_of=DEFAULT_AS_OF):
    m = marts_of(spark, tables_dir)
    return receivables.ar_kpis(m.ar(as_of), m.revenue(), as_of)


def ar_by_bucket(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return receivables.ar_by_bucket(marts_of(spark, tables_dir).ar(as_of))


def ar_top_customers(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return receivables.ar_top_customers(marts_of(spark, tables_dir).ar(as_of))


def ar_overdue(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return receivables.ar_overdue(marts_of(spark, tables_dir).ar(as_of))


def pnl_bridge(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    m = marts_of(spark, tables_dir)
    return overview.pnl_bridge(m.profit(), m.expenses(), _p(start, end))


def monthly_revenue_vs_expenses(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    m = marts_of(spark, tables_dir)
    return overview.monthly_revenue_vs_expenses(m.revenue(), m.expenses(), _p(start, end))


def overview_kpis(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF,
                  balance=DEFAULT_BALANCE):
    m = marts_of(spark, tables_dir)
    return overview.overview_kpis(m.profit(), m.expenses(), m.position(), m.ar(as_of), _p(start, end), as_of,
                                  balance)
