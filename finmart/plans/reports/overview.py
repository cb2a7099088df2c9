"""Overview reports: the KPI row, the profit bridge and revenue against expenses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import month_label
from finmart.functions.ratios import millions, pct_change, ratio
from finmart.plans.finance import DELIVERY, PROCUREMENT
from finmart.plans.periods import Period, in_either, in_period
from finmart.plans.reports.cash import burn_and_runway
from finmart.plans.reports.common import total, zero_if_null


def _period_sums(expenses: DataFrame, p: Period) -> DataFrame:
    return in_period(expenses, "expense_date", p).agg(total("amount").alias("expenses"))


def pnl_bridge(profit: DataFrame, expenses: DataFrame, p: Period) -> DataFrame:
    """Revenue, COGS, gross profit, operating expenses and net for a period, as five steps.

    Empty unless revenue is positive.
    """
    head = in_period(profit, "order_date", p).agg(
        total("revenue").alias("revenue"), total("cogs").alias("cogs"), total("gross_profit").alias("gross_profit"))
    both = head.crossJoin(_period_sums(expenses, p)).filter(F.col("revenue") > 0)
    z = {c: zero_if_null(c) for c in ("revenue", "cogs", "gross_profit", "expenses")}
    steps = both.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"), val.cast("decimal(38,2)").alias("amount"))
        for i, name, val in ((1, "Revenue", z["revenue"]), (2, "COGS", z["cogs"]),
                             (3, "Gross Profit", z["gross_profit"]), (4, "Operating Expenses", z["expenses"]),
                             (5, "Net", z["gross_profit"] - z["expenses"]))])).alias("s"))
    return steps.select("s.*")


def monthly_revenue_vs_expenses(revenue: DataFrame, expenses: DataFrame, p: Period) -> DataFrame:
    """Monthly revenue and expenses in millions with their difference; a missing side is 0.

    Both sides are unioned and summed per month, which needs no full outer join.
    """
    rev = in_period(revenue, "order_date", p).select(
        "month", F.col("revenue").alias("r"), F.lit(None).cast("decimal(18,2)").alias("e"))
    exp = in_period(expenses, "expense_date", p).select(
        "month", F.lit(None).cast("decimal(18,2)").alias("r"), F.col("amount").alias("e"))
    per = rev.unionByName(exp).groupBy("month").agg(total("r").alias("r"), total("e").alias("e"))
    r, e = zero_if_null("r"), zero_if_null("e")
    return per.select("month", month_label("month").alias("label"),
                      millions(r).alias("revenue_m"), millions(e).alias("expenses_m"),
                      millions(r - e).alias("net_m"))


def overview_kpis(profit: DataFrame, expenses: DataFrame, position: DataFrame, ar: DataFrame, p: Period,
                  as_of: dt.date, balance="10000000.00") -> DataFrame:
    """Overview KPI row against the previous period; always one row.

    Revenue, orders per line, gross profit, COGS, margin (its change in
    percentage points), order value and expenses, then the latest cumulative
    cash, open receivables, mean monthly burn and runway in months.
    """
    d = F.col("order_date")
    cur, prev = p.contains(d), p.previous().contains(d)
    rows = in_either(profit, "order_date", p)
    sums = rows.agg(
        total(F.when(cur, F.col("revenue"))).alias("revenue"),
        total(F.when(prev, F.col("revenue"))).alias("prev_revenue"),
        total(F.when(cur, F.col("gross_profit"))).alias("gross_profit"),
        total(F.when(prev, F.col("gross_profit"))).alias("prev_gross_profit"),
        total(F.when(cur, F.col("cogs"))).alias("cogs"),
        F.count(F.when(cur, F.col("order_id"))).alias("orders"),
        F.count(F.when(prev, F.col("order_id"))).alias("prev_orders"),
        F.count(F.when(cur & (F.col("service_line") == DELIVERY), F.col("order_id"))).alias("delivery_orders"),
        F.count(F.when(cur & (F.col("service_line") == PROCUREMENT), F.col("order_id")))
         .alias("procurement_orders"))
    e = F.col("expense_date")
    exp = in_either(expenses, "expense_date", p).agg(
        total(F.when(p.contains(e), F.col("amount"))).alias("expenses"),
        total(F.when(p.previous().contains(e), F.col("amount"))).alias("prev_expenses"))
    recv = ar.agg(total("outstanding").alias("receivables"))
    burn = burn_and_runway(position, as_of, balance).select("burn", "cash", "runway_months")
    z = {c: zero_if_null(c) for c in ("revenue", "prev_revenue", "gross_profit", "prev_gross_profit", "cogs",
                                       "expenses", "prev_expenses", "receivables")}
    margin = F.when(z["revenue"] > 0, z["gross_profit"].cast("double") * 100.0 / z["revenue"].cast("double"))
    prev_margin = F.when(z["prev_revenue"] > 0,
                         z["prev_gross_profit"].cast("double") * 100.0 / z["prev_revenue"].cast("double"))
    return sums.crossJoin(exp).crossJoin(recv).crossJoin(burn).select(
        z["revenue"].alias("revenue"), z["prev_revenue"].alias("prev_revenue"),
        pct_change(z["revenue"], z["prev_revenue"]).alias("revenue_change_pct"),
        "orders", "prev_orders", "delivery_orders", "procurement_orders",
        z["gross_profit"].alias("gross_profit"), z["prev_gross_profit"].alias("prev_gross_profit"),
        pct_change(z["gross_profit"], z["prev_gross_profit"]).alias("gross_profit_change_pct"),
        z["cogs"].alias("cogs"), F.coalesce(margin, F.lit(0.0)).alias("margin_pct"),
        F.when(F.coalesce(prev_margin, F.lit(0.0)) != 0, F.coalesce(margin, F.lit(0.0)) - prev_margin)
         .alias("margin_change_pp"),
        ratio(z["revenue"], F.col("orders")).alias("order_value"),
        z["expenses"].alias("expenses"), z["prev_expenses"].alias("prev_expenses"),
        pct_change(z["expenses"], z["prev_expenses"]).alias("expenses_change_pct"),
        "cash", z["receivables"].alias("receivables"), "burn", "runway_months")
