"""Expense reports over the settled debits of ``fact_expenses``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import month_label
from finmart.functions.ratios import millions, pct_change, share_pct
from finmart.plans.periods import Period, in_either, in_period
from finmart.plans.reports.common import total, whole, zero_if_null


def expenses_by_group(expenses: DataFrame, p: Period) -> DataFrame:
    """Amount and count by expense group and fixed/variable type, with subtotals.

    A ``cube`` yields every group-and-type cell, each group's subtotal, each
    type's subtotal and the grand total in one aggregation; the flags say which
    key a subtotal row rolls up.
    """
    agg = in_period(expenses, "expense_date", p).cube("expense_group", "expense_type").agg(
        F.grouping("expense_group").alias("g"), F.grouping("expense_type").alias("t"),
        total("amount").alias("amount"), F.count(F.lit(1)).alias("txn_count"))
    return agg.select("expense_group", "expense_type", (F.col("g") == 1).alias("all_groups"),
                      (F.col("t") == 1).alias("all_types"), "amount", "txn_count")


def expenses_by_category(expenses: DataFrame, p: Period) -> DataFrame:
    """Amount, count and share (1 place) by category and group in a period."""
    per = in_period(expenses, "expense_date", p).groupBy("category", "expense_group").agg(
        total("amount").alias("amount"), F.count(F.lit(1)).alias("txn_count"))
    return per.withColumn("share_pct", F.round(share_pct("amount", F.sum("amount").over(whole())), 1))


def monthly_expenses(expenses: DataFrame, p: Period) -> DataFrame:
    """Monthly amount by group and type, and by group alone (``expense_type`` NULL, ``by_type`` false)."""
    agg = (in_period(expenses, "expense_date", p)
           .groupingSets([["month", "expense_group", "expense_type"], ["month", "expense_group"]],
                         "month", "expense_group", "expense_type")
           .agg(F.grouping("expense_type").alias("t"), total("amount").alias("amount"),
                F.count(F.lit(1)).alias("txn_count")))
    return agg.select("month", month_label("month").alias("label"), "expense_group", "expense_type",
                      (F.col("t") == 0).alias("by_type"), millions("amount").alias("amount_m"), "amount",
                      "txn_count")


def expense_detail(expenses: DataFrame, p: Period, groups: Sequence[str] = (), types: Sequence[str] = (),
                   n: int = 500) -> DataFrame:
    """The latest ``n`` expenses of a period, then filtered by group and type.

    The filters apply after the limit, as on the expenses page: narrowing the
    group does not reach further back in time.
    """
    latest = (in_period(expenses, "expense_date", p)
              .orderBy(F.col("expense_date").desc(), F.col("amount").desc_nulls_last(), F.col("txn_id").asc())
              .limit(n))
    if groups:
        latest = latest.filter(F.col("expense_group").isin(*groups))
    if types:
        latest = latest.filter(F.col("expense_type").isin(*types))
    return latest.select("txn_id", "expense_date", "category", "expense_group", "expense_type", "narration",
                         "reference", "account_id", "amount", "fee")


def expense_kpis(expenses: DataFrame, revenue: DataFrame, p: Period) -> DataFrame:
    """Totals, fixed and variable split, share of revenue and the largest expense group; one row."""
    d = F.col("expense_date")
    cur, prev = p.contains(d), p.previous().contains(d)
    rows = in_either(expenses, "expense_date", p)
    kpi = rows.agg(
        total(F.when(cur, F.col("amount"))).alias("total"),
        total(F.when(cur & (F.col("expense_type") == "Fixed"), F.col("amount"))).alias("fixed"),
        total(F.when(cur & (F.col("expense_type") == "Variable"), F.col("amount"))).alias("variable"),
        F.count(F.when(cur, F.lit(1))).alias("txn_count"),
        total(F.when(prev, F.col("amount"))).alias("prev_total"))
    rev = in_period(revenue, "order_date", p).agg(total("revenue").alias("revenue"))
    top_group = (in_period(expenses, "expense_date", p).groupBy("expense_group").agg(total("amount").alias("a"))
                 .agg(F.max_by("expense_group", F.struct(F.coalesce("a", F.lit(0)), F.col("expense_group")))
                      .alias("largest_group")))
    z = {c: zero_if_null(c) for c in ("total", "fixed", "variable", "prev_total", "revenue")}
    return kpi.crossJoin(rev).crossJoin(top_group).select(
        z["total"].alias("total"), z["fixed"].alias("fixed"), z["variable"].alias("variable"), "txn_count",
        z["prev_total"].alias("prev_total"), pct_change(z["total"], z["prev_total"]).alias("total_change_pct"),
        z["revenue"].alias("revenue"),
        F.when(z["revenue"] > 0, z["total"].cast("double") * 100.0 / z["revenue"].cast("double"))
         .alias("pct_of_revenue"),
        share_pct(z["fixed"], z["total"]).alias("fixed_share_pct"), "largest_group")
