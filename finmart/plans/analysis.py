"""Customer retention, menu sales and the comparison of reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.ratios import pct_change, share_pct
from finmart.functions.values import TOTAL, money, zero_total
from finmart.plans.periods import Period

PRESETS = {
    "Month to Date": "month_to_date",
    "Last 30 Days": "last_30_days",
    "Last 90 Days": "last_90_days",
    "This Year": "this_year",
    "Last 12 Months": "last_12_months",
    "All Time": "all_time",
}
CUSTOM = "Custom Range"


def customer_retention_cohorts(revenue: DataFrame) -> DataFrame:
    """How many customers of each first month order again in later months, per service line.

    Orders are first summed per customer and month, so a customer with very many orders is one row a month from then on.
    """
    monthly = (revenue.where("customer_id is not null").groupBy("service_line", "customer_id", "month")
               .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("service_line", "customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (monthly.withColumn("cohort_month", first).withColumn("months_since", since)
               .groupBy("service_line", "cohort_month", "months_since")
               .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders"),
                    zero_total(F.sum("revenue")).alias("revenue")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("service_line", "cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "service_line", "cohort_month", "months_since", "cohort_size", "active_customers", "orders", "revenue",
        share_pct("active_customers", "cohort_size").alias("retention_pct"))


def menu_product_sales(orders: DataFrame, products: DataFrame, p: Period) -> DataFrame:
    """Sales of every catalogue product in a period, and of sold products that the catalogue lacks.

    Lines are summed per order and product before they are summed per product, which counts distinct orders
    without a distinct aggregate.
    """
    lines = (orders.where((F.lower("status") == "delivered") & p.contains(F.to_date("createdAt")))
             .select("_id", F.to_date("createdAt").alias("day"), F.explode("products").alias("line")))
    sold = (lines.select("_id", "day", F.col("line.product").alias("sold_id"), F.col("line.quantity").alias("quantity"),
                         (money(F.col("line.price")) * F.col("line.quantity")).cast(TOTAL).alias("amount"))
            .groupBy("_id", "sold_id").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"),
                                           F.max("day").alias("day"))
            .groupBy("sold_id").agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"),
                                    F.sum("amount").alias("amount"), F.max("day").alias("last_sold")))
    catalogue = products.select(F.col("_id").alias("listed_id"), "name", "active", money("unitPrice").alias("list_price"))
    total = sold.agg(F.sum("amount").alias("total"))
    amount = zero_total("amount")
    return (catalogue.join(sold, F.col("listed_id") == F.col("sold_id"), "full").crossJoin(total)
            .select(F.coalesce("listed_id", "sold_id").alias("product_id"), "name", "active",
                    F.col("listed_id").isNotNull().alias("in_catalogue"), "list_price",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"), amount.alias("amount"), "last_sold",
                    share_pct(amount, "total").alias("share_pct")))


def _previous(p: Period) -> Period:
    """The period before, as the period picker shows it: a single day is compared with the two days before it."""
    end = p.start - dt.timedelta(days=1)
    return Period(end - max(p.end - p.start, dt.timedelta(days=1)), end)


def period_preset_comparison(profit: DataFrame, expenses: DataFrame, as_of: dt.date, custom: Period) -> DataFrame:
    """Revenue, profit, orders and expenses of every preset period against the period before it.

    Both marts are read once and summed by day; the presets, which overlap, then share these daily sums.
    """
    periods = {name: Period.preset(key, as_of) for name, key in PRESETS.items()} | {CUSTOM: custom}
    presets = profit.sparkSession.createDataFrame(
        [(name, p.start, p.end, _previous(p).start, _previous(p).end) for name, p in periods.items()],
        "preset string, start_date date, end_date date, prev_start date, prev_end date")
    nothing = F.lit(None).cast(TOTAL)
    daily = (profit.groupBy(F.col("order_date").alias("day"))
             .agg(F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("gross_profit").cast(TOTAL).alias("gross_profit"),
                  F.count("*").alias("orders"), nothing.alias("expenses"))
             .unionByName(expenses.groupBy(F.col("expense_date").alias("day"))
                          .agg(F.sum("amount").cast(TOTAL).alias("expenses")), allowMissingColumns=True))
    now, before = F.col("day") >= F.col("start_date"), F.col("day") < F.col("start_date")
    sums = []
    for name in ("revenue", "gross_profit", "orders", "expenses"):
        for label, when in ((name, now), (f"prev_{name}", before)):
            total = F.sum(F.when(when, F.col(name)))
            sums.append((F.coalesce(total, F.lit(0)) if name == "orders" else zero_total(total)).alias(label))
    keys = ["preset", "start_date", "end_date", "prev_start", "prev_end"]
    compared = presets.join(daily, F.col("day").between(F.col("prev_start"), F.col("end_date")), "left").groupBy(*keys).agg(*sums)
    return compared.select(*keys, *[c for name in ("revenue", "gross_profit", "orders", "expenses") for c in (
        name, f"prev_{name}", pct_change(name, f"prev_{name}").alias(f"{name}_change_pct"))])
