"""Revenue and profitability reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_label, short_month_label
from finmart.functions.ratios import millions, pct_change, ratio, share_pct
from finmart.functions.text import unknown_if_blank
from finmart.plans.finance import DELIVERY, PROCUREMENT, SERVICE_LINES
from finmart.plans.periods import Period, in_either, in_period
from finmart.plans.reports.common import filter_lines, top_k, total, whole, zero_if_null


def revenue_period_comparison(profit: DataFrame, p: Period) -> DataFrame:
    """Revenue, orders and gross profit per service line for a period and the one before it."""
    cur, prev = p.contains(F.col("order_date")), p.previous().contains(F.col("order_date"))
    agg = in_either(profit, "order_date", p).groupBy("service_line").agg(
        total(F.when(cur, F.col("revenue"))).alias("revenue"),
        total(F.when(prev, F.col("revenue"))).alias("prev_revenue"),
        F.count(F.when(cur, F.col("order_id"))).alias("orders"),
        F.count(F.when(prev, F.col("order_id"))).alias("prev_orders"),
        total(F.when(cur, F.col("gross_profit"))).alias("gross_profit"),
        total(F.when(prev, F.col("gross_profit"))).alias("prev_gross_profit"))
    return agg.select(
        "service_line", zero_if_null("revenue").alias("revenue"), zero_if_null("prev_revenue").alias("prev_revenue"),
        "orders", "prev_orders", zero_if_null("gross_profit").alias("gross_profit"),
        zero_if_null("prev_gross_profit").alias("prev_gross_profit"),
        pct_change(zero_if_null("revenue"), zero_if_null("prev_revenue")).alias("revenue_change_pct"))


def monthly_revenue_by_line(revenue: DataFrame, p: Period) -> DataFrame:
    """Revenue per month and line, each line's period total and its share of all lines."""
    monthly = in_period(revenue, "order_date", p).groupBy("month", "service_line").agg(total("revenue").alias("revenue"))
    line_total = F.sum("revenue").over(Window.partitionBy("service_line"))
    grand = F.sum("revenue").over(whole())
    return monthly.select(
        "month", month_label("month").alias("label"), "service_line",
        millions("revenue").alias("revenue_m"), millions(line_total).alias("line_total_m"),
        share_pct(line_total, grand).alias("line_share_pct"))


def monthly_revenue_pivot(revenue: DataFrame, p: Period) -> DataFrame:
    """Monthly revenue in millions with one column per service line (0 when absent)."""
    pivoted = (in_period(revenue, "order_date", p).groupBy("month").pivot("service_line", list(SERVICE_LINES))
               .agg(total("revenue")))
    return pivoted.select(
        "month", short_month_label("month").alias("label"),
        *[F.coalesce(millions(F.col(line)), F.lit(0.0)).alias(f"{line}_m") for line in SERVICE_LINES])


def monthly_pnl(profit: DataFrame, p: Period, lines: Sequence[str] | None = None) -> DataFrame:
    """Monthly revenue, gross profit and margin per line, with the plain mean of the margins."""
    monthly = filter_lines(in_period(profit, "order_date", p), lines).groupBy("month", "service_line").agg(
        total("revenue").alias("revenue"), total("gross_profit").alias("gross_profit"))
    margin = F.when(F.col("revenue") > 0, F.col("gross_profit").cast("double") * 100.0 / F.col("revenue").cast("double"))
    return (monthly.withColumn("margin_pct", margin)
            .select("month", month_label("month").alias("label"), "service_line",
                    millions("revenue").alias("revenue_m"), millions("gross_profit").alias("gross_profit_m"),
                    "margin_pct", F.avg("margin_pct").over(whole()).alias("mean_margin_pct")))


def revenue_growth(revenue: DataFrame, p: Period, lines: Sequence[str] | None = None) -> DataFrame:
    """Month-over-month growth against the latest earlier month that has revenue rows.

    The lag runs over one row per month, so its single-partition window stays small.
    """
    monthly = filter_lines(in_period(revenue, "order_date", p), lines).groupBy("month").agg(total("revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = F.when(prev > 0, F.round((F.col("revenue") - prev) * 100 / prev, 1).cast("double")).otherwise(F.lit(0.0))
    return monthly.select("month", month_label("month").alias("label"), millions("revenue").alias("revenue_m"),
                          F.coalesce(growth, F.lit(0.0)).alias("growth_pct"))


def top_customers_by_profit(profit: DataFrame, p: Period, lines: Sequence[str] | None = None,
                            n: int = 20) -> DataFrame:
    """Top customers by revenue per name and line, with profit, margin and share of all revenue."""
    rows = filter_lines(in_period(profit, "order_date", p), lines)
    per = rows.groupBy(unknown_if_blank("customer_name").alias("customer_name"), "service_line").agg(
        total("revenue").alias("revenue"), total("gross_profit").alias("gross_profit"),
        F.count("order_id").alias("orders"))
    grand = rows.agg(total("revenue").alias("__all"))
    ranked = top_k(per, n, [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last(),
                            F.col("service_line").asc_nulls_last()])
    margin = F.when(F.col("revenue") > 0, F.round(F.col("gross_profit") * 100 / F.col("revenue"), 1))
    share = F.when(F.col("__all") != 0, F.round(F.col("revenue") * 100 / F.col("__all"), 1))
    return ranked.crossJoin(grand).select(
        "rank", "customer_name", "service_line", "revenue", "gross_profit", "orders",
        margin.cast("decimal(9,1)").alias("margin_pct"), share.cast("decimal(9,1)").alias("share_pct"))


def profit_by_line(profit: DataFrame, p: Period, lines: Sequence[str] | None = None) -> DataFrame:
    """Revenue, COGS, profit, margin and orders per line and overall, for a period and the one before.

    One ``rollup`` computes the lines and the total in one aggregation; the
    grouping id tells the total row from a NULL line.
    """
    rows = in_either(filter_lines(profit, lines), "order_date", p)
    cur, prev = p.contains(F.col("order_date")), p.previous().contains(F.col("order_date"))
    agg = rows.rollup("service_line").agg(
        F.grouping_id().alias("__gid"),
        total(F.when(cur, F.col("revenue"))).alias("revenue"),
        total(F.when(cur, F.col("cogs"))).alias("cogs"),
        total(F.when(cur, F.col("gross_profit"))).alias("gross_profit"),
        F.count(F.when(cur, F.col("order_id"))).alias("orders"),
        total(F.when(prev, F.col("revenue"))).alias("prev_revenue"),
        total(F.when(prev, F.col("gross_profit"))).alias("prev_gross_profit"),
        F.count(F.when(prev, F.col("order_id"))).alias("prev_orders"))
    z = {c: zero_if_null(c) for c in ("revenue", "cogs", "gross_profit", "prev_revenue", "prev_gross_profit")}
    margin = F.when(z["revenue"] > 0, F.round(z["gross_profit"] * 100 / z["revenue"], 1))
    return agg.select(
        "service_line", (F.col("__gid") == 1).alias("is_total"),
        z["revenue"].alias("revenue"), z["cogs"].alias("cogs"), z["gross_profit"].alias("gross_profit"),
        "orders", margin.cast("decimal(9,1)").alias("margin_pct"),
        F.when(F.col("orders") > 0, z["revenue"].cast("double") / F.col("orders")).alias("order_value"),
        z["prev_revenue"].alias("prev_revenue"), z["prev_gross_profit"].alias("prev_gross_profit"),
        "prev_orders", pct_change(z["revenue"], z["prev_revenue"]).alias("revenue_change_pct"))


def monthly_gross_profit(profit: DataFrame, p: Period, line: str = DELIVERY) -> DataFrame:
    """Monthly gross profit in millions for one service line."""
    return (in_period(profit, "order_date", p).filter(F.col("service_line") == line).groupBy("month")
            .agg(total("gross_profit").alias("gp"))
            .select("month", month_label("month").alias("label"), millions("gp").alias("gross_profit_m")))


# Delivery payment methods that are third-party aggregators.
AGGREGATORS = ("chowdeck", "glovo")
# Delivery payment channel of a lower-case payment method, first match wins; the rest is Other.
DELIVERY_CHANNELS = (
    (("chowdeck",), "Chowdeck"),
    (("glovo",), "Glovo"),
    (("transfer", "bank transfer"), "Transfer"),
    (("card",), "Card"),
    (("cash",), "Cash"),
)
# Procurement payment group of a lower-case payment method; the rest, NULL included, is Transfer.
PROCUREMENT_METHODS = (
    (("credit",), "Credit"),
    (("paystack",), "Gateway"),
    (("wallet",), "Wallet"),
)


def _map_values(c, table, default):
    expr = None
    for values, label in table:
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _split(method_is):
    """(first kind, other non-NULL kind) conditions on the payment method."""
    pm = F.col("payment_method")
    first = F.coalesce(method_is(F.lower(pm)), F.lit(False))
    other = pm.isNotNull() & ~first
    return first, other


def _line_kpis(profit: DataFrame, p: Period, line: str, first_name: str, other_name: str, method_is,
               extra_sums=()) -> DataFrame:
    rows = in_either(profit.filter(F.col("service_line") == line), "order_date", p)
    cur, prev = p.contains(F.col("order_date")), p.previous().contains(F.col("order_date"))
    first, other = _split(method_is)
    orders = F.count(F.when(cur, F.col("order_id")))
    agg = rows.agg(
        orders.alias("orders"),
        total(F.when(cur, F.col("revenue"))).alias("revenue"),
        *[total(F.when(cur, F.col(c))).alias(c) for c in extra_sums],
        total(F.when(cur, F.col("gross_profit"))).alias("gross_profit"),
        F.count(F.when(cur & first, F.col("order_id"))).alias(f"{first_name}_orders"),
        total(F.when(cur & first, F.col("revenue"))).alias(f"{first_name}_revenue"),
        F.count(F.when(cur & other, F.col("order_id"))).alias(f"{other_name}_orders"),
        total(F.when(cur & other, F.col("revenue"))).alias(f"{other_name}_revenue"),
        F.count(F.when(prev, F.col("order_id"))).alias("prev_orders"),
        total(F.when(prev, F.col("revenue"))).alias("prev_revenue"))
    zero = [c for c in ("revenue", "gross_profit", f"{first_name}_revenue", f"{other_name}_revenue", "prev_revenue",
                        *extra_sums)]
    for c in zero:
        agg = agg.withColumn(c, zero_if_null(c))
    return (agg
            .withColumn("margin_pct", F.when(F.col("revenue") > 0, F.col("gross_profit").cast("double") * 100.0
                                             / F.col("revenue").cast("double")))
            .withColumn("order_value", ratio("revenue", "orders"))
            .withColumn(f"{first_name}_share_pct", share_pct(f"{first_name}_orders", "orders"))
            .withColumn("revenue_change_pct", pct_change("revenue", "prev_revenue")))


def delivery_kpis(profit: DataFrame, p: Period) -> DataFrame:
    """Delivery headline for a period with aggregator against direct orders and the change from the previous period.

    Orders with a NULL payment method count in the totals only.
    """
    k = _line_kpis(profit, p, DELIVERY, "aggregator", "direct", lambda m: m.isin(*AGGREGATORS), ("delivery_fee",))
    return k.select("orders", "revenue", "delivery_fee", "gross_profit", "margin_pct", "order_value",
                    "aggregator_orders", "aggregator_revenue", "direct_orders", "direct_revenue",
                    "aggregator_share_pct", "prev_orders", "prev_revenue", "revenue_change_pct")


def procurement_kpis(profit: DataFrame, ar: DataFrame, p: Period) -> DataFrame:
    """Procurement headline: credit against upfront orders, change, and all open receivables."""
    k = _line_kpis(profit, p, PROCUREMENT, "credit", "upfront", lambda m: m == "credit", ("cogs",))
    recv = ar.agg(total("outstanding").alias("receivables"), F.count(F.lit(1)).alias("invoices"),
                  F.count_distinct("customer_id").alias("debtors"))
    return k.crossJoin(recv).select(
        "orders", "revenue", "cogs", "gross_profit", "margin_pct", "order_value", "credit_orders", "credit_revenue",
        "upfront_orders", "upfront_revenue", "credit_share_pct", "prev_orders", "prev_revenue",
        "revenue_change_pct", "receivables", "invoices", "debtors")


def _line_monthly(revenue: DataFrame, p: Period, line: str, first_name: str, other_name: str, method_is):
    first, other = _split(method_is)
    rows = in_period(revenue, "order_date", p).filter(F.col("service_line") == line)
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), total("revenue").alias("revenue"),
        total(F.when(first, F.col("revenue"))).alias("__first"),
        total(F.when(other, F.col("revenue"))).alias("__other"))
    return agg.select("month", month_label("month").alias("label"), "orders",
                      millions("revenue").alias("revenue_m"), ratio("revenue", "orders").alias("order_value"),
                      millions("__first").alias(f"{first_name}_m"), millions("__other").alias(f"{other_name}_m"))


def delivery_monthly(revenue: DataFrame, p: Period) -> DataFrame:
    """Monthly delivery orders, revenue, order value and aggregator against direct revenue."""
    return _line_monthly(revenue, p, DELIVERY, "aggregator", "direct", lambda m: m.isin(*AGGREGATORS))


def procurement_monthly(revenue: DataFrame, p: Period) -> DataFrame:
    """Monthly procurement orders, revenue, order value, credit and upfront revenue."""
    return _line_monthly(revenue, p, PROCUREMENT, "credit", "upfront", lambda m: m == "credit")


def delivery_channel_mix(revenue: DataFrame, p: Period) -> DataFrame:
    """Delivery orders and revenue by payment channel."""
    rows = in_period(revenue, "order_date", p).filter(F.col("service_line") == DELIVERY)
    channel = _map_values(F.lower("payment_method"), DELIVERY_CHANNELS, "Other")
    return rows.groupBy(channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), millions(total("revenue")).alias("revenue_m"))


def procurement_payment_mix(revenue: DataFrame, p: Period) -> DataFrame:
    """Procurement orders and revenue by payment method group."""
    rows = in_period(revenue, "order_date", p).filter(F.col("service_line") == PROCUREMENT)
    method = _map_values(F.lower("payment_method"), PROCUREMENT_METHODS, "Transfer")
    return rows.groupBy(method.alias("method")).agg(
        F.count(F.lit(1)).alias("orders"), millions(total("revenue")).alias("revenue_m"))


def delivery_top_customers(revenue: DataFrame, p: Period, n: int = 15) -> DataFrame:
    """The delivery customers with most revenue; blank names group as 'Unknown'."""
    rows = in_period(revenue, "order_date", p).filter(F.col("service_line") == DELIVERY)
    per = rows.groupBy(unknown_if_blank("customer_name").alias("customer_name")).agg(
        F.count(F.lit(1)).alias("orders"), total("revenue").alias("revenue"))
    ranked = top_k(per, n, [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()])
    return ranked.select("rank", "customer_name", "orders", "revenue",
                         ratio("revenue", "orders").alias("order_value"))


def procurement_top_customers(revenue: DataFrame, p: Period, n: int = 15) -> DataFrame:
    """The procurement customers with most revenue, with credit and upfront revenue."""
    first, other = _split(lambda m: m == "credit")
    rows = in_period(revenue, "order_date", p).filter(F.col("service_line") == PROCUREMENT)
    per = rows.groupBy(unknown_if_blank("customer_name").alias("customer_name")).agg(
        F.count(F.lit(1)).alias("orders"), total("revenue").alias("revenue"),
        total(F.when(first, F.col("revenue"))).alias("credit_revenue"),
        total(F.when(other, F.col("revenue"))).alias("upfront_revenue"))
    ranked = top_k(per, n, [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()])
    return ranked.select("rank", "customer_name", "orders", "revenue",
                         ratio("revenue", "orders").alias("order_value"),
                         "credit_revenue", "upfront_revenue")
