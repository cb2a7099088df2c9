"""How orders and customers behave over time: status paths, baskets, active customers and restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_start
from finmart.functions.values import TOTAL, money, zero_total
from finmart.plans.delivery import STAGES
from finmart.plans.finance import DELIVERY, PROCUREMENT, earns_delivery, earns_procurement

USUAL_ORDER = (*STAGES, "cancelled")


def _steps(events: DataFrame, service_line: str) -> DataFrame:
    """Steps between the events ``(order, title, at)`` of each order, summed per pair of titles."""
    def rank(title):
        place = F.array_position(F.array(*map(F.lit, USUAL_ORDER)), title)
        return F.struct(F.when(place == 0, len(USUAL_ORDER) + 1).otherwise(place), title)

    once = (events.select("order", F.lower("title").alias("title"), "at").where("title is not null and at is not null")
            .groupBy("order", "title").agg(F.min("at").alias("at")))
    along = Window.partitionBy("order").orderBy("at", rank(F.col("title")))
    minutes = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next_at")) / 60e6
    return (once.withColumns({"next": F.lead("title").over(along), "next_at": F.lead("at").over(along)})
            .where("next is not null").groupBy(F.col("title").alias("from_status"), F.col("next").alias("to_status"))
            .agg(F.count("*").alias("orders"), F.avg(minutes).alias("avg_minutes"), F.max(minutes).alias("longest_minutes"))
            .select(F.lit(service_line).alias("service_line"), "*",
                    (rank(F.col("to_status")) < rank(F.col("from_status"))).alias("backwards")))


def order_status_paths(delivery_orders: DataFrame, procurement_timelines: DataFrame) -> DataFrame:
    """How often orders go from one status to the next, how long that takes, and which steps run backwards.

    Of equal statuses in one order the earliest counts. ``delivery_orders`` are current documents.
    """
    delivery = delivery_orders.select(F.col("_id").alias("order"), F.explode("timeline").alias("e")).select(
        "order", "e.title", F.when(F.lower("e.title") == "accepted", F.col("e.createdAt")).otherwise(F.col("e.updatedAt")).alias("at"))
    procurement = procurement_timelines.select("order", "title", F.col("createdAt").alias("at"))
    return _steps(delivery, DELIVERY).union(_steps(procurement, PROCUREMENT))


def products_ordered_together(orders: DataFrame) -> DataFrame:
    """Pairs of products in delivered orders, and how much likelier they meet than by chance (``lift``)."""
    products = F.sort_array(F.array_distinct(F.filter(F.transform("products", lambda p: p["product"]), lambda p: p.isNotNull())))
    baskets = orders.where(earns_delivery()).select(products.alias("products")).where(F.size("products") > 0)
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    together = (baskets.select(F.explode(pairs).alias("pair")).groupBy("pair.product_a", "pair.product_b")
                .agg(F.count("*").alias("together")))
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    all_orders = baskets.agg(F.count("*").alias("n"))
    counted = together
    for side in ("a", "b"):
        counted = counted.join(each.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                               f"product_{side}")
    lift = F.col("together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.crossJoin(all_orders).select("product_a", "product_b", "together", "orders_a", "orders_b", lift.alias("lift"))


def monthly_customer_sketches(revenue: DataFrame, size: int = 14) -> DataFrame:
    """Orders and a sketch of the distinct customers per service line and month; sketches of any months can be joined.

    With ``size`` 14 the standard error is under one percent.
    """
    return revenue.groupBy("service_line", "month").agg(
        F.hll_sketch_agg("customer_id", size).alias("customers"), F.count("*").alias("orders"))


def rolling_active_customers(monthly: DataFrame, windows: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Distinct customers (estimated) and orders of the last months, for every month that has rows."""
    spans = F.explode(F.array(*map(F.lit, windows))).alias("window_months")
    wanted = monthly.select("service_line", "month", spans)
    # A month counts in its own window and in those of the months after it.
    given = monthly.select("service_line", "customers", "orders", spans, F.col("month").alias("from_month")).select(
        "service_line", "window_months", "customers", "orders", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("window_months") - 1), lambda i: F.add_months("from_month", i))).alias("month"))
    keys = ["service_line", "month", "window_months"]
    return wanted.join(given, keys).groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"), F.sum("orders").alias("orders"))


def month_close_restatements(delivery_orders: DataFrame, procurement_orders: DataFrame, days_open: int = 5) -> DataFrame:
    """Revenue of every month as known when its books closed, against what is known now.

    Takes all landed versions. A month closes ``days_open`` days after it ends; until then the latest version of an
    order counts, in the month of its creation there. Versions that differ but tie are told apart in one way for both.
    """
    versions = None
    for line, orders, earns in ((DELIVERY, delivery_orders, earns_delivery()), (PROCUREMENT, procurement_orders, earns_procurement())):
        own = orders.select(F.lit(line).alias("service_line"), F.col("_id").alias("order"), F.struct(
            F.col("updatedAt").alias("at"), F.coalesce(earns, F.lit(False)).alias("earns"),
            month_start(F.to_date("createdAt")).alias("month"), money("totalPrice").alias("revenue")).alias("version"))
        versions = own if versions is None else versions.union(own)
    closing = F.add_months("month", 1) + F.make_interval(days=F.lit(days_open))
    known = F.array_max(F.filter("versions", lambda v: v["at"] < F.col("closing")))
    states = (versions.groupBy("service_line", "order").agg(F.collect_set("version").alias("versions"))
              .select("service_line", "versions", F.array_max("versions").alias("now"), F.explode(F.array_distinct(
                  F.transform("versions", lambda v: v["month"]))).alias("month"))
              .withColumn("closing", closing.cast("timestamp_ntz")).withColumn("then", known))

    def counts(state: str):
        return F.coalesce(F.col(f"{state}.earns") & (F.col(f"{state}.month") == F.col("month")), F.lit(False))

    now, then = F.col("in_now"), F.col("in_then")
    sums = (states.select("service_line", "month", counts("now").alias("in_now"), counts("then").alias("in_then"),
                          F.col("now.revenue").alias("revenue_now"), F.col("then.revenue").alias("revenue_then"))
            .where(now | then).groupBy("service_line", "month").agg(
        F.count_if(then).alias("orders_at_close"), F.count_if(now).alias("orders_now"), F.count_if(now & ~then).alias("added"),
        F.count_if(then & ~now).alias("removed"),
        F.count_if(now & then & ~F.col("revenue_now").eqNullSafe(F.col("revenue_then"))).alias("changed"),
        zero_total(F.sum(F.when(then, F.col("revenue_then")))).alias("revenue_at_close"),
        zero_total(F.sum(F.when(now, F.col("revenue_now")))).alias("revenue_now")))
    return sums.withColumn("restated", (F.col("revenue_now") - F.col("revenue_at_close")).cast(TOTAL))
