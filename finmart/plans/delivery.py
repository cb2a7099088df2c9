"""Delivery marketplace marts: dimensions, the orders fact, product lines,
fulfilment timeline, line items, wallet activity and platform fees.

Order documents carry their lines and status history as nested arrays.
Stage times are read with ``filter`` on the array instead of correlated
subqueries, and lines are exploded only where a line grain is the output.
Dimension joins are plain equi-joins: Spark broadcasts a side only when its
measured size is under the broadcast threshold, and adaptive execution splits
the partitions of the busiest chain customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import minutes_between
from finmart.functions.text import md5_key, person_name, replace_bare_nan
from finmart.functions.values import MONEY, TOTAL, money


def current_orders(landed: DataFrame) -> DataFrame:
    """Current version of each landed order document."""
    from finmart.operators.dedup import latest_version
    return latest_version(landed)


ADDRESS_SCHEMA = "struct<lga:string,state:string,streetAddress:string>"
STAGES = ("accepted", "preparing", "ready", "shipped", "delivered")


def dim_branches(branches: DataFrame) -> DataFrame:
    """Branch dimension, as landed."""
    return branches.select(
        F.col("_id").alias("branch_id"), "name", "address", "state", "lga",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        F.col("isHeadquarters").alias("is_headquarters"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("isActive").alias("active"))


def dim_delivery_customers(customers: DataFrame) -> DataFrame:
    """Current delivery customers: business name, type, active flag, timestamps."""
    return customers.select(
        F.col("_id").alias("customer_id"), F.col("businessName").alias("business_name"), "active",
        F.col("businessType").alias("business_type"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))


def order_lines(orders: DataFrame, outer: bool = False) -> DataFrame:
    """One row per product line with its 0-based ``line_no`` and the order's columns."""
    explode = F.posexplode_outer if outer else F.posexplode
    return orders.select("*", explode("products").alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int"))


def dim_delivery_products(products: DataFrame) -> DataFrame:
    """Current menu products: price, unit, owner, branch and whether they are offered."""
    return products.select(
        F.col("_id").alias("product_id"), "name", "description", money("unitPrice").alias("unit_price"), "unit",
        F.col("customer").alias("customer_id"), F.col("branch").alias("branch_id"),
        F.col("inStock").alias("in_stock"), "active",
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))


DISCOUNT_SCHEMA = "array<struct<title:string,type:string,value:double>>"


def dim_discounts(orders: DataFrame) -> DataFrame:
    """Discounts applied on order lines, one row per title, type and value.

    Lines carry their discounts as JSON text. Usage is the number of lines that
    carried the discount, ``total_value`` its value times usage, and the date
    range runs from the first to the last order that used it ('Mar 1 - Mar 15').
    """
    applied = order_lines(orders).select(
        F.explode(F.from_json(F.col("line.productDetails.discounts"), DISCOUNT_SCHEMA)).alias("x"),
        "createdAt", "updatedAt")
    per_discount = (applied.filter(F.col("x").isNotNull())
                    .groupBy(F.col("x.title").alias("title"), F.col("x.type").alias("type"),
                             F.col("x.value").alias("value"))
                    .agg(F.count(F.lit(1)).alias("usage_count"),
                         F.min("createdAt").alias("starts_at"), F.max("createdAt").alias("ends_at"),
                         F.max("updatedAt").alias("updated_at")))
    label = F.when(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull(),
                   F.concat(F.date_format("starts_at", "MMM d"), F.lit(" - "), F.date_format("ends_at", "MMM d")))
    return per_discount.select(
        md5_key(F.coalesce("title", F.lit("")), F.lit("|"), F.coalesce("type", F.lit("")), F.lit("|"),
                F.coalesce(F.col("value").cast("string"), F.lit(""))).alias("discount_id"),
        "title", "type", F.col("value").cast("decimal(18,2)").alias("value"),
        "starts_at", "ends_at", "usage_count", "updated_at",
        (F.col("value").cast("decimal(18,2)") * F.col("usage_count")).cast("decimal(38,2)").alias("total_value"),
        label.alias("date_range"))


def address_parts(address) -> F.Column:
    """Parse address JSON after turning bare NaN tokens into nulls."""
    return F.from_json(replace_bare_nan(address), ADDRESS_SCHEMA)


def _names(customers: DataFrame, branches: DataFrame):
    cust = customers.select(F.col("_id").alias("__cid"), F.col("businessName").alias("customer_name"))
    br = branches.select(F.col("_id").alias("__bid"), F.col("name").alias("branch_name"))
    return cust, br


def fact_delivery_orders(orders: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Every current delivery order with customer and branch names, area and money."""
    cust, br = _names(customers, branches)
    addr = address_parts(F.col("address"))
    return (orders
            .join(cust, F.col("customer") == F.col("__cid"), "left")
            .join(br, F.col("branch") == F.col("__bid"), "left")
            .select(
                F.col("_id").alias("order_id"), F.to_date("createdAt").alias("order_date"),
                F.col("createdAt").alias("created_at"),
                F.col("branch").alias("branch_id"), "branch_name",
                F.col("customer").alias("customer_id"), "customer_name",
                F.col("orderType").alias("order_type"), F.col("deliveryType").alias("delivery_type"),
                "status", "channel", addr["lga"].alias("lga"), addr["state"].alias("state"),
                F.col("paymentMethod").alias("payment_method"), F.col("paymentStatus").alias("payment_status"),
                F.lit(1).cast("bigint").alias("orders"),
                money("totalPrice").alias("sales"), money("discount").alias("discount"),
                money("deliveryFee").alias("delivery_fee"), money("serviceCharge").alias("service_charge"),
                money("subtotal").alias("subtotal"),
                F.col("updatedAt").alias("updated_at")))


FACT_DELIVERY_ORDER_COLUMNS = [
    "order_id", "order_date", "created_at", "branch_id", "branch_name", "customer_id", "customer_name",
    "order_type", "delivery_type", "status", "channel", "lga", "state", "payment_method", "payment_status",
    "orders", "sales", "discount", "delivery_fee", "service_charge", "subtotal",
]


def fact_order_products(orders: DataFrame, menu_categories: DataFrame) -> DataFrame:
    """Order lines aggregated per order and product, with the menu category name.

    The aggregate runs on the order-id partitioning left by the current-version
    step; the category lookup joins the smaller aggregated rows.
    """
    lines = order_lines(orders).select(
        F.col("_id").alias("order_id"),
        F.col("line.product").alias("product_id"),
        F.col("line.productDetails.name").alias("product_name"),
        F.col("line.productDetails.category").alias("category_id"),
        F.col("line.productDetails.branch").alias("product_branch_id"),
        F.col("line.productDetails.customer").alias("product_customer_id"),
        F.coalesce(F.col("line.unit"), F.col("line.productDetails.unit")).alias("unit"),
        F.col("customer").alias("customer_id"), F.col("branch").alias("branch_id"),
        F.col("updatedAt").alias("updated_at"),
        F.col("line.quantity").alias("quantity"),
        money(F.col("line.price")).alias("price"))
    keys = ["order_id", "product_id", "product_name", "category_id", "product_branch_id",
            "product_customer_id", "unit", "customer_id", "branch_id", "updated_at"]
    agg = lines.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("price").cast(MONEY).alias("unit_price_sum"),
        F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("amount"))
    cats = menu_categories.select(F.col("_id").alias("__cat"), F.col("name").alias("category_name"))
    return agg.join(cats, F.col("category_id") == F.col("__cat"), "left").select(
        "order_id", "product_id", "product_name", "category_id", "category_name", "product_branch_id",
        "product_customer_id", "unit", "customer_id", "branch_id", "updated_at", "quantity",
        "unit_price_sum", "amount")


def _stage(title: str, field: str):
    return F.get(F.filter(F.coalesce(F.col("timeline"), F.array()), lambda e: e["title"] == title), 0)[field]


def fact_order_timeline(orders: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per current order, the time of each fulfilment stage and minutes from acceptance to delivery.

    A stage is the first timeline element with that exact title; acceptance
    reads its creation time, the later stages their update time.
    """
    cust, br = _names(customers, branches)
    stages = {s: _stage(s, "createdAt" if s == "accepted" else "updatedAt") for s in STAGES}
    return (orders
            .join(cust, F.col("customer") == F.col("__cid"), "left")
            .join(br, F.col("branch") == F.col("__bid"), "left")
            .select(
                F.col("_id").alias("order_id"), F.col("customer").alias("customer_id"), "customer_name",
                F.col("branch").alias("branch_id"), "branch_name", F.col("user").alias("user_id"),
                F.col("orderType").alias("order_type"), F.col("deliveryType").alias("delivery_type"),
                "status", "channel", "duration",
                F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
                *[stages[s].alias(f"{s}_at") for s in STAGES])
            .withColumn("fulfilment_minutes", minutes_between("accepted_at", "delivered_at")))


def date_label(created_at, as_of: dt.date):
    """'Today', 'Yesterday' or a date like 'Mar 01, 2024', relative to ``as_of``."""
    d = F.to_date(created_at)
    return (F.when(d == F.lit(as_of), F.lit("Today"))
             .when(d == F.date_sub(F.lit(as_of), 1), F.lit("Yesterday"))
             .otherwise(F.date_format(d, "MMM dd, yyyy")))


def order_line_items(orders: DataFrame, users: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per order line with the buyer's name, amount and a relative date label."""
    u = users.select(F.col("_id").alias("__uid"), person_name("firstName", "lastName").alias("__buyer"))
    c = customers.select(F.col("_id").alias("__cid"), F.col("businessName").alias("business_name"))
    lines = order_lines(orders)
    price = money(F.col("line.price"))
    return (lines
            .join(u, F.col("user") == F.col("__uid"), "left")
            .join(c, F.col("customer") == F.col("__cid"), "left")
            .select(
                F.col("_id").alias("order_id"), "line_no", "reference", F.col("customer").alias("customer_id"),
                "business_name", F.coalesce(F.col("__buyer"), F.lit("Guest")).alias("buyer_name"),
                F.col("paymentStatus").alias("payment_status"),
                date_label(F.col("createdAt"), as_of).alias("date_label"),
                F.col("orderType").alias("channel"), F.col("deliveryType").alias("delivery_type"), "status",
                F.col("paymentMethod").alias("payment_method"), F.col("updatedAt").alias("updated_at"),
                F.col("line.product").alias("product_id"), F.col("line.productDetails.name").alias("product_name"),
                F.col("line.quantity").alias("quantity"), price.alias("price"),
                (price * F.col("line.quantity")).cast(MONEY).alias("amount"),
                F.col("line.productDetails.discounts").alias("discounts")))


def fact_wallet_balances(wallets: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Balances of current wallets summed by customer, branch, active flag and creation date. Missing amounts count as 0."""
    keys = ["customer_id", "branch_id", "active", "created_date"]
    sums = (wallets.withColumns({"customer_id": F.col("customer"), "branch_id": F.col("branch"),
                                 "created_date": F.to_date("createdAt")})
            .groupBy(*keys).agg(*[F.coalesce(F.sum(money(c)), F.lit(0)).cast(TOTAL).alias(name) for c, name in (
                ("balance", "balance"), ("currentBalance", "current_balance"), ("tempBalance", "temp_balance"))],
                F.count("*").alias("wallets")))
    cust, br = _names(customers, branches)
    return (sums.join(cust, F.col("customer_id") == F.col("__cid"), "left")
            .join(br, F.col("branch_id") == F.col("__bid"), "left")
            .select("customer_name", "branch_name", *keys, "balance", "current_balance", "temp_balance", "wallets"))


def fact_platform_fee(ledger: DataFrame) -> DataFrame:
    """Daily sum of the platform's revenue ledger; debits are negative entries."""
    return ledger.groupBy(F.to_date("createdAt").alias("fee_date")).agg(
        F.coalesce(F.sum(money("amount")), F.lit(0)).cast(TOTAL).alias("amount"), F.count("*").alias("entries"))
