"""Finance marts: revenue, profitability, receivables, cash flow, cash position,
expenses and the customer list.

Revenue and profitability share one base plan: both service lines are read
once, each delivered order becomes one row, and cost of goods is summed inside
the order document with a higher-order ``aggregate`` instead of exploding the
lines and joining them back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_start, year_start
from finmart.functions.text import customer_display_name, md5_key
from finmart.functions.values import MONEY, TOTAL, money, nan_to_null
from finmart.plans.conform import procurement_customer_id, settled

DELIVERY = "delivery"
PROCUREMENT = "procurement"
SERVICE_LINES = (DELIVERY, PROCUREMENT)

REVENUE_COLUMNS = [
    "revenue_id", "service_line", "order_id", "reference", "customer_id", "customer_name",
    "payment_method", "payment_status", "status", "order_date", "delivered_date", "month", "year",
    "subtotal", "delivery_fee", "service_charge", "discount", "revenue",
]


def _procurement_cogs():
    """Sum of price * quantity over the document's lines; NULL or NaN price is 0, NULL quantity 1."""
    zero = F.lit(0).cast("decimal(38,6)")

    def add(acc, line):
        price = F.coalesce(nan_to_null(line["product"]["actualPrice"]), F.lit(0.0)).cast("decimal(24,6)")
        qty = F.coalesce(line["quantity"], F.lit(1)).cast("decimal(20,0)")
        return (acc + price * qty).cast("decimal(38,6)")

    return F.round(F.aggregate(F.coalesce(F.col("products"), F.array()), zero, add), 2).cast(MONEY)


def earns_delivery() -> Column:
    """Does a delivery order count as revenue?"""
    return F.lower("status") == "delivered"


def earns_procurement() -> Column:
    """Does a procurement order count as revenue?"""
    return (F.lower("status") == "delivered") & (F.lower("paymentStatus") == "paid")


def revenue_base(delivery_orders: DataFrame, delivery_customers: DataFrame | None,
                 procurement_orders: DataFrame) -> DataFrame:
    """Delivered orders of both lines with their cost of goods, one row per order.

    Inputs are current documents (one row per id). Without ``delivery_customers`` the names of delivery
    customers are NULL, which saves a join where no name is needed.
    """
    delivered = delivery_orders.filter(earns_delivery())
    if delivery_customers is None:
        delivered = delivered.withColumn("customer_name", F.lit(None).cast("string"))
    else:
        delivered = delivered.join(delivery_customers.select(
            F.col("_id").alias("__cust_id"),
            customer_display_name("businessName", "firstName", "lastName").alias("customer_name")),
            F.col("customer") == F.col("__cust_id"), "left")
    delivery = (
        delivered.select(
            F.lit(DELIVERY).alias("service_line"),
            F.col("_id").alias("order_id"),
            F.col("paystackReference").alias("reference"),
            F.col("customer").alias("customer_id"),
            "customer_name",
            F.col("paymentMethod").alias("payment_method"),
            F.col("paymentStatus").alias("payment_status"),
            "status",
            F.to_date("createdAt").alias("order_date"),
            F.lit(None).cast("date").alias("delivered_date"),
            money("subtotal").alias("subtotal"),
            money("deliveryFee").alias("delivery_fee"),
            money("serviceCharge").alias("service_charge"),
            money("discount").alias("discount"),
            money("totalPrice").alias("revenue"),
            F.lit(0).cast(MONEY).alias("cogs"),
        )
    )
    procurement = (
        procurement_orders.filter(earns_procurement())
        .select(
            F.lit(PROCUREMENT).alias("service_line"),
            F.col("_id").alias("order_id"),
            "reference",
            procurement_customer_id().alias("customer_id"),
            F.col("businessName").alias("customer_name"),
            F.col("paymentMethod").alias("payment_method"),
            F.col("paymentStatus").alias("payment_status"),
            "status",
            F.to_date("createdAt").alias("order_date"),
            F.to_date("deliveredAt").alias("delivered_date"),
            money("subtotal").alias("subtotal"),
            money("deliveryFee").alias("delivery_fee"),
            money("serviceCharge").alias("service_charge"),
            money("discount").alias("discount"),
            money("totalPrice").alias("revenue"),
            _procurement_cogs().alias("cogs"),
        )
    )
    both = delivery.unionByName(procurement)
    return both.select(
        md5_key("service_line", "order_id").alias("revenue_id"), "*",
        month_start("order_date").alias("month"), year_start("order_date").alias("year"))


def fact_revenue(delivery_orders: DataFrame, delivery_customers: DataFrame | None,
                 procurement_orders: DataFrame) -> DataFrame:
    """One revenue row per delivered order across both service lines.

    Delivery orders count when delivered (any case); procurement orders when
    delivered and paid. Rows are dated by order creation. NULL and NaN amounts
    stay NULL.
    """
    return revenue_base(delivery_orders, delivery_customers, procurement_orders).select(*REVENUE_COLUMNS)


def profitability_from_base(base: DataFrame) -> DataFrame:
    z = F.lit(0).cast(MONEY)
    amounts = {c: F.coalesce(F.col(c), z) for c in ("revenue", "subtotal", "delivery_fee",
                                                    "service_charge", "discount", "cogs")}
    gross = F.when(F.col("service_line") == DELIVERY, amounts["service_charge"]).otherwise(
        amounts["revenue"] - amounts["cogs"]).cast(MONEY)
    df = base.select(
        F.col("revenue_id").alias("profit_id"), "service_line", "order_id", "reference", "customer_id",
        "customer_name", "order_date", "month", "year",
        *[amounts[c].alias(c) for c in ("revenue", "subtotal", "delivery_fee", "service_charge", "discount")],
        F.when(F.col("service_line") == DELIVERY, z).otherwise(amounts["cogs"]).alias("cogs"),
        gross.alias("gross_profit"),
        # The payment method is kept for the line reports that split on it.
        "payment_method",
    )
    margin = F.when(F.col("revenue") > 0,
                    F.round(F.col("gross_profit") * 100 / F.col("revenue"), 2)).otherwise(F.lit(0))
    return df.withColumn("margin_pct", margin.cast("decimal(9,2)"))


PROFIT_COLUMNS = [
    "profit_id", "service_line", "order_id", "reference", "customer_id", "customer_name", "order_date",
    "month", "year", "revenue", "subtotal", "delivery_fee", "service_charge", "discount", "cogs",
    "gross_profit", "margin_pct",
]


def fact_profitability(delivery_orders: DataFrame, delivery_customers: DataFrame,
                       procurement_orders: DataFrame) -> DataFrame:
    """Cost of goods, gross profit and margin per revenue order.

    Delivery earns its service charge and has no cost of goods. Procurement
    cost is the sum over the order's lines of actual price times quantity.
    Margin is a percentage to 2 places, 0 unless revenue is positive.
    """
    base = revenue_base(delivery_orders, delivery_customers, procurement_orders)
    return profitability_from_base(base).select(*PROFIT_COLUMNS)


AR_BUCKETS = (
    # (label, order, lowest age in days, highest age in days)
    ("0-30 days", 1, 0, 30),
    ("31-60 days", 2, 31, 60),
    ("61-90 days", 3, 61, 90),
)


def aged(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Days outstanding and ageing bucket at ``as_of``, from the invoice date."""
    days = F.datediff(F.lit(as_of), F.col("invoice_date"))
    bucket = F.when(days < 0, F.lit("Unknown"))
    order = F.when(days < 0, F.lit(5))
    for label, n, lo, hi in AR_BUCKETS:
        bucket = bucket.when(days <= hi, F.lit(label))
        order = order.when(days <= hi, F.lit(n))
    return invoices.select(
        "order_id", "reference", "customer_id", "customer_name", "payment_method", "payment_status", "order_date",
        "invoice_date", days.cast("int").alias("days_outstanding"), bucket.otherwise(F.lit("90+ days")).alias("bucket"),
        order.otherwise(F.lit(4)).cast("int").alias("bucket_order"), "outstanding")


def fact_ar_aging(procurement_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Open credit receivables of procurement aged at ``as_of``, one row per invoice.

    Delivered credit orders not marked paid (NULL counts as unpaid) with a
    delivery time. The invoice date is the delivery date; the whole order total
    is outstanding.
    """
    invoices = (
        procurement_orders
        .filter((F.lower("paymentMethod") == "credit") & (F.lower("status") == "delivered")
                & (F.lower(F.coalesce(F.col("paymentStatus"), F.lit(""))) != "paid")
                & F.col("deliveredAt").isNotNull())
        .select(
            F.col("_id").alias("order_id"), "reference",
            procurement_customer_id().alias("customer_id"),
            F.col("businessName").alias("customer_name"),
            F.col("paymentMethod").alias("payment_method"),
            F.col("paymentStatus").alias("payment_status"),
            F.to_date("createdAt").alias("order_date"),
            F.to_date("deliveredAt").alias("invoice_date"),
            money("totalPrice").alias("outstanding"),
        )
    )
    return aged(invoices, as_of)


INFLOW_SOURCE_RULES = (
    # (substring of the lower-case narration, inflow source), first match wins
    ("paystack", "Paystack Settlement"),
    ("uba", "UBA Transfer"),
    ("inward", "Inward Transfer"),
)
OTHER_INFLOW = "Other Inflow"


def _first_substring(text, rules, default):
    expr = None
    for needle, label in rules:
        needles = needle if isinstance(needle, tuple) else (needle,)
        cond = F.lit(False)
        for n in needles:
            cond = cond | F.coalesce(text.contains(n), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def cash_flow_base(bank: DataFrame) -> DataFrame:
    """Settled rows as signed movements, keeping the category for the reports."""
    credit = F.col("type") == "credit"
    debit = F.col("type") == "debit"
    amount = F.col("amount")
    zero = F.lit(0).cast(MONEY)
    return settled(bank).select(
        F.col("id").alias("txn_id"),
        F.to_date("completed_at").alias("txn_date"),
        month_start(F.to_date("completed_at")).alias("month"),
        year_start(F.to_date("completed_at")).alias("year"),
        "type", "category", "narration", "reference", "account_id",
        F.when(credit, amount).otherwise(zero).alias("inflow"),
        F.when(debit, amount).otherwise(zero).alias("outflow"),
        F.when(credit, amount).otherwise(-amount).cast(MONEY).alias("net"),
        "fee",
        F.when(credit, F.lit("Inflow")).when(debit, F.lit("Outflow")).alias("direction"),
        F.when(credit, _first_substring(F.lower("narration"), INFLOW_SOURCE_RULES, OTHER_INFLOW))
         .alias("inflow_source"),
    )


CASH_FLOW_COLUMNS = [
    "txn_id", "txn_date", "month", "year", "type", "narration", "reference", "account_id",
    "inflow", "outflow", "net", "fee", "direction", "inflow_source",
]


def fact_cash_flow(bank: DataFrame) -> DataFrame:
    """Settled bank transactions as signed cash movements with direction and inflow source.

    ``bank`` is the keyed bank table. Net is the amount for credits and minus
    the amount otherwise, also for a NULL type. Fees are not netted.
    """
    return cash_flow_base(bank).select(*CASH_FLOW_COLUMNS)


def daily_totals(bank: DataFrame) -> DataFrame:
    """Settled inflow, outflow, net and count per completion date (no running total)."""
    credit = F.col("type") == "credit"
    debit = F.col("type") == "debit"
    amount = F.col("amount")
    zero = F.lit(0).cast(MONEY)
    return (settled(bank)
            .groupBy(F.to_date("completed_at").alias("position_date"))
            .agg(F.sum(F.when(credit, amount).otherwise(zero)).cast(TOTAL).alias("inflow"),
                 F.sum(F.when(debit, amount).otherwise(zero)).cast(TOTAL).alias("outflow"),
                 F.sum(F.when(credit, amount).when(debit, -amount).otherwise(zero)).cast(TOTAL).alias("net"),
                 F.count(F.lit(1)).alias("txn_count")))


def daily_flow(cash_flow: DataFrame) -> DataFrame:
    """The same daily totals from rows of the cash-flow mart."""
    net = F.when(F.col("type") == "credit", F.col("inflow")).when(F.col("type") == "debit", -F.col("outflow")).otherwise(0)
    return cash_flow.groupBy(F.col("txn_date").alias("position_date")).agg(
        F.sum("inflow").cast(TOTAL).alias("inflow"), F.sum("outflow").cast(TOTAL).alias("outflow"),
        F.sum(net).cast(TOTAL).alias("net"), F.count("*").alias("txn_count"))


def with_running_net(daily: DataFrame) -> DataFrame:
    """Add the cumulative net from the first day.

    The window has no partition key, so it runs in one task; it only ever sees
    one row per calendar day, which stays small whatever the data size.
    """
    w = Window.orderBy("position_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "position_date",
        month_start("position_date").alias("month"),
        year_start("position_date").alias("year"),
        "inflow", "outflow", "net",
        F.sum("net").over(w).cast(TOTAL).alias("cumulative_net"),
        "txn_count",
    )


def fact_cash_position(bank: DataFrame) -> DataFrame:
    """Daily settled inflow, outflow, net and running cumulative net across all accounts.

    Only days with settled rows appear; NULL amounts are skipped in the sums.
    """
    return with_running_net(daily_totals(bank))


EXPENSE_GROUPS = {
    # category -> expense group
    "Salaries": "People & Payroll",
    "Staff Welfare": "People & Payroll",
    "Rider Commission": "People & Payroll",
    "Supplies & Procurement": "Supplies & Procurement",
    "Fuel & Diesel": "Logistics & Fuel",
    "Transport": "Logistics & Fuel",
    "Repairs & Maintenance": "Operations & Maintenance",
    "Utilities": "Operations & Maintenance",
    "Marketing": "Marketing",
    "Data & Calls": "Admin & Compliance",
    "Docs & Compliance": "Admin & Compliance",
    "Bank Charges": "Bank & Finance",
    "Inward Transfer": "Bank & Finance",
}
# Categories whose spend is fixed from month to month; the rest is variable.
FIXED_CATEGORIES = ("Salaries", "Utilities", "Data & Calls", "Docs & Compliance", "Repairs & Maintenance")


def fact_expenses(bank: DataFrame, groups: dict[str, str] | None = None,
                  fixed: tuple[str, ...] = FIXED_CATEGORIES) -> DataFrame:
    """Settled debits with category, expense group and a fixed or variable type.

    The category-to-group map is a literal map expression, so there is no join.
    Unknown categories fall in ``Uncategorized``.
    """
    groups = groups or EXPENSE_GROUPS
    mapping = F.create_map(*[F.lit(x) for kv in groups.items() for x in kv])
    return settled(bank).filter(F.col("type") == "debit").select(
        F.col("id").alias("txn_id"),
        F.to_date("completed_at").alias("expense_date"),
        month_start(F.to_date("completed_at")).alias("month"),
        year_start(F.to_date("completed_at")).alias("year"),
        "category",
        F.coalesce(F.element_at(mapping, F.col("category")), F.lit("Uncategorized")).alias("expense_group"),
        F.when(F.col("category").isin(*fixed), F.lit("Fixed")).otherwise(F.lit("Variable")).alias("expense_type"),
        "narration", "reference", "account_id", "amount", "fee",
    )


def dim_customers(delivery_customers: DataFrame, procurement_customers: DataFrame) -> DataFrame:
    """Customers of both service lines tagged by line, not deduplicated across lines.

    ``delivery_customers`` are current rows; every procurement row is kept, its
    verified flag standing in for the active flag.
    """
    delivery = delivery_customers.select(
        F.col("_id").alias("customer_id"),
        customer_display_name("businessName", "firstName", "lastName").alias("customer_name"),
        "email", F.col("phoneNumber").alias("phone"), F.col("businessType").alias("business_type"),
        F.col("active").cast("string").alias("active"),
        F.to_date("createdAt").alias("created_date"),
        F.lit(DELIVERY).alias("service_line"))
    procurement = procurement_customers.select(
        F.col("_id").alias("customer_id"), F.col("businessName").alias("customer_name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("string").alias("business_type"),
        F.col("verified").cast("string").alias("active"),
        F.lit(None).cast("date").alias("created_date"),
        F.lit(PROCUREMENT).alias("service_line"))
    return delivery.unionByName(procurement)
