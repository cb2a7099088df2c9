"""Load specifications for the landed feeds.

A load reads a lookback slice of the landed feed from the stored table's
high-water mark, prepares a deduplicated, typed batch and merges it into the
stored table. Merges keep the best version per key from stored and new rows
together, so reruns, replays and batches in any order converge on one table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.values import money, parse_timestamp
from finmart.operators.classify import DEFAULT_RULES, category_expr
from finmart.operators.dedup import keep_last, latest_version
from finmart.operators.flatten import PROCUREMENT_LINE_COLUMNS, flatten_order_lines, flatten_products
from finmart.operators.incremental import merge_keep_best, replace_key_groups, upsert
from finmart.operators.normalize import normalize_nulls
from finmart.plans.conform import dedup_bank_transactions, typed_bank_transactions
from finmart.sources.pages import GATEWAY_COLUMNS, gateway_transactions, unwrap_pages, with_variant_record


@dataclass(frozen=True)
class LoadSpec:
    """How one landed feed becomes one stored table."""

    table: str
    source_cursor: Callable[[DataFrame], Column] | None   # landed time used for the lookback slice
    target_cursor: str | None                             # stored column holding the high-water mark
    lookback_days: float
    prepare: Callable[[DataFrame], DataFrame]             # slice -> deduplicated, typed batch
    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    columns: tuple[str, ...]                              # published columns, in order
    explode_records: Callable[[DataFrame], DataFrame] | None = None  # pages -> records before slicing
    keys: tuple[str, ...] = ("id",)   # what the merge matches on
    month_col: str | None = None      # stored column by whose month the table is kept
    arrival: str | None = None        # landed and stored column with the fetch time; later arrivals are always read


def _newest(updated: str = "updated_at"):
    return [F.col(updated).desc_nulls_last()]


# Delivery orders --------------------------------------------------------------------------

DELIVERY_ORDER_COLUMNS = (
    "id", "reference", "paystack_reference", "customer", "branch", "user", "status", "channel", "order_type",
    "delivery_type", "payment_method", "payment_status", "duration", "subtotal", "delivery_fee", "service_charge",
    "discount", "total_price", "products", "timeline", "address", "created_at", "updated_at",
)


def typed_delivery_orders(landed: DataFrame) -> DataFrame:
    """Null-normalised, current, typed delivery orders (money as decimal, snake-case names)."""
    return delivery_order_rows(latest_version(normalize_nulls(landed), break_ties=True))


def delivery_order_rows(current: DataFrame) -> DataFrame:
    """Typed rows of current, null-normalised orders."""
    return current.select(
        F.col("_id").alias("id"), "reference", F.col("paystackReference").alias("paystack_reference"),
        "customer", "branch", "user", "status", "channel", F.col("orderType").alias("order_type"),
        F.col("deliveryType").alias("delivery_type"), F.col("paymentMethod").alias("payment_method"),
        F.col("paymentStatus").alias("payment_status"),
        "duration", money("subtotal").alias("subtotal"), money("deliveryFee").alias("delivery_fee"),
        money("serviceCharge").alias("service_charge"), money("discount").alias("discount"),
        money("totalPrice").alias("total_price"), "products", "timeline", "address",
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))


DELIVERY_ORDERS = LoadSpec(
    table="delivery_orders", source_cursor=lambda df: F.col("updatedAt"), target_cursor="updated_at",
    lookback_days=2, prepare=typed_delivery_orders,
    merge=lambda t, b: merge_keep_best(t, b, ["id"], _newest()), columns=DELIVERY_ORDER_COLUMNS,
    month_col="created_at")


# Delivery customers -----------------------------------------------------------------------

DELIVERY_CUSTOMER_COLUMNS = ("id", "business_name", "first_name", "last_name", "email", "phone_number",
                             "business_type", "active", "created_at", "updated_at")


def typed_delivery_customers(landed: DataFrame) -> DataFrame:
    current = latest_version(normalize_nulls(landed), break_ties=True)
    return current.select(
        F.col("_id").alias("id"), F.col("businessName").alias("business_name"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "email",
        F.col("phoneNumber").alias("phone_number"), F.col("businessType").alias("business_type"), "active",
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))


DELIVERY_CUSTOMERS = LoadSpec(
    table="delivery_customers", source_cursor=lambda df: F.col("updatedAt"), target_cursor="updated_at",
    lookback_days=2, prepare=typed_delivery_customers,
    merge=lambda t, b: merge_keep_best(t, b, ["id"], _newest()), columns=DELIVERY_CUSTOMER_COLUMNS,
    month_col="created_at")


# Procurement order lines and receipts -----------------------------------------------------

def procurement_lines(landed: DataFrame) -> DataFrame:
    return procurement_line_rows(latest_version(landed, break_ties=True))


def procurement_line_rows(current: DataFrame) -> DataFrame:
    return flatten_order_lines(current).select(*PROCUREMENT_LINE_COLUMNS)


PROCUREMENT_ORDER_LINES = LoadSpec(
    table="procurement_order_lines", source_cursor=lambda df: F.col("updatedAt"), target_cursor="updated_at",
    lookback_days=7, prepare=procurement_lines,
    merge=lambda t, b: replace_key_groups(t, b, ["order_id"], "updated_at"), columns=tuple(PROCUREMENT_LINE_COLUMNS),
    keys=("order_id",), month_col="created_at")

RECEIPT_COLUMNS = ("order_id", "reference", "customer_id", "business_name", "status", "payment_method",
                   "payment_status", "coupon", "subtotal", "delivery_fee", "service_charge", "total_price",
                   "created_at", "updated_at", "shipped_at", "delivered_at", "cancelled_at")


def procurement_receipts(landed: DataFrame) -> DataFrame:
    return procurement_receipt_rows(latest_version(landed, break_ties=True))


def procurement_receipt_rows(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("_id").alias("order_id"), "reference",
        F.coalesce(F.col("customerId"), F.col("business")).alias("customer_id"),
        F.col("businessName").alias("business_name"), "status", F.col("paymentMethod").alias("payment_method"),
        F.col("paymentStatus").alias("payment_status"), "coupon",
        money("subtotal").alias("subtotal"), money("deliveryFee").alias("delivery_fee"),
        money("serviceCharge").alias("service_charge"), money("totalPrice").alias("total_price"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("shippedAt").alias("shipped_at"), F.col("deliveredAt").alias("delivered_at"),
        F.col("cancelledAt").alias("cancelled_at"))


PROCUREMENT_RECEIPTS = LoadSpec(
    table="procurement_receipts", source_cursor=lambda df: F.col("updatedAt"), target_cursor="updated_at",
    lookback_days=7, prepare=procurement_receipts,
    merge=lambda t, b: merge_keep_best(t, b, ["order_id"], _newest()), columns=RECEIPT_COLUMNS,
    keys=("order_id",), month_col="created_at")


# Procurement status events and products ----------------------------------------------------

TIMELINE_COLUMNS = ("event_id", "order_id", "title", "description", "created_at", "updated_at")


def procurement_timelines(landed: DataFrame) -> DataFrame:
    return latest_version(landed, break_ties=True).select(
        F.col("_id").alias("event_id"), F.col("order").alias("order_id"), "title", "description",
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))


PROCUREMENT_TIMELINES = LoadSpec(
    table="procurement_timelines", source_cursor=lambda df: F.col("updatedAt"), target_cursor="updated_at",
    lookback_days=7, prepare=procurement_timelines,
    merge=lambda t, b: merge_keep_best(t, b, ["event_id"], _newest()), columns=TIMELINE_COLUMNS,
    keys=("event_id",), month_col="created_at")

PRODUCT_COLUMNS = ("product_id", "name", "base_name", "detail", "brand", "category_id", "actual_price",
                   "discount_price", "unit_key", "unit_value", "special_price_count", "image_count")


def procurement_products(landed: DataFrame) -> DataFrame:
    return flatten_products(keep_last(landed, ["_id"], [], break_ties=True))


PROCUREMENT_PRODUCTS = LoadSpec(
    table="procurement_products", source_cursor=None, target_cursor=None, lookback_days=0,
    prepare=procurement_products, merge=lambda t, b: upsert(t, b, ["product_id"]), columns=PRODUCT_COLUMNS,
    keys=("product_id",))


# Bank transactions --------------------------------------------------------------------------

BANK_COLUMNS = ("id", "account_id", "amount", "fee", "type", "status", "narration", "category", "reference",
                "initiated_at", "completed_at")


def bank_order() -> list[Column]:
    """A successful version first, then the latest completion."""
    return [F.coalesce(F.col("status") == "successful", F.lit(False)).desc(),
            F.col("completed_at").desc_nulls_last()]


def bank_batch(landed: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    df = dedup_bank_transactions(typed_bank_transactions(landed))
    return df.select(*[c for c in BANK_COLUMNS if c != "category"]).withColumn(
        "category", category_expr(F.col("narration"), F.col("type"), rules)).select(*BANK_COLUMNS)


BANK_TRANSACTIONS = LoadSpec(
    table="bank_transactions",
    # A transaction that settles days later is read again for its completion.
    source_cursor=lambda df: F.when(parse_timestamp("initiatedAt").isNotNull(), F.greatest(
        parse_timestamp("initiatedAt"), parse_timestamp("completedAt"))),
    target_cursor="initiated_at", lookback_days=1, prepare=bank_batch,
    merge=lambda t, b: merge_keep_best(t, b, ["id"], bank_order()), columns=BANK_COLUMNS,
    month_col="initiated_at")


# Gateway payments ---------------------------------------------------------------------------

def gateway_order() -> list[Column]:
    """The copy from the latest fetch first."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last()]


def gateway_records(pages: DataFrame) -> DataFrame:
    """Typed gateway records of every page, before deduplication."""
    return gateway_transactions(unwrap_pages(pages, "string"))


def gateway_batch(records: DataFrame) -> DataFrame:
    return keep_last(records, ["id"], gateway_order(), break_ties=True)


GATEWAY_TRANSACTIONS = LoadSpec(
    table="gateway_transactions", source_cursor=lambda df: F.col("created_at"), target_cursor="created_at",
    lookback_days=3, prepare=lambda records: with_variant_record(gateway_batch(records)),
    merge=lambda t, b: merge_keep_best(t, b, ["id"], gateway_order()), columns=tuple(GATEWAY_COLUMNS),
    explode_records=gateway_records, arrival="fetched_at",
    month_col="created_at")

SPECS = {s.table: s for s in (DELIVERY_ORDERS, DELIVERY_CUSTOMERS, PROCUREMENT_ORDER_LINES, PROCUREMENT_RECEIPTS,
                              PROCUREMENT_TIMELINES, PROCUREMENT_PRODUCTS, BANK_TRANSACTIONS, GATEWAY_TRANSACTIONS)}
