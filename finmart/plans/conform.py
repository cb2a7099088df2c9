"""Conformed (typed, renamed, current) views of the landed feeds.

Documents land several times (older versions and exact re-reads), so every
conformed view first keeps the current version of each key. These functions
are lazy: the marts compose them into one plan per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.values import money_text, parse_timestamp
from finmart.operators.classify import DEFAULT_RULES, category_expr
from finmart.operators.dedup import keep_last, latest_version


def current_delivery_orders(orders: DataFrame) -> DataFrame:
    return latest_version(orders)


def current_delivery_customers(customers: DataFrame) -> DataFrame:
    return latest_version(customers)


def current_procurement_orders(orders: DataFrame) -> DataFrame:
    return latest_version(orders)


def unique_rows(df: DataFrame, key: str = "_id") -> DataFrame:
    """One row per key for reference tables that may carry re-reads."""
    order = [F.col("updatedAt").desc_nulls_last()] if "updatedAt" in df.columns else []
    return keep_last(df, [key], order)


def typed_bank_transactions(raw: DataFrame) -> DataFrame:
    """Bank-feed text typed: decimals for money, zone-less times, renamed columns."""
    return raw.select(
        F.col("id"),
        F.col("accountId").alias("account_id"),
        money_text("amount").alias("amount"),
        money_text("fee").alias("fee"),
        F.col("type"),
        F.col("status"),
        F.col("narration"),
        F.col("transactionReference").alias("reference"),
        parse_timestamp("initiatedAt").alias("initiated_at"),
        parse_timestamp("completedAt").alias("completed_at"),
    )


def dedup_bank_transactions(typed: DataFrame) -> DataFrame:
    """One row per transaction id: a successful version first, then the latest completion."""
    return keep_last(typed, ["id"], [
        F.coalesce(F.col("status") == "successful", F.lit(False)).desc(),
        F.col("completed_at").desc_nulls_last(),
    ])


def bank_transactions(raw: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The keyed bank table: typed, one row per id, with the narration category."""
    df = dedup_bank_transactions(typed_bank_transactions(raw))
    return df.select(
        "id", "account_id", "amount", "fee", "type", "status", "narration",
        category_expr(F.col("narration"), F.col("type"), rules).alias("category"),
        "reference", "initiated_at", "completed_at",
    )


def settled(bank: DataFrame) -> DataFrame:
    """Settled rows: status exactly 'successful' with a completion time."""
    return bank.filter((F.col("status") == "successful") & F.col("completed_at").isNotNull())


def procurement_customer_id():
    return F.coalesce(F.col("customerId"), F.col("business"))
