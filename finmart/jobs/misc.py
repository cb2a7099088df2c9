"""Classification, raw-layer, serialisation, reconciliation and refresh jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.jobs.inputs import DEFAULT_AS_OF, Inputs
from finmart.operators import classify
from finmart.operators.incremental import backfill_column
from finmart.operators.normalize import fill_timestamps, serialize_nested, stamp_raw
from finmart.plans import delivery, finance, loads, payments
from finmart.plans.reports import receivables
from finmart.sources.scratch import run_folder
from finmart.sources.tables import VersionedTable, export_csv, read_csv

DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_FILL = dt.datetime(2020, 1, 1)


def categorize_narrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bank transaction with the category of its narration."""
    return Inputs(spark, tables_dir).bank.select("id", "type", "narration", "category")


def detect_salary_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bank transaction flagged when its narration is a real salary payment."""
    bank = Inputs(spark, tables_dir).bank
    text = F.coalesce(F.col("narration"), F.lit(""))
    return bank.select("id", "type", "narration",
                       text.rlike(classify.FLAGS + classify.SALARY_WORD).alias("mentions_salary"),
                       classify.is_salary_payment(text).alias("is_salary"))


def uncategorized_narrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.uncategorized_report(Inputs(spark, tables_dir).bank)


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.category_distribution(Inputs(spark, tables_dir).bank)


def backfill_transaction_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bank table without categories, then backfill the category as a new version."""
    table = VersionedTable(spark, f"{run_folder(spark, 'backfill')}/bank_transactions")
    stored = Inputs(spark, tables_dir).bank.withColumn("category", F.lit(None).cast("string"))
    table.write(stored)
    current = table.read()
    table.write(backfill_column(current, "category",
                                classify.category_expr(F.col("narration"), F.col("type"))))
    return table.read().select(*loads.BANK_COLUMNS)


def serialize_nested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed delivery order documents with nested values as JSON text and times as ISO text, written and read back."""
    path = f"{run_folder(spark, 'serialized')}/delivery_orders"
    serialize_nested(Inputs(spark, tables_dir).landed.delivery_orders).write.parquet(path)
    return spark.read.parquet(path)


def fill_missing_timestamps(spark: SparkSession, tables_dir: str, default_ts: dt.datetime = DEFAULT_FILL) -> DataFrame:
    orders = Inputs(spark, tables_dir).procurement_orders.select(
        F.col("_id").alias("order_id"), F.col("createdAt").alias("created_at"),
        F.col("updatedAt").alias("updated_at"), F.col("shippedAt").alias("shipped_at"),
        F.col("deliveredAt").alias("delivered_at"), F.col("cancelledAt").alias("cancelled_at"))
    return fill_timestamps(orders, default_ts)


def stamp_raw_layer(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    landed = Inputs(spark, tables_dir).landed.delivery_orders.select("_id", "status", "updatedAt")
    return stamp_raw(landed, "_id", loaded_at)


def reconcile_gateway_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    revenue = finance.fact_revenue(t.delivery_orders, None, t.procurement_orders)
    gateway = loads.gateway_batch(loads.gateway_records(t.gateway_pages))
    return payments.reconcile_gateway_payments(revenue, gateway)


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    revenue = finance.fact_revenue(t.delivery_orders, None, t.procurement_orders)
    return payments.approx_monthly_active_customers(revenue)


def fulfilment_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    timeline = delivery.fact_order_timeline(t.delivery_orders, t.delivery_customers, t.delivery_branches)
    return payments.fulfilment_time_quantiles(timeline)


def ar_detail(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every open invoice with its bucket, exported as CSV and read back with its declared types."""
    detail = receivables.ar_detail(finance.fact_ar_aging(Inputs(spark, tables_dir).procurement_orders, as_of))
    path = f"{run_folder(spark, 'ar_detail')}/ar_detail_csv"
    export_csv(detail, path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in detail.schema.fields)
    return read_csv(spark, path, schema)
