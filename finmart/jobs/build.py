"""The whole transform run: raw, conformed and mart layers written as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.jobs import delivery as dj
from finmart.jobs import finance as fj
from finmart.jobs import procurement as pj
from finmart.jobs.inputs import DEFAULT_AS_OF, KeptInputs
from finmart.jobs.marts import Marts, StoredMarts
from finmart.operators.normalize import normalize_nulls, stamp_raw
from finmart.plans import finance, loads
from finmart.sources.scratch import run_folder
from finmart.sources.tables import write_table

RAW_KEYS = {"delivery_orders": "_id", "delivery_customers": "_id", "delivery_branches": "_id",
            "delivery_users": "_id", "menu_categories": "_id", "bank_transactions": "id"}
RAW_COPIES = ("procurement_orders", "procurement_timelines", "procurement_customers", "procurement_products",
              "procurement_categories", "gateway_pages")


def build_marts(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None,
                as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Write every layer under ``folder`` (by default a fresh one) and return one row per written table.

    Finance marts are computed from the conformed tables of the same run. Reports read
    the result through ``StoredMarts(spark, folder)``.
    """
    loaded_at = loaded_at or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    root = folder or run_folder(spark, "warehouse")
    t = KeptInputs(spark, tables_dir)
    written: list[tuple[str, str, str]] = []

    def put(layer: str, name: str, df: DataFrame, partition: tuple[str, ...] = (), gathered: bool = False):
        path = f"{root}/{layer}/{name}"
        write_table(df, path, partition_by=partition, gathered=gathered)
        written.append((layer, name, path))

    for name, key in RAW_KEYS.items():
        put("raw", name, stamp_raw(getattr(t.landed, name), key, loaded_at))
    for name in RAW_COPIES:
        put("raw", name, getattr(t.landed, name))

    put("conformed", "delivery_orders", loads.delivery_order_rows(normalize_nulls(t.delivery_orders)))
    put("conformed", "delivery_customers", loads.typed_delivery_customers(t.landed.delivery_customers))
    put("conformed", "procurement_order_lines", loads.procurement_line_rows(t.procurement_orders))
    put("conformed", "procurement_receipts", loads.procurement_receipt_rows(t.procurement_orders))
    put("conformed", "procurement_timelines", loads.procurement_timelines(t.landed.procurement_timelines))
    put("conformed", "procurement_products", loads.procurement_products(t.landed.procurement_products))
    put("conformed", "bank_transactions", t.bank)
    put("conformed", "gateway_transactions",
        loads.gateway_batch(loads.gateway_records(t.gateway_pages)).select(*loads.GATEWAY_TRANSACTIONS.columns))

    bank = spark.read.parquet(f"{root}/conformed/bank_transactions")
    put("conformed", "revenue_orders", Marts(spark, t).revenue(), ("month",))
    put("conformed", "cash_movements", finance.cash_flow_base(bank), ("month",))
    stored = StoredMarts(spark, root)
    put("marts", "fact_revenue", stored.revenue().select(*finance.REVENUE_COLUMNS), ("month",), gathered=True)
    put("marts", "fact_profitability", stored.profit().select(*finance.PROFIT_COLUMNS), ("month",), gathered=True)
    put("marts", "fact_cash_flow", stored.cash_flow().select(*finance.CASH_FLOW_COLUMNS), ("month",), gathered=True)
    put("marts", "fact_cash_position", finance.fact_cash_position(bank))
    put("marts", "fact_expenses", finance.fact_expenses(bank), ("month",))

    marts = {
        "fact_ar_aging": lambda s, d: fj.fact_ar_aging(s, d, as_of),
        "dim_customers": fj.dim_customers, "dim_branches": dj.dim_branches,
        "dim_delivery_customers": dj.dim_delivery_customers, "dim_delivery_products": dj.dim_delivery_products,
        "dim_discounts": dj.dim_discounts, "fact_delivery_orders": dj.fact_delivery_orders,
        "fact_order_products": dj.fact_order_products, "fact_order_timeline": dj.fact_order_timeline,
        "order_line_items": dj.order_line_items, "fact_wallet_balances": dj.fact_wallet_balances,
        "fact_platform_fee": dj.fact_platform_fee,
        "dim_procurement_customers": pj.dim_procurement_customers,
        "dim_procurement_products": pj.dim_procurement_products,
        "customer_last_order": lambda s, d: pj.customer_last_order(s, d, as_of),
        "customer_activity": lambda s, d: pj.customer_activity(s, d, as_of),
        "order_fulfilment": pj.order_fulfilment, "fulfilment_summary": pj.fulfilment_summary,
        "order_revenue": pj.order_revenue, "product_revenue": pj.product_revenue,
    }
    for name, job in marts.items():
        put("marts", name, job(spark, t))

    counts = None
    for layer, name, path in written:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path"))
        counts = c if counts is None else counts.unionByName(c)
    return counts
