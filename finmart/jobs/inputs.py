"""Current, conformed inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finmart.operators.dedup import latest_version
from finmart.plans import conform
from finmart.sources.landed import Landed
from finmart.sources.scratch import keep, run_folder

# Report defaults: the calendar year 2025, receivables aged at the first day after it.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_BALANCE = "10000000.00"


class Inputs:
    """Current documents and the keyed bank table for one folder of landed feeds."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.landed = Landed(spark, tables_dir)

    @property
    def delivery_orders(self) -> DataFrame:
        return conform.current_delivery_orders(self.landed.delivery_orders)

    @property
    def delivery_customers(self) -> DataFrame:
        return conform.current_delivery_customers(self.landed.delivery_customers)

    @property
    def delivery_branches(self) -> DataFrame:
        return conform.unique_rows(self.landed.delivery_branches)

    @property
    def delivery_users(self) -> DataFrame:
        return conform.unique_rows(self.landed.delivery_users)

    @property
    def menu_categories(self) -> DataFrame:
        return conform.unique_rows(self.landed.menu_categories)

    @property
    def procurement_orders(self) -> DataFrame:
        return conform.current_procurement_orders(self.landed.procurement_orders)

    @property
    def procurement_customers(self) -> DataFrame:
        return self.landed.procurement_customers

    @property
    def procurement_timelines(self) -> DataFrame:
        return self.landed.procurement_timelines

    @property
    def procurement_products(self) -> DataFrame:
        return self.landed.procurement_products

    @property
    def procurement_categories(self) -> DataFrame:
        return self.landed.procurement_categories

    @property
    def bank(self) -> DataFrame:
        return conform.bank_transactions(self.landed.bank_transactions)

    @property
    def gateway_pages(self) -> DataFrame:
        return self.landed.gateway_pages


class KeptInputs(Inputs):
    """Inputs that find the current orders once and write them down, for a run that reads them many times."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        super().__init__(spark, tables_dir)
        folder = run_folder(spark, "current")
        self._orders = {name: keep(latest_version(getattr(self.landed, name), break_ties=True), f"{folder}/{name}")
                        for name in ("delivery_orders", "procurement_orders")}

    @property
    def delivery_orders(self) -> DataFrame:
        return self._orders["delivery_orders"]

    @property
    def procurement_orders(self) -> DataFrame:
        return self._orders["procurement_orders"]


def inputs_of(spark: SparkSession, source: str | Inputs) -> Inputs:
    """``source`` itself if it holds inputs, else those of the landed tables in that folder."""
    return source if isinstance(source, Inputs) else Inputs(spark, source)
