"""The marts that reports read: built from landed feeds, or stored by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finmart.jobs.inputs import Inputs, inputs_of
from finmart.plans import finance


class Marts:
    """Marts built lazily from one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str | Inputs):
        self.t = inputs_of(spark, tables_dir)

    def revenue(self) -> DataFrame:
        t = self.t
        return finance.revenue_base(t.delivery_orders, t.delivery_customers, t.procurement_orders)

    def profit(self) -> DataFrame:
        return finance.profitability_from_base(self.revenue())

    def ar(self, as_of: dt.date) -> DataFrame:
        return finance.fact_ar_aging(self.t.procurement_orders, as_of)

    def cash_flow(self) -> DataFrame:
        return finance.cash_flow_base(self.t.bank)

    def position(self) -> DataFrame:
        return finance.fact_cash_position(self.t.bank)

    def expenses(self) -> DataFrame:
        return finance.fact_expenses(self.t.bank)


class StoredMarts(Marts):
    """The same marts from a folder that ``build_marts`` wrote; a report reads only the months of its period."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def revenue(self) -> DataFrame:
        return self._read("conformed/revenue_orders")

    def ar(self, as_of: dt.date) -> DataFrame:
        return finance.aged(self._read("marts/fact_ar_aging"), as_of)

    def cash_flow(self) -> DataFrame:
        return self._read("conformed/cash_movements")

    def position(self) -> DataFrame:
        return self._read("marts/fact_cash_position")

    def expenses(self) -> DataFrame:
        return self._read("marts/fact_expenses")


def marts_of(spark: SparkSession, source: str | Marts) -> Marts:
    """``source`` itself if it holds marts, else the marts of the landed tables in that folder."""
    return source if isinstance(source, Marts) else Marts(spark, source)
