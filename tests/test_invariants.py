"""Invariants across jobs: incremental, streamed and full builds agree; approximations stay in bounds."""

import glob
import shutil
import tempfile

from pyspark.sql import functions as F
from finmart.jobs.inputs import Inputs
from finmart.plans import finance, loads
from finmart.sources.landed import read_landed
from tests.compare import rows_spark


def _same(a, b):
    assert rows_spark(a) == rows_spark(b)


def _split_landed(spark, tables_dir, name, parts):
    folder = tempfile.mkdtemp(prefix=f"landed-{name}-")
    df = read_landed(spark, tables_dir, name)
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        df.filter(F.abs(F.xxhash64("id" if "id" in df.columns else "_id")) % parts == i).coalesce(1) \
            .write.parquet(p)
        paths.append(p)
    return paths


def test_expenses_total_equals_debit_outflows(spark, sf001):
    bank = Inputs(spark, sf001).bank
    exp = finance.fact_expenses(bank).agg(F.sum("amount")).first()[0]
    out = finance.fact_cash_flow(bank).filter(F.col("type") == "debit").agg(F.sum("outflow")).first()[0]
    assert exp == out
