"""Loads and streams on small made-up feeds: late arrivals, stops between two writes, and months left alone."""

import datetime as dt
import json
import shutil
from decimal import Decimal

import pytest
from finmart.operators.incremental import evolve_schema, replace_key_groups
from finmart.plans import loads, runner
from finmart.plans.runner import run_load
from finmart.sources.landed import LANDED_SCHEMAS, read_landed
from finmart.sources.tables import VersionedTable, export_csv, read_csv

RUN_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def page(fetch_id, day, records, in_object):
    data = {"transactions": records, "meta": {}} if in_object else records
    return (fetch_id, "/transactions", 1, dt.datetime(2025, 3, day), json.dumps({"status": True, "data": data}))


def payment(number, status, created="2025-03-01T10:00:00Z"):
    return {"id": number, "status": status, "amount": 12345, "created_at": created, "metadata": ""}


def test_gateway_pages_of_both_shapes_and_late_changes(spark, tmp_path):
    schema = LANDED_SCHEMAS["gateway_pages"]
    first = [page(1, 2, [payment(1, "failed"), payment(2, "success")], True), page(2, 3, [payment(3, "success")], False)]
    late = [page(3, 20, [payment(1, "success"), payment(4, "success", "2024-01-05T00:00:00Z"),
                         payment(5, "success", "2025-03-19T00:00:00Z")], True)]
    table = VersionedTable(spark, str(tmp_path / "payments"))
    for pages in (first, first + late):
        run_load(spark, loads.GATEWAY_TRANSACTIONS, spark.createDataFrame(pages, schema), table,
                 str(tmp_path / "audit"), RUN_AT)
    found = {r["id"]: (r["status"], r["amount_major"]) for r in table.read().collect()}
    assert found == {i: ("success", Decimal("123.45")) for i in range(1, 6)}


BANK = LANDED_SCHEMAS["bank_transactions"]


def bank_row(number, month, status="successful", completed=None, amount="10"):
    day = f"2025-{month:02}-05T08:00:00Z"
    return (str(number), "a", amount, "0", "credit", status, "made up", "r", day, completed or day)


def test_load_rewrites_only_months_with_changed_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "bank"))
    rows = [bank_row(i, i, "pending" if i == 6 else "successful") for i in range(1, 7)]
    later = rows + [bank_row(6, 6), bank_row(7, 6)]
    for landed in (rows, later):
        run_load(spark, loads.BANK_TRANSACTIONS, spark.createDataFrame(landed, BANK), table, str(tmp_path / "audit"),
                 RUN_AT)
        before, parts = (parts, table.parts()) if landed is later else (None, table.parts())
    assert {m for m in parts if parts[m] != before.get(m)} == {"2025-06"}
    assert {(r.id, r.status) for r in table.read().collect()} == {(str(i), "successful") for i in range(1, 8)}


@pytest.fixture
def split_feeds(spark, sf001, tmp_path):
    """A folder whose feeds are folders of three files each."""
    for name in ("bank_transactions", "delivery_orders"):
        read_landed(spark, sf001, name).limit(300).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.fixture(params=["no rows", "no files"])
def empty_feeds(request, spark, tmp_path):
    """A folder whose feeds hold nothing yet."""
    for name in ("bank_transactions", "delivery_orders"):
        if request.param == "no files":
            (tmp_path / f"{name}.parquet").mkdir()
        else:
            spark.createDataFrame([], LANDED_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_first_load_writes_its_rows_only_to_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "keep", lambda *_: pytest.fail("the batch was written on its own"))
    table, spec = VersionedTable(spark, str(tmp_path / "bank")), loads.BANK_TRANSACTIONS
    rows = spark.createDataFrame([bank_row(1, 1, "pending"), bank_row(1, 1), bank_row(2, 3)], BANK)
    months, batch = runner.merge_into(table, spec, spec.prepare(rows))
    assert months == {"2025-01", "2025-03"}
    assert {(r.id, r.status) for r in batch.collect()} == {("1", "successful"), ("2", "successful")}


def test_evolving_keeps_numbers_as_numbers(spark):
    stored = spark.sql("select 1 as a, array(1) as b, cast(1.5 as decimal(5,2)) as c, 'x' as d, 1 as e")
    batch = spark.sql("select 3000000000L as a, array(cast(null as int)) as b, 7 as c, 2 as d, 0.5D as e, true as f")
    target, new = evolve_schema(stored, batch)
    kinds = {c: t for c, t in target.dtypes}
    assert kinds == {"a": "bigint", "b": "array<int>", "c": "decimal(12,2)", "d": "string", "e": "double", "f": "boolean"}
    assert {c: t for c, t in new.dtypes} == kinds


def test_older_group_does_not_replace_a_newer_one(spark):
    stored = spark.createDataFrame([(1, "new", 5), (2, "old", 1)], "k int, v string, at int")
    rows = spark.createDataFrame([(1, "late", 3), (2, "fresh", 2)], "k int, v string, at int")
    found = replace_key_groups(stored, rows, ["k"], "at").collect()
    assert {(r.k, r.v) for r in found} == {(1, "new"), (2, "fresh")}


def test_csv_export_keeps_texts(spark, tmp_path):
    names = [" Mama Put  ", 'say "hi", now', "two\nlines", "", None, "a\\b"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "n int, name string")
    export_csv(rows, str(tmp_path / "csv"))
    found = read_csv(spark, str(tmp_path / "csv"), "n int, name string").orderBy("n").collect()
    assert [r["name"] for r in found] == names
