"""What the gateway feed tells about itself and its payouts: gaps in fetched pages, fields in use, payments per payout."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.values import TOTAL
from finmart.plans.controls import GATEWAY_PAYOUT
from finmart.plans.finance import cash_flow_base
from finmart.plans.payments import SUCCESS
from finmart.sources.pages import page_records
from finmart.sources.scratch import keep, run_folder

# Pages of an endpoint are first joined in ranges of so many, so that one large endpoint is spread over many tasks.
PAGE_RANGE = 10_000


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring runs of pages in one state; ``keys`` say which runs may be neighbours."""
    order = Window.partitionBy(*keys).orderBy("first_page")
    starts = F.coalesce(F.lag("state").over(order) != F.col("state"), F.lit(True))
    return (runs.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
            .groupBy(*keys, "run", "state")
            .agg(F.min("first_page").alias("first_page"), F.max("last_page").alias("last_page"), F.sum("fetches").alias(
                "fetches"), F.sum("failed").alias("failed"), F.max("last_fetched").alias("last_fetched")).drop("run"))


def page_gaps(pages: DataFrame) -> DataFrame:
    """Runs of pages per endpoint that were read, read again, read after a failure, or never read.

    Pages run from 1 to the greatest number that was asked for. A page counts as fetched if its body holds a list of
    records, an empty one too. Pages nobody asked for are taken as whole runs, however long.
    """
    asked = (pages.where("page_no >= 1").select("endpoint", "page_no", "fetched_at", page_records("body").isNotNull().alias("good"))
             .groupBy("endpoint", "page_no").agg(F.count_if("good").alias("fetches"), F.count_if(~F.col("good")).alias("failed"),
                                                 F.max("fetched_at").alias("last_fetched")))
    state = (F.when(F.col("fetches") == 0, "missing").when(F.col("fetches") > 1, "re-read")
             .when(F.col("failed") > 0, "retried").otherwise("read"))
    area = F.floor(F.col("page_no") / PAGE_RANGE).alias("area")
    singles = asked.select("endpoint", area, F.col("page_no").alias("first_page"), F.col("page_no").alias("last_page"),
                           state.alias("state"), "fetches", "failed", "last_fetched")
    parts = _joined_runs_with_gaps(singles, ["endpoint", "area"]).drop("area")
    found = _joined_runs_with_gaps(parts, ["endpoint"], from_first=True)
    return found.select("endpoint", "first_page", "last_page", "state", (F.col("last_page") - F.col("first_page") + 1).alias(
        "pages"), "fetches", "failed", "last_fetched")


def _joined_runs_with_gaps(runs: DataFrame, keys: list[str], from_first: bool = False) -> DataFrame:
    """The same, with a missing run for every hole between two runs and, on request, before the first one."""
    before = F.lag("last_page", 1, 0 if from_first else None).over(Window.partitionBy(*keys).orderBy("first_page"))
    hole = F.when(F.col("first_page") > F.col("before") + 1, F.struct(
        (F.col("before") + 1).alias("first_page"), (F.col("first_page") - 1).alias("last_page"), F.lit("missing").alias("state"),
        F.lit(0).cast("long").alias("fetches"), F.lit(0).cast("long").alias("failed"),
        F.lit(None).cast("timestamp_ntz").alias("last_fetched")))
    own = F.struct("first_page", "last_page", "state", "fetches", "failed", "last_fetched")
    with_holes = runs.withColumn("before", before).select(*keys, F.explode(F.array_compact(F.array(own, hole))).alias("r"))
    return _joined_runs(with_holes.select(*keys, "r.*"), keys)


def _fields(value, path: str = "") -> Iterator[tuple[str, str | None]]:
    """Path and kind of every field in a JSON value; None stands for JSON null."""
    if isinstance(value, dict):
        for name, inner in value.items():
            own = f"{path}.{name}" if path else name
            yield own, _kind(inner)
            yield from _fields(inner, own)
    elif isinstance(value, list):
        for inner in value:
            yield f"{path}[]", _kind(inner)
            yield from _fields(inner, f"{path}[]")


def _kind(value) -> str | None:
    if value is None:
        return None
    kinds = {bool: "boolean", str: "string", dict: "object", list: "array"}
    return kinds.get(type(value), "number")


def field_catalogue(payments: DataFrame) -> DataFrame:
    """Every field of the stored gateway payments, declared or not: in how many it occurs and with which kinds of values.

    ``payments`` has the whole ``record`` as a VARIANT and the time its page was fetched. Every task counts its own
    records first, so the shuffle carries a few rows per field.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurs, filled, kinds, first, last = Counter(), Counter(), {}, {}, {}
        for batch in batches:
            for text, at in zip(batch.column("record").to_pylist(), batch.column("fetched_at").to_pylist()):
                record = json.loads(text)
                own = {}
                for path, kind in _fields(json.loads(record) if isinstance(record, str) else record):
                    own.setdefault(path, set()).add(kind)
                for path, found in own.items():
                    occurs[path] += 1
                    filled[path] += found != {None}
                    kinds.setdefault(path, set()).update(found - {None})
                    first[path], last[path] = min(at, first.get(path, at)), max(at, last.get(path, at))
        paths = list(occurs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([occurs[p] for p in paths], pa.int64()),
             pa.array([filled[p] for p in paths], pa.int64()), pa.array([sorted(kinds[p]) for p in paths], pa.list_(pa.string())),
             *(pa.array([t[p] for p in paths], pa.timestamp("us")) for t in (first, last))],
            names=["path", "payments", "filled", "types", "first_fetched", "last_fetched"])

    counted = payments.select(F.to_json("record").alias("record"), "fetched_at").mapInArrow(
        count, "path string, payments long, filled long, types array<string>, first_fetched timestamp_ntz, last_fetched timestamp_ntz")
    return counted.groupBy("path").agg(
        F.sum("payments").alias("payments"), F.sum("filled").alias("filled"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched"))


def _on_one_line(items: DataFrame, at: str, key: str) -> DataFrame:
    """Lay amounts end to end in the order of ``at`` and ``key``: ``start`` is what all earlier ones add up to.

    Sums within a day and over the days are taken apart, so no task sees more than one day.
    """
    day = items.withColumn("day", F.to_date(at))
    days = day.groupBy("day").agg(F.sum("amount").alias("total"))
    before = F.sum("total").over(Window.orderBy("day")) - F.col("total")
    own = F.sum("amount").over(Window.partitionBy("day").orderBy(at, key).rowsBetween(Window.unboundedPreceding, 0))
    return (day.withColumn("own", own).join(days.select("day", before.alias("before")), "day")
            .withColumn("start", (F.col("before") + F.col("own") - F.col("amount")).cast(TOTAL)).drop("day", "own", "before"))


def payout_coverage(payments: DataFrame, bank: DataFrame, payout: str = GATEWAY_PAYOUT) -> DataFrame:
    """Which payments each payout covers, first in, first out, with the part it covers.

    Payments and payouts are laid out on one line of money. Every start of one of them cuts the line, and each piece
    between two cuts belongs to the payment and the payout that began last. The line is dealt to tasks in stretches
    of equal amounts; a stretch only has to know what lay on the line where it begins.
    """
    net = (F.col("amount_major") - F.coalesce("fees_major", F.lit(0))).cast(TOTAL)
    paid = payments.where((F.col("status") == SUCCESS) & F.col("paid_at").isNotNull()).select(
        F.col("id").alias("payment_id"), "reference", "paid_at", net.alias("amount")).where("amount > 0")
    paid_out = cash_flow_base(bank).where(F.col("inflow_source") == payout).select(
        F.col("txn_id").alias("payout_id"), F.col("txn_date").alias("payout_date"), F.col("inflow").cast(TOTAL).alias("amount")
        ).where("amount > 0")
    folder = run_folder(payments.sparkSession, "coverage")
    sides = {"payment": (keep(_on_one_line(paid, "paid_at", "payment_id"), f"{folder}/payments"), "payment_id", "reference", "paid_at"),
             "payout": (keep(_on_one_line(paid_out, "payout_date", "payout_id"), f"{folder}/payouts"), "payout_id", "payout_date")}
    ends = {name: rows.agg(F.sum("amount").alias("end")).first()["end"] or 0 for name, (rows, *_) in sides.items()}
    total = float(max(*ends.values(), 1))
    stretches = 4 * int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.least(F.floor(F.col("start").cast("double") / total * stretches), F.lit(stretches - 1)).cast("int")

    cuts = None
    for name, (rows, *columns) in sides.items():
        item = F.struct(*columns).alias(name)
        # Where a side is used up, nothing of it lies on the line any more.
        end = rows.sparkSession.range(1).select(F.lit(ends[name]).cast(TOTAL).alias("start"), F.struct(
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns]).alias(name))
        own = rows.select("start", item).unionByName(end)
        cuts = own if cuts is None else cuts.unionByName(own, allowMissingColumns=True)
    # Both sides can begin at one spot.
    cuts = (cuts.groupBy("start").agg(*[F.max(name).alias(name) for name in sides])
            .withColumn("stretch", stretch))
    along = Window.partitionBy("stretch").orderBy("start")

    # One row per stretch.
    edges = cuts.groupBy("stretch").agg(F.min("start").alias("first"), *[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("start"))).alias(name) for name in sides])
    over = Window.orderBy("stretch")
    edges = edges.select("stretch", F.lead("first").over(over).alias("next_first"), *[
        F.last(name, ignorenulls=True).over(over.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{name}_before") for name in sides])
    pieces = cuts.join(edges, "stretch").select(
        (F.coalesce(F.lead("start").over(along), F.col("next_first")) - F.col("start")).cast(TOTAL).alias("covered"),
        *[F.coalesce(F.last(name, ignorenulls=True).over(along), F.col(f"{name}_before")).alias(name) for name in sides])
    return pieces.where("covered > 0").select("payout.payout_id", "payout.payout_date", "payment.payment_id", "payment.reference",
                                              "payment.paid_at", "covered")
