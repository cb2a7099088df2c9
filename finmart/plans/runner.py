"""Run one load: slice, prepare, merge, publish a new version, append an audit row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.dedup import latest_version
from finmart.operators.incremental import high_water_mark, lookback_slice, upsert
from finmart.operators.normalize import rename_snake, snake_case
from finmart.plans.loads import LoadSpec
from finmart.sources.scratch import keep, run_folder
from finmart.sources.tables import VersionedTable, append_audit, audit_rows, load_status, month_part


def merge_into(table: VersionedTable, spec: LoadSpec, batch: DataFrame) -> tuple[set[str], DataFrame]:
    """Merge a prepared batch into a stored table, writing only the months that hold one of its keys.

    Returns the names of the written parts, and the batch as it was written down.
    """
    stored = table.read()
    if stored is None:
        # The batch becomes the table, and its rows are moved and written only for that.
        table.write(spec.merge(None, batch), spec.month_col)
        return set(table.parts()), table.read()
    # The batch is used several times; written once, it is not parsed and deduplicated each time.
    batch = keep(batch, run_folder(table.spark, f"{spec.table}-batch"))
    if spec.month_col is None:
        table.write(spec.merge(stored, batch), spec.month_col)
        return set(table.parts()), batch
    part = month_part(spec.month_col).alias("part")
    keys = batch.select(*spec.keys).distinct()
    # Some months at the most reach the driver.
    months = {r["part"] for r in stored.join(keys, list(spec.keys), "left_semi").select(part)
              .union(batch.select(part)).distinct().collect()}
    if not months:
        return months, batch
    kept = table.read(months)
    merged = spec.merge(kept if kept is not None else stored.limit(0), batch)
    same_types = all(merged.schema[f.name].dataType.simpleString() == f.dataType.simpleString()
                     for f in stored.schema.fields if f.name in merged.columns)
    if same_types:
        table.write(merged, spec.month_col, months)
        return months, batch
    # A widened column changes every month.
    table.write(spec.merge(stored, batch), spec.month_col)
    return set(table.parts()), batch


def merge_columns_into(table: VersionedTable, landed: DataFrame, key: str, version: str) -> None:
    """Merge a batch whose columns may differ from the stored ones, and publish a new version.

    New columns are added, missing ones keep their stored values, and a column of another type is widened, to text if
    no other type holds all values. Otherwise the batch wins, with its nulls too. Names become lower snake case.
    """
    table.write(upsert(table.read(), rename_snake(latest_version(landed, key, version)), [snake_case(key)]))


def run_load(spark: SparkSession, spec: LoadSpec, landed: DataFrame, table: VersionedTable, audit_path: str,
             run_at: dt.datetime, audit_name: str | None = None) -> DataFrame:
    """Load ``landed`` into ``table`` and return the published table.

    With no stored version this is a full load; otherwise only the lookback
    slice from the stored high-water mark is read. The new version is published
    only after it is written, so a run stopped midway is simply run again.
    Stored rows are read from one version and written to the next, never in
    place.
    """
    target = table.read()
    mode = "full" if target is None else "incremental"
    if target is not None and spec.arrival:
        # What was fetched since the last run counts however old it is, such as a late change of status. Nothing is
        # fetched before it exists, so pages from before the lookback are not even parsed.
        fetched_to, mark = high_water_mark(target, spec.arrival), high_water_mark(target, spec.target_cursor)
        if fetched_to is not None and mark is not None:
            since = F.lit(min(fetched_to, mark - dt.timedelta(days=spec.lookback_days))).cast("timestamp_ntz")
            landed = landed.where(F.col(spec.arrival) >= since)
    source = spec.explode_records(landed) if spec.explode_records else landed
    if target is not None and not spec.arrival and spec.source_cursor is not None:
        source = lookback_slice(source, spec.source_cursor(source), high_water_mark(target, spec.target_cursor),
                                spec.lookback_days)
    error, fetched = None, 0
    try:
        if spec.explode_records:  # parsed once, for the count and for the merge
            source = keep(source, run_folder(spark, f"{spec.table}-records"))
        fetched = source.count()
        if fetched > 0 or target is None:
            merge_into(table, spec, spec.prepare(source))
    except Exception as exc:
        error = str(exc)
    append_audit(audit_rows(spark, [(audit_name or spec.table, mode, fetched, load_status(fetched, error), error,
                                     run_at)]), audit_path)
    if error:
        raise RuntimeError(f"load of {spec.table} failed: {error}")
    return table.read()
