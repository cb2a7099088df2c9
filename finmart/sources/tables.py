"""Versioned Parquet tables, CSV exports and the load audit table.

A stored table is a folder of versions, each in parts: one per month where the
table is kept by month. A commit log names the folder of every part of every
version, so a new version can keep the parts that did not change. It is
appended to only after the new files are written: a job never overwrites what it
reads, and a run that dies before the commit leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = "_commits"
AUDIT_SCHEMA = "table_name string, mode string, rows_fetched bigint, status string, error string, run_at timestamp"
LOG_SCHEMA = "version bigint, parts map<string,string>, row_schema string, committed_at timestamp"
WHOLE = "all"
PART = "__part"


def month_part(month_col: str | None) -> Column:
    """Name of the part that holds a row."""
    if month_col is None:
        return F.lit(WHOLE)
    return F.coalesce(F.date_format(month_col, "yyyy-MM"), F.lit("none"))


class VersionedTable:
    """A Parquet table under ``root`` whose versions are published through a commit log.

    An object reads the log once and then follows its own writes; to see those of others, make a new one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: Row | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/{COMMIT_LOG}"

    def _last_commit(self) -> Row | None:
        if self._current is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            except AnalysisException as exc:  # no commit yet
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
            else:
                self._current = log.orderBy(F.desc("version")).first()
        return self._current

    def parts(self) -> dict[str, str]:
        """Folder of every part of the current version; empty before the first commit."""
        last = self._last_commit()
        return dict(last["parts"]) if last else {}

    def current_version(self) -> int | None:
        last = self._last_commit()
        return last["version"] if last else None

    def read(self, only: Collection[str] | None = None) -> DataFrame | None:
        """The current version, or some of its parts; None where there are none."""
        paths = [path for part, path in self.parts().items() if only is None or part in only]
        if not paths:
            return None
        # Parts of older versions may lack a column, which then reads as null.
        schema = T.StructType.fromJson(json.loads(self._last_commit()["row_schema"]))
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def write(self, df: DataFrame, month_col: str | None = None, replaced: Collection[str] | None = None) -> int:
        """Write and publish a version; returns its number.

        With ``month_col`` the rows are kept by month. ``replaced`` names the parts that ``df`` stands for: all
        others stay as they are.
        """
        version = (self.current_version() or 0) + 1
        path = f"{self.root}/v{version:08d}"
        kept = {} if replaced is None else {k: v for k, v in self.parts().items() if k not in replaced}
        if month_col is None:
            df.write.mode("overwrite").parquet(path)
            fresh = {WHOLE: path}
        else:
            # Rows of a month meet in a few tasks, which write few files.
            (df.withColumn(PART, month_part(month_col)).hint("rebalance", PART)
             .write.mode("overwrite").partitionBy(PART).parquet(path))
            files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
            names = {folder.removeprefix(f"{PART}=") for file in files for folder in file.split("/")
                     if folder.startswith(f"{PART}=")}
            fresh = {name: f"{path}/{PART}={name}" for name in names}
            if not fresh and not kept:
                df.limit(0).write.mode("overwrite").parquet(f"{path}/{PART}=none")
                fresh = {"none": f"{path}/{PART}=none"}
        commit = Row(version=version, parts=kept | fresh, row_schema=df.schema.json(),
                     committed_at=dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([commit], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._current = commit
        return version


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                gathered: bool = False) -> None:
    """Write a whole table (a full load or a model rebuild) as Parquet.

    With ``partition_by``, rows of one folder are gathered first, so that not every task writes a file in every folder.
    ``gathered`` says that they already are, as in rows read from a table with the same folders.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path, compression="zstd")


# Text keeps its outer spaces, quotes and line breaks, and empty text stays apart from NULL.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(report: DataFrame, path: str) -> None:
    """Write a report as CSV with a header and raw, unformatted values."""
    report.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back an exported report with its types."""
    return spark.read.schema(schema).options(
        **CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}, multiLine=True).csv(path)


def audit_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Audit rows ``(table_name, mode, rows_fetched, status, error, run_at)`` as a DataFrame."""
    return spark.createDataFrame(list(rows), AUDIT_SCHEMA)


def load_status(rows_fetched: int, error: str | None = None) -> str:
    if error:
        return "failed"
    return "success" if rows_fetched > 0 else "empty"


def append_audit(audit: DataFrame, path: str) -> None:
    audit.coalesce(1).write.mode("append").parquet(path)
