"""Folders for tables that a job writes while it runs.

They lie under the session's ``spark.checkpoint.dir``, which every executor and
the driver must share. The configured location is used as it is, scheme
included, so tables land in the file system that was named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job.

    Only a local session, whose tasks all run on one machine, may leave the
    setting unset; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="finmart-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table: later steps neither recompute it nor depend on lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
