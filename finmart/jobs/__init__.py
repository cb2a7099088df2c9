"""Runnable jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of landed Parquet tables, one ``<name>.parquet`` per
feed. Jobs that write (loads, refreshes, streams, exports) keep their tables
under the session's ``spark.checkpoint.dir``.
"""
