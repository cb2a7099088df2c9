"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, most: int, id_col: str = "id") -> tuple[DataFrame, dict]:
    """About ``most`` rows of every label at the most, and the share of each label that was taken.

    Rows are taken by a hash of their id, so the choice is the same in every run and in every task.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    shares = {k: min(1.0, most / n) for k, n in counts.items() if k is not None}
    if not shares:
        return rows.limit(0), shares
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)), shares
