"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.sources.scratch import keep, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for every linked node except the roots; root is the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (long). Null ends, self-links and
    repeated links are ignored. Each step joins every link with the smallest
    neighbour of one end, a plain equi-join in which Spark can split a node
    with very many links. Every step is written to the shared folder, so the
    plan stays short and a lost executor costs one step.
    """
    folder = run_folder(links.sparkSession, "components")
    stars = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 f"{folder}/0")
    before, step = None, 0
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before, step = state, step + 1
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = keep(large, f"{folder}/{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        stars = keep(small, f"{folder}/{step}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
