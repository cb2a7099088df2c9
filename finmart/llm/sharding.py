"""Extendible hashing: shards named by hash bits, split one bit at a time where they are too large."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.sources.scratch import keep, run_folder

# Bits looked at beyond those that equal shards would need.
SPARE_BITS = 6
MOST_BITS = 40


def assign_shards(docs: DataFrame, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, shard)`` for every row, with no shard over ``limit_bytes`` of text.

    A shard is named by the leading bits of the hash of its ids, and only shards over the limit are split on
    another bit. Sizes come from one count of finely cut hash ranges, from which the directory of shards is
    derived. Ids that no bit can part, since they are repeated, are parted by row number instead. A
    text over the limit has a shard of its own. A null text has no bytes, and a null id is an id like others.
    """
    folder = run_folder(docs.sparkSession, "shards")
    rows = keep(docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                            .alias("n_bytes"), F.monotonically_increasing_id().alias("row"), F.lit("").alias("shard")),
                f"{folder}/rows")
    done = None
    turn = 0
    while True:
        total = rows.agg(F.sum("n_bytes")).first()[0] or 0
        bits = min(MOST_BITS, SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / limit_bytes)))))
        source = F.xxhash64(F.col("id") if turn < 2 else F.col("row"), F.lit(turn))
        cut = rows.withColumn("cell", F.substring(F.lpad(F.bin(source), 64, "0"), 1, bits))
        cells = cut.groupBy("shard", "cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
            "prefix", F.substring("cell", F.lit(1), F.col("depth")))
        fits = (prefixes.groupBy("shard", "prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n"))
                .where((F.col("n_bytes") <= limit_bytes) | (F.col("n") == 1)).select("shard", "prefix"))
        directory = prefixes.join(fits, ["shard", "prefix"]).groupBy("shard", "cell").agg(F.min("depth").alias("depth"))
        split = keep(cut.join(directory, ["shard", "cell"], "left").select(
            "id", "n_bytes", "row", F.col("depth").isNull().alias("too_large"),
            F.concat("shard", F.substring("cell", F.lit(1), F.coalesce("depth", F.lit(bits)))).alias("shard")),
            f"{folder}/{turn}")
        settled = split.where("not too_large").select("id", "n_bytes", "shard")
        done = settled if done is None else done.union(settled)
        rows = split.where("too_large").drop("too_large")
        if rows.isEmpty():
            return done
        turn += 1
