"""Exact nearest vectors by inner product, read from sorted lists without random access."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
# The bounds are compared each time that lists with so much of all weight have been read.
STOPS = (0.5, 0.75, 0.9, 0.97)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """(query index, row index, score) of each query's ``k`` best rows, ties to the smaller id, never itself.

    Every dimension is a list of the rows by value. Lists are read in turn, those that weigh most first, and what is
    read is added to a running score. Head and tail of the lists still unread say how much a row can gain
    or lose there at the most. Reading stops once few rows can still reach a query's k-th best lower bound; only these
    get their final scores. The last value is the share of all list entries that was added up.
    """
    own = query_ids[:, None] == ids
    head, tail = rows.max(axis=0), rows.min(axis=0)
    most, least = np.maximum(queries * head, queries * tail), np.minimum(queries * head, queries * tail)
    weight = (most - least).sum(axis=0)
    lists = np.argsort(-weight)
    reached = np.cumsum(weight[lists]) / max(weight.sum(), 1)
    score, done = np.zeros(own.shape), 0
    candidates = ~own
    for stop in STOPS if len(rows) > k else ():
        until = int(np.searchsorted(reached, stop)) + 1
        if until >= len(lists):
            break
        some, rest = lists[done:until], lists[until:]
        score += queries[:, some] @ rows[:, some].T
        done = until
        gain, loss = most[:, rest].sum(axis=1), least[:, rest].sum(axis=1)
        # Where unread lists can turn everything round, there is no need to look at single rows.
        if np.median(gain - loss) > np.ptp(score, axis=1).max():
            continue
        reach = np.where(own, -np.inf, score)
        bound = np.partition(reach, -k, axis=1)[:, -k] + loss
        candidates = reach + gain[:, None] >= bound[:, None]
        if candidates.sum() <= 8 * k * len(queries):
            break
    rest, total = lists[done:], rows.size * len(queries)
    q, r = np.nonzero(candidates)
    if len(q) > own.size // 8:  # too many for one at a time
        score += queries[:, rest] @ rows[:, rest].T
        if len(rows) > k:
            reach = np.where(own, -np.inf, score)
            q, r = np.nonzero(candidates & (reach >= np.partition(reach, -k, axis=1)[:, [-k]]))
        final, read = score[q, r], total
    else:
        final = score[q, r] + np.einsum("ij,ij->i", queries[:, rest][q], rows[:, rest][r])
        read = done * own.size + len(q) * len(rest)
    order = np.lexsort((ids[r], -final, q))
    q, r, final = q[order], r[order], final[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], r[top], final[top], read / max(total, 1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the largest inner product per query.

    Both inputs have ``id`` (long) and ``values`` (array of integers; a shorter one counts as ending in zeros).
    Ties go to the smaller id; a row with the query's id is not a candidate. Null vectors or ids take no part.
    Vectors and queries meet block by block, so no task holds more than one block of each.
    """
    vectors, queries = (x.select("id", "values").where("id is not null and values is not null")
                        for x in (vectors, queries))
    parts, query_parts = (max(1, -(-x.count() // BLOCK_ROWS)) for x in (vectors, queries))
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    query_part = F.pmod(F.xxhash64("id"), F.lit(query_parts))
    sides = [vectors.select("id", "values", F.lit(False).alias("asks"), F.explode(F.transform(
                 F.sequence(F.lit(0), F.lit(query_parts - 1)), lambda q: q * parts + part)).alias("cell")),
             queries.select("id", "values", F.lit(True).alias("asks"), F.explode(F.transform(
                 F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: query_part * parts + p)).alias("cell"))]

    def search(block: pd.DataFrame) -> pd.DataFrame:
        width = int(block["values"].map(len).max())
        asks = block["asks"].to_numpy()
        ids, values = block["id"].to_numpy(), _matrix(block["values"], width)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": ids[:0], "id": ids[:0], "score": ids[:0]})
        q, r, score, _ = best_in_block(values[asks], ids[asks], values[~asks], ids[~asks], k)
        return pd.DataFrame({"query_id": ids[asks][q], "id": ids[~asks][r], "score": score.astype("int64")})

    found = sides[0].union(sides[1]).groupBy("cell").applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
