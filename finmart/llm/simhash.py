"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.components import connected_components
from finmart.llm.wordscan import compact_words, find_words, text_slices
from finmart.sources.scratch import keep, run_folder

SEED = 42
# A tile part holds about this many fingerprints; smaller tables are cut into some TILES tiles.
TILE_ROWS = 1 << 18
TILES = 64
BLOCK = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """64-bit SimHash of each text, as signed integers; a text without words gets 0."""
    out = np.zeros(len(texts), dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    for first, last, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        joined, starts, ends = compact_words(words)
        text = _LOWER[joined].tobytes()
        n = words.per_document
        shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
        bounds = np.concatenate(([0], np.cumsum(shingles)))
        opening = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], shingles)
        closing = opening + np.repeat(np.minimum(n, shingle_words), shingles) - 1
        hashes = np.array([digest(text[s:e], SEED) for s, e in zip(starts[opening].tolist(), ends[closing].tolist())],
                          dtype=">u8")
        full = np.flatnonzero(shingles)
        if not len(full):
            continue
        # The bits of some thousand shingles at a time; a text's sums may continue in the next part.
        sums = np.zeros((len(full), 64), dtype=np.int64)
        owner = np.repeat(np.arange(len(full)), shingles[full])
        for at in range(0, len(hashes), 1 << 13):
            part, rows = hashes[at:at + (1 << 13)], owner[at:at + (1 << 13)]
            heads = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            bits = np.unpackbits(part.view(np.uint8)).reshape(-1, 64)
            sums[rows[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
        major = np.packbits(2 * sums > shingles[full][:, None], axis=1)
        out[first + full] = major.view(">u8").ravel()
    return out.view(np.int64)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row; a null text counts as empty."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_fingerprints(batch.column(1),
                                                                                          shingle_words))],
                                             names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(fingerprint, "id long, fingerprint long"))


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of i[k] and j[k]; a label is the smallest row of its group."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j = i[apart], j[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(label, step := label[label]):
            label = step


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Group label of every row of two tiles (left, then right): rows linked directly or through others share it.

    Blocks whose counts of set bits, taken per quarter of the fingerprint,
    differ by more than the radius in total cannot hold a pair and are skipped.
    The result is a label per row and never a list of pairs, so a large group
    of near-copies needs no more room than any other rows.
    """
    prints = [np.ascontiguousarray(x).view(np.uint64) for x in (left, right)]
    orders, blocks = [], []
    for x in prints:
        counts = _quarter_counts(x)
        order = np.lexsort(counts.T[::-1])
        counts, heads = counts[order], np.arange(0, len(x), BLOCK)
        orders.append(order)
        blocks.append((heads, np.minimum.reduceat(counts, heads), np.maximum.reduceat(counts, heads)))
    label = np.arange(len(left) + len(right))
    (heads_a, low_a, high_a), (heads_b, low_b, high_b) = blocks
    for k, a in enumerate(heads_a):
        gap = np.maximum(0, np.maximum(low_b - high_a[k], low_a[k] - high_b)).sum(axis=1)
        rows_a = orders[0][a:a + BLOCK]
        x = prints[0][rows_a][:, None]
        for b in heads_b[gap <= radius]:
            rows_b = orders[1][b:b + BLOCK]
            i, j = np.nonzero(np.bitwise_count(x ^ prints[1][rows_b]) <= radius)
            if len(i):
                label = _merge(label, rows_a[i], rows_b[j] + len(left))
    return label


def cut_tiles(cells: np.ndarray, rows: np.ndarray, tile_rows: int) -> np.ndarray:
    """Tile number of every cell, a cell being four bit counts and ``rows`` its number of fingerprints.

    Cells are halved along their longest side until a tile has at most ``tile_rows`` fingerprints or is a single cell.
    """
    tile, waiting, n = np.zeros(len(cells), dtype=np.int64), [np.arange(len(cells))] * (len(cells) > 0), 0
    while waiting:
        own = waiting.pop()
        if len(own) == 1 or rows[own].sum() <= tile_rows:
            tile[own], n = n, n + 1
            continue
        side = np.ptp(cells[own], axis=0).argmax()
        own = own[np.argsort(cells[own, side], kind="stable")]
        steps = np.flatnonzero(np.diff(cells[own, side])) + 1
        before = np.cumsum(rows[own])
        middle = steps[np.abs(2 * before[steps - 1] - before[-1]).argmin()]
        waiting += [own[:middle], own[middle:]]
    return tile


def tile_pairs(spark: SparkSession, low: np.ndarray, high: np.ndarray, parts: np.ndarray, radius: int) -> DataFrame:
    """``(a, part_a, b, part_b)``: all parts of tiles whose bit counts differ by no more than ``radius``, each pair once.

    ``low`` and ``high`` hold the least and greatest bit counts of a tile. A part is also paired with itself.
    """
    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in batch["id"]:
                gap = np.maximum(0, np.maximum(low[a:] - high[a], low[a] - high[a:])).sum(axis=1)
                b = a + np.flatnonzero(gap <= radius)
                yield pd.DataFrame({"a": a, "b": b, "parts_a": parts[a], "parts_b": parts[b]})

    return (spark.range(len(parts)).mapInPandas(partners, "a long, b long, parts_a long, parts_b long")
            .select("a", "b", "parts_b", F.explode(F.sequence(F.lit(0), F.col("parts_a") - 1)).alias("part_a"))
            .withColumn("part_b", F.explode(F.sequence(F.when(F.col("a") == F.col("b"), F.col("part_a")).otherwise(0),
                                                       F.col("parts_b") - 1)))
            .select("a", "part_a", "b", "part_b"))


def link_fingerprints(prints: DataFrame, radius: int = 3, tile_rows: int | None = None) -> DataFrame:
    """Links ``(a, b)`` between ids that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row ``(fingerprint, id)`` per distinct fingerprint. They are dealt into tiles by the count of
    set bits in each quarter, and each pair of tiles that can hold a link is compared exactly in one task. Fingerprints
    with the same four counts that are too many for a tile are cut into parts by hash.
    """
    spark = prints.sparkSession
    cell = sum(F.bit_count(F.shiftright("fingerprint", 16 * q).bitwiseAND(0xFFFF)) * 17 ** q for q in range(4))
    prints = prints.select("fingerprint", "id", cell.alias("cell"))
    # At most 17^4 rows reach the driver, whatever the size of the table.
    counts = prints.groupBy("cell").agg(F.count("*").alias("rows")).orderBy("cell").toPandas()
    codes, rows = counts["cell"].to_numpy(dtype=np.int64), counts["rows"].to_numpy(dtype=np.int64)
    tile_rows = tile_rows or min(TILE_ROWS, max(BLOCK, -(-int(rows.sum()) // TILES)))
    cells = np.stack([codes // 17 ** q % 17 for q in range(4)], axis=1)
    tile = cut_tiles(cells, rows, tile_rows)
    order = np.argsort(tile, kind="stable")
    heads = np.flatnonzero(np.diff(tile[order], prepend=-1))
    low, high, total = (f.reduceat(x[order], heads) if len(heads) else x for f, x in (
        (np.minimum, cells), (np.maximum, cells), (np.add, rows)))
    parts = -(-total // tile_rows)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        data = rows[["fingerprint", "id"]].to_numpy(dtype=np.int64).T.tobytes()
        return pd.DataFrame({"tile": [key[0]], "part": [key[1]], "data": [data]})

    def compare(key: tuple, sides: pd.DataFrame) -> pd.DataFrame:
        if len(sides) < 2:  # the hash gave the other part nothing
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        (left, ids), (right, more) = (np.frombuffer(x, dtype=np.int64).reshape(2, -1)
                                      for x in sides.sort_values("side")["data"])
        ids, label = np.concatenate((ids, more)), tile_links(left, right, radius)
        linked = np.flatnonzero(ids != ids[label])
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    places = spark.createDataFrame(pd.DataFrame({"cell": codes, "tile": tile, "parts": parts[tile]}),
                                   "cell long, tile long, parts long")
    tiles = (prints.join(places, "cell")
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
             .groupBy("tile", "part").applyInPandas(pack, "tile long, part long, data binary"))
    pair = ["a", "part_a", "b", "part_b"]
    sides = tile_pairs(spark, low, high, parts, radius).select(*pair, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("a").alias("tile"), F.col("part_a").alias("part")),
        F.struct(F.lit(1).alias("side"), F.col("b").alias("tile"), F.col("part_b").alias("part")))).alias("at"))
    return (sides.select(*pair, "at.*").join(tiles, ["tile", "part"])
            .groupBy(*pair).applyInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Texts with equal
    fingerprints are linked once, through the smallest id among them. Empty and
    null texts have fingerprint 0 and link like any other. A row without an id
    gets a fingerprint but no component; rows that repeat an id are placed by
    their own fingerprints.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    each = keep(fingerprint_documents(docs, shingle_words, id_col, text_col), f"{folder}/fingerprints")
    distinct = keep(each.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")),
                    f"{folder}/distinct")
    links = link_fingerprints(distinct, radius)
    roots = connected_components(links)
    groups = (distinct.join(roots, distinct["id"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", distinct["id"]).alias("component_id")))
    return each.join(groups, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
