"""Packing of pieces into sequences of a fixed size, planned on the counts of their lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.sources.scratch import keep, run_folder


class LengthIndex:
    """How many pieces of each length are left, and which sums one, two or three of them give."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._refresh()

    def _refresh(self) -> None:
        there = (self.left > 0).astype(np.float32)
        self.present = set(np.flatnonzero(self.left).tolist())
        self.pair_sums = np.convolve(there, there)[:len(there)] > 0.5

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use up this combination as often as its pieces allow."""
        need = Counter(lengths)
        times = min(int(self.left[x]) // n for x, n in need.items())
        for x, n in need.items():
            self.left[x] -= n * times
        if times and any(not self.left[x] for x in need):
            self._refresh()
        return times

    def _pair(self, total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = low[(self.left[low] > 0) & (self.left[total - low] > (low == total - low))]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else None

    def complement(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Combinations of one, two and three lengths that fill a gap exactly."""
        if gap in self.present:
            yield (gap,)
        if gap > 1 and self.pair_sums[gap] and (pair := self._pair(gap)):
            yield pair
        if gap > 2:
            most = np.arange(gap - 2, 0, -1)
            for x in most[(self.left[most] > 0) & self.pair_sums[gap - most]].tolist():
                if pair := self._pair(gap - x):
                    yield (x, *pair)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, Counter]]:
    """``(times, lengths)``: contents of sequences and how many sequences have them.

    From the longest piece down, what is missing to a full sequence is looked up among the sums of one to three lengths.
    Pieces without an exact complement are then packed by best fit. Every step uses up a length, so the
    plan stays about as short as the list of lengths, however many pieces there are.
    """
    index, plan = LengthIndex(counts, size), []
    if n := int(index.left[size]):
        plan.append((n, Counter({size: index.take((size,)) and 1})))
    for length in range(size - 1, 0, -1):
        going = True
        while going and index.left[length]:
            going = False
            for rest in index.complement(size - length):
                if times := index.take((length, *rest)):
                    plan.append((times, Counter((length, *rest))))
                    going = True
                    break
    while index.left.any():
        content, gap, left = Counter(), size, index.left.copy()
        while gap and len(fits := np.flatnonzero(left[:gap + 1])):
            x = int(fits[-1])
            n = min(gap // x, int(left[x]))
            content[x] += n
            left[x] -= n
            gap -= n * x
        times = min(int(index.left[x]) // n for x, n in content.items())
        for x, n in content.items():
            index.left[x] -= n * times
        plan.append((times, content))
    return plan


def _slots(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), by length and rank."""
    used, rows, sequence = Counter(), [], 0
    for times, content in plan:
        offset = 0
        for length, n in content.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which needs ``id``, ``piece`` and ``length``.

    Lengths are from 1 to ``size``. The plan needs only the number of pieces of each length; a piece finds its
    place by its rank among those of its length. Ranks are counted in parts, so a length that very many pieces
    share is spread over many tasks.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = keep(pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)).cast("int")),
                  f"{folder}/pieces")
    counts = keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), f"{folder}/counts")
    # One row per length, at most ``size`` of them, whatever the size of the table.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(lengths, size))
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
                           .alias("before"))
    # Any order does, as all pieces of one length fit the same places.
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    ranked = (pieces.withColumn("own", own).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("own") - 1).drop("before", "own", "part"))
    shift = 1 << 48

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, 0] * shift + slots[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(starts, length * shift + rank, side="right") - 1]
            nth = rank - slot[:, 1]
            yield (batch.drop_columns(["rank"])
                   .append_column("sequence_id", pa.array(slot[:, 3] + nth // slot[:, 2]))
                   .append_column("offset", pa.array(slot[:, 4] + nth % slot[:, 2] * length)))

    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*ranked.drop("rank").columns, "rank").mapInArrow(place, schema)
