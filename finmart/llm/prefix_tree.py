"""The tree of openings that conversations share, found from their sorted order.

Conversations are sorted by their turns, so those with a common opening are neighbours. Next to each one stands how
many turns it shares with the one before it. A sparse table over these lengths answers range minima at once, and with
it every opening finds how far it reaches to the left and to the right by two binary searches of its own.

The sorted list is cut into blocks of a bounded size. An opening that reaches over the edge of its block gives one row
in every block, and these rows are summed at the end; there are at most two such paths for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.sources.scratch import keep, run_folder

# A turn is 12 bytes of a hash of its role and text, and the size of its text in 4 bytes.
TURN_BYTES = 16
BLOCK_ROWS = 1 << 14
BLOCK_TURNS = 1 << 18
NO_ENDS = hashlib.sha256(b"").hexdigest()


class RangeMin:
    """Sparse table: level j holds the smallest of every 2**j consecutive values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def smallest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for j in np.unique(level).tolist():
            at = level == j
            out[at] = np.minimum(self.levels[j][first[at]], self.levels[j][last[at] - (1 << j) + 1])
        return out

    def extent(self, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that each row reaches over links (values between neighbours) of ``least`` or more."""
        left, right = rows.copy(), rows.copy()
        for j in range(len(self.levels) - 1, -1, -1):
            links, step = self.levels[j], 1 << j
            if not len(links):
                continue
            fits = right < len(links)
            fits &= links[np.minimum(right, len(links) - 1)] >= least
            right[fits] += step
            fits = left >= step
            fits &= links[np.clip(left - step, 0, len(links) - 1)] >= least
            left[fits] -= step
        return left, right


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN_BYTES
    differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differs.argmax()) // TURN_BYTES


def _opening_keys(path: bytes, turns: int) -> np.ndarray:
    """Hashes of the openings of 0 to ``turns`` turns."""
    running, keys = xxhash.xxh3_64(), []
    for d in range(turns + 1):
        keys.append(running.intdigest())
        running.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return np.array(keys, dtype=np.uint64).view(np.int64)


NODE = ("key long, parent_key long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def block_nodes(paths: list[bytes], copies: np.ndarray, least: np.ndarray, ends: pa.Array, before: np.ndarray,
                after: int) -> pa.Table:
    """All openings of a sorted run of different conversations.

    ``before`` counts the turns that each shares with its predecessor, ``after`` those that the last one shares with
    its successor; -1 where there is none. ``copies`` and ``least`` are the number and the smallest id of equal
    conversations. Openings that go on outside of the run have a ``key``, and so have their parents.
    """
    m = len(paths)
    size = np.frombuffer(b"".join(paths), ">u4").reshape(-1, TURN_BYTES // 4)[:, -1].astype(np.int64)
    length = np.array([len(p) // TURN_BYTES for p in paths])
    first = np.cumsum(length) - length
    until = np.concatenate(([0], np.cumsum(size)))
    text = until[first + length] - until[first]
    fresh = text - (until[first + np.maximum(before, 0)] - until[first])
    totals = {name: np.concatenate(([0], np.cumsum(x))) for name, x in (
        ("convs", copies), ("text", copies * text), ("fresh", fresh),
        ("leaves", np.append(before[1:], after) < length))}

    lowest = np.where(np.arange(m) > 0, before + 1, 0)
    count = length - lowest + 1
    row = np.repeat(np.arange(m), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - lowest, count)
    links, ids = RangeMin(before[1:]), RangeMin(least)
    left, right = links.extent(row, depth)
    up_left, up_right = links.extent(row, depth - 1)

    def between(name: str) -> np.ndarray:
        return totals[name][right + 1] - totals[name][left]

    def leaves_block(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (left == 0) & (depth <= before[0]), (right == m - 1) & (depth <= after)

    goes_left, goes_right = leaves_block(left, right, depth)
    starts = ~goes_left
    shared = until[first[row] + np.maximum(depth - 1, 0)] - until[first[row]]
    once = between("fresh") + np.where(starts, text[left] - shared - fresh[left], 0)
    # A child begins at every link as short as the opening, and with the first conversation if that goes on.
    branch = np.sort(before[1:] * m + np.arange(m - 1))
    children = np.searchsorted(branch, depth * m + right) - np.searchsorted(branch, depth * m + left)
    children += np.where(starts, length[left] > depth, before[0] == depth)

    edges = _opening_keys(paths[0], int(before[0])), _opening_keys(paths[-1], after)

    def keys(at_left: np.ndarray, at_right: np.ndarray, depth: np.ndarray) -> pa.Array:
        out = np.zeros(len(depth), dtype=np.int64)
        out[at_right] = edges[1][depth[at_right]]
        out[at_left] = edges[0][depth[at_left]]
        return pa.array(out, mask=~(at_left | at_right))

    up = leaves_block(up_left, up_right, depth - 1)
    up = up[0] & (depth > 0), up[1] & (depth > 0)
    own_end = np.where(starts & (length[left] == depth), left, m)
    return pa.table({
        "key": keys(goes_left, goes_right, depth), "parent_key": keys(*up, depth - 1),
        "conv_id": ids.smallest(left, right), "depth": depth,
        "parent_conv_id": pa.array(ids.smallest(up_left, up_right), mask=up[0] | up[1] | (depth == 0)),
        "n_convs": between("convs"), "n_children": children, "n_leaves": between("leaves"),
        "saved_tokens": between("text") - between("convs") * shared - once,
        "ends_sha256": pa.concat_arrays([ends, pa.array([NO_ENDS])]).take(pa.array(own_end))})


def conversation_paths(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str,
                       text_col: str) -> DataFrame:
    """``(id, path)``: the codes of all turns of a conversation in a row. Texts stay where they are read."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    code = F.concat(F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, 24),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.unhex(code).alias("code")).alias("turn"), F.lit(ids is None).alias("listed"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("id"), F.lit(True).alias("listed")),
                                allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.hex(t["code"]))
    return (rows.where("id is not null").groupBy("id").agg(F.unhex(F.array_join(codes, "")).alias("path"),
                                                           F.max("listed").alias("listed"))
            .where("listed").select("id", "path"))


def _link(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Join the rows of equal neighbours, deal them to blocks and note what each shares with its neighbours."""
    names = ["block", "at", "path", "copies", "least", "ends", "before", "after"]
    block, turns, at, out = TaskContext.get().partitionId() << 32, 0, 0, []
    path = before = None
    copies, least, ends = 0, 0, hashlib.sha256()

    def finished(after: int | None) -> tuple:
        return block, at, path, copies, least, ends.hexdigest(), before, after

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for own, n, smallest, text in zip(*(batch.column(c).to_pylist() for c in ("path", "copies", "least", "ends"))):
            if own == path:
                copies += n
                ends.update(b"," + text.encode())
                continue
            if path is not None:
                link = shared_turns(path, own)
                out.append(finished(link))
                before, at, turns = link, at + 1, turns + len(path) // TURN_BYTES
                if at == block_rows or turns >= BLOCK_TURNS:
                    block, at, turns = block + 1, 0, 0
            path, copies, least, ends = own, n, smallest, hashlib.sha256(text.encode())
        if out:
            yield batch_of(out)
            out = []
    if path is not None:
        yield batch_of([finished(None)])


def _task_edges(linked: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """What the first and last conversation of every task share with the task before and after, by their block.

    Two numbers for each shuffle partition reach the driver.
    """
    order = Window.orderBy("block", "at")
    edges = linked.where("before is null or after is null").select(
        "block", "at", "path", "after", F.lead("path").over(order).alias("next"),
        F.lead("block").over(order).alias("next_block")).where("after is null")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [-1 if b is None else shared_turns(a, b) for a, b in zip(
                batch.column("path").to_pylist(), batch.column("next").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("next_block"), pa.array(
                shared, pa.int64())], names=["block", "next_block", "shared"])

    found = edges.drop("at", "after").mapInArrow(compare, "block long, next_block long, shared long").collect()
    return ({r["next_block"]: r["shared"] for r in found if r["next_block"] is not None},
            {r["block"]: r["shared"] for r in found})


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for every opening (the first ``depth`` turns of a conversation) that exists, from the empty one on.

    ``conv_id`` is the smallest id of the conversations that begin so, ``parent_conv_id`` that of the opening one turn
    shorter, ``n_convs`` their number and ``n_children`` that of the openings one turn longer. ``n_leaves`` counts the
    openings that nothing continues, and ``saved_tokens`` the bytes of text that need no second reading if every
    shared opening is read once; both cover the opening and all that continue it. ``ends_sha256`` is a hash of the ids
    of the conversations that end there, in ascending order with commas.

    Turns are sorted by ``turn``, null first, and equal ones by a hash of their content; a repeated row is a
    turn of its own. Null roles and texts count as empty, rows without an id are left out. With ``ids``, the tree holds
    exactly these conversations, those without a turn too. An empty table has no opening. Other columns are not read.
    The turns of one conversation must fit in a task, at 16 bytes each; equal conversations are joined in parts.
    """
    folder = run_folder(turns.sparkSession, "prefix-tree")
    some_ids = F.sort_array(F.collect_list("id"))
    # At most 1024 ids meet in one group, however many conversations are equal.
    different = keep(conversation_paths(turns, ids, id_col, turn_col, role_col, text_col)
                     .groupBy("path", F.shiftright("id", 10).alias("part")).agg(some_ids.alias("ids"))
                     .select("path", "part", F.size("ids").cast("long").alias("copies"), F.get("ids", F.lit(0)).alias("least"),
                             F.array_join(F.col("ids").cast("array<string>"), ",").alias("ends")), f"{folder}/paths")
    linked = keep(different.repartitionByRange("path", "part").sortWithinPartitions("path", "part").mapInArrow(
        partial(_link, block_rows=block_rows), "block long, at long, path binary, copies long, least long, ends string, before long, after long"),
        f"{folder}/linked")
    first, last = _task_edges(linked)

    def nodes(block: pa.Table) -> pa.Table:
        block = block.sort_by("at").combine_chunks()
        number = block["block"][0].as_py()
        before, after = (block[c].to_pylist() for c in ("before", "after"))
        before[0] = first.get(number, -1) if before[0] is None else before[0]
        return block_nodes(block["path"].to_pylist(), block["copies"].to_numpy(), block["least"].to_numpy(),
                           block["ends"].chunk(0), np.array(before), last[number] if after[-1] is None else after[-1])

    found = keep(linked.groupBy("block").applyInArrow(nodes, NODE), f"{folder}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
    crossing = found.where("key is not null").groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias(
            "parent_conv_id"), *sums, ends.alias("ends_sha256"))
    parents = crossing.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"),
                              F.col("conv_id").alias("crossing_id"))
    return (found.where("key is null").unionByName(crossing).join(parents, ["parent_key", "depth"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "crossing_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
