"""Removal of long passages that an earlier document holds already.

Repeated word windows are found level by level. Short windows come first, and
only where they repeat does the next level look at windows of twice the length,
up to the length asked for. A window that repeats at full length has every
shorter window inside it repeated too, so each level needs just one of them:
the one with the smallest hash, which is the same in every copy. That keeps a
small share of the positions and loses no repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.wordscan import (Words, compact_words, find_words, inside_document, sliding_min, text_slices,
                                  window_hashes, word_hashes)
from finmart.sources.scratch import keep, run_folder

SHORTEST_LEVEL = 16
# Keys that a task gathers before it merges them and passes them on.
MERGE_ROWS = 4_000_000


def levels(window: int) -> list[int]:
    """Window lengths from the shortest level, each twice the one before, up to ``window``."""
    out = [window]
    while out[0] % 2 == 0 and out[0] // 2 >= SHORTEST_LEVEL:
        out.insert(0, out[0] // 2)
    return out


def window_keys(words: Words, length: int, window: int) -> np.ndarray:
    """For every run of ``window`` words, the smallest hash of the ``length``-word runs inside it."""
    return sliding_min(window_hashes(word_hashes(words), length), window - length + 1).view(np.int64)


def _repeated(keys: np.ndarray, owners: np.ndarray, found: list, first_row: int) -> np.ndarray:
    """Which windows have a key that was found repeated for their own document?"""
    hit = np.zeros(len(keys), dtype=bool)
    bounds = np.searchsorted(owners, np.arange(len(found) + 1) + first_row)
    for row, own in enumerate(found):
        if own is not None and bounds[row] < bounds[row + 1]:
            hit[bounds[row]:bounds[row + 1]] = np.isin(keys[bounds[row]:bounds[row + 1]], own)
    return hit


def _found_lists(column: pa.Array, first: int, last: int) -> list:
    column = column.slice(first, last - first)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(int))
    return [flat[a:b] if b > a else None for a, b in zip(np.r_[0, ends[:-1]], ends)]


def _merged(keys: list[np.ndarray], ids: list[np.ndarray], last_level: bool) -> pa.RecordBatch:
    """One row per key and document. Where one task has several documents of a key, all but the first are settled."""
    key, doc = np.concatenate(keys), np.concatenate(ids)
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    head = np.ones(len(key), dtype=bool)
    head[1:] = key[1:] != key[:-1]
    shared = np.zeros(len(key), dtype=bool)
    if not last_level:
        shared[:-1] = ~head[1:] & head[:-1]
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(~head), pa.array(shared | ~head)],
                                      names=["key", "id", "settled", "repeated"])


def repeated_keys(docs: DataFrame, length: int, window: int) -> DataFrame:
    """``(id, found)``: per document, the keys of this level that repeat.

    Below the full length a key repeats if two documents have it; at full
    length, if a document with a smaller id has it. ``docs`` has ``id``,
    ``text`` and, after the first level, ``found``: only windows that repeated
    there are looked at. A task settles what it can among its own documents, so
    a passage that very many documents share reaches the shuffle about once per task.
    """
    last_level = length == window
    narrowed = "found" in docs.columns

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            doc_ids = batch.column("id").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                inside = inside_document(words, window)
                if not inside.any():
                    continue
                owners = np.repeat(np.arange(first, last), words.per_document)[:len(inside)]
                key = window_keys(words, length, window)
                if narrowed:
                    short = window_keys(words, length // 2, window)
                    inside &= _repeated(short, owners, _found_lists(batch.column("found"), first, last), first)
                key, owners = key[inside], owners[inside]
                if not len(key):
                    continue
                change = np.r_[True, (key[1:] != key[:-1]) | (owners[1:] != owners[:-1])]
                keys.append(key[change])
                ids.append(doc_ids[owners[change]])
                held += len(keys[-1])
                if held >= MERGE_ROWS:
                    yield _merged(keys, ids, last_level)
                    keys, ids, held = [], [], 0
        if held:
            yield _merged(keys, ids, last_level)

    seen = docs.mapInArrow(emit, "key long, id long, settled boolean, repeated boolean")
    # Settled rows need no partner, so they are spread by document and not gathered under their key.
    same_key = Window.partitionBy("key", F.when(F.col("settled"), F.col("id")))
    others = F.min("id").over(same_key) < F.col("id")
    if not last_level:
        others |= F.max("id").over(same_key) > F.col("id")
    return (seen.withColumn("others", others).where("repeated or others")
            .groupBy("id").agg(F.collect_list("key").alias("found")))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             whole_text: bool = False) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    A word goes if it lies in a run of ``window`` consecutive words that also
    starts in a document with a smaller id. All runs are judged on the input,
    so the first document with a passage keeps it. ``kept_text`` has the
    remaining words joined by one space; null texts have none. Rows without an
    id keep all their words and take none from others; rows that repeat an id
    count as one document. Runs are compared by 64-bit hashes. With ``whole_text``
    there are two more columns: ``row``, the input row without its text, and ``text``, which is ``kept_text`` where
    words were removed and the untouched text elsewhere.
    """
    folder = run_folder(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if whole_text:
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                            F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"))
    known = texts.select("id", "text").where("id is not null")
    candidates = known
    for length in levels(window):
        found = keep(repeated_keys(candidates, length, window), f"{folder}/{length}")
        candidates = known.join(found, "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                n = len(words.starts)
                kept = np.ones(n, dtype=bool)
                lists = _found_lists(batch.column("found"), first, last)
                if any(x is not None for x in lists):
                    inside = inside_document(words, window)
                    owners = np.repeat(np.arange(first, last), words.per_document)[:len(inside)]
                    hit = np.flatnonzero(inside & _repeated(window_keys(words, window, window), owners, lists, first))
                    depth = np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1)
                    kept = np.cumsum(depth[:n]) == 0
                text, _, ends = compact_words(words, kept)
                stays = np.concatenate(([0], np.cumsum(kept)))[words.first]
                # A document's kept text ends with its last kept word; the one before it has no space after it.
                bounds = np.concatenate(([0], ends))[stays].astype(np.int64)
                removed = words.per_document - np.diff(stays)
                kept_text = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(bounds), pa.py_buffer(
                    text)).cast(pa.string())
                whole = [pa.compute.if_else(pa.array(removed > 0), kept_text, batch.column("text").slice(
                    first, last - first).cast(pa.string()))] if whole_text else []
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in carried), pa.array(words.per_document),
                     pa.array(removed), kept_text, *whole],
                    names=schema.fieldNames())

    carried = [c for c in texts.columns if c != "text"]
    schema = texts.select(*carried).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    if whole_text:
        schema = schema.add("text", "string")
    return texts.join(found, "id", "left").mapInArrow(cut, schema)
