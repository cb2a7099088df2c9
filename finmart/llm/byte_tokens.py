"""Token ids of byte-level BPE vocabularies, with a cache of words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000

# White space of Unicode. A single space between other characters always starts a token.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(rf"\A[{SPACE}]|[{SPACE}]{{2}}|[{SPACE}]\Z")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts with a byte-level BPE ``tokenizers`` file; ids come as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        parsed, letters = json.loads(definition), _byte_letters()
        self.special = [t["content"] for t in parsed["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.cache: dict[str, bytes] = {}

    @cached_property
    def whole(self) -> Tokenizer:
        """Only texts with special tokens need it, and it takes memory in every task."""
        return Tokenizer.from_str(self.definition)

    def _ids(self, text: str) -> bytes:
        return np.array(self.words.encode_ordinary(text), dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with the space before it, in one go; their sizes in bytes show whose a token is."""
        ids = np.array(self.words.encode_ordinary(" " + " ".join(words)), dtype="<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 1
        flat = ids.tobytes()
        self.cache.update(zip(words, (flat[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text. Words between single spaces are looked up; texts with runs of space go word by word."""
        split = [None if not t or _RUNS.search(t) or any(s in t for s in self.special) else t.split(" ")
                 for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if new := {w for words in split if words for w in words[1:]}.difference(self.cache):
            self._learn(sorted(new))
        return [self._plain(t) if words is None else
                self._ids(words[0]) + b"".join(map(self.cache.__getitem__, words[1:])) for t, words in zip(texts, split)]

    def _plain(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self._ids(text)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, most: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids)``: the token ids of every text and ``end_id``, in pieces of ``most`` at most.

    Only longer texts are cut; their first piece takes the remainder, so that all others are full. Null texts
    count as empty and give ``end_id`` alone. ``ids`` holds little-endian 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = ByteTokenizer(shared.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part, rows = batch.slice(i, 1000), []
                for doc_id, ids in zip(part.column("id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                    ids += end
                    stops = range((len(ids) // 4 - 1) % most + 1, len(ids) // 4 + 1, most)
                    starts = [0, *stops[:-1]]
                    rows += [(doc_id, k, a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, stops))]
                yield _pieces(rows)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(tokenize, "id long, piece int, start long, length long, ids binary"))


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    doc, piece, start, ids = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
        names=["id", "piece", "start", "length", "ids"])
