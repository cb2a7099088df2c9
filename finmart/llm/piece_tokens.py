"""Encoding and decoding with SentencePiece BPE vocabularies, by matching all pieces at once.

The new words of a batch are joined into one text whose suffixes are sorted.
Two binary searches per piece give every place where it occurs. These
occurrences are edges between character positions; taken in the order of their
ends, each position keeps the one edge that byte-pair merging would end with
there. A text's encoding is the path back from its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
GROUP_WORDS = 60_000
CACHED_WORDS = 1_000_000
CACHED_PAIRS = 4_000_000

# No piece has a space after another character, so no piece crosses from a word into the next.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTokenizer:
    """Encodes and decodes with the pieces, scores and normalisation of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        names = [self.model.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if self.model.is_byte(i)}
        self.pieces = {names[i]: i for i in ids
                       if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("pieces that go on after a space are not supported")
        self.names, self.longest = names, max(map(len, self.pieces))
        self.scores = {p: self.model.get_score(i) for p, i in self.pieces.items()}
        if self.model.normalize("a") != SPACE + "a":
            raise ValueError("the model must put a space in front of a text")
        self.letters = np.array(sorted({c for p in self.pieces for c in p}), dtype="U1").view("<u4")
        self.spelled = np.full((len(self.pieces), self.longest), len(self.letters))
        for row, p in zip(self.spelled, self.pieces):
            row[:len(p)] = np.searchsorted(self.letters, np.array(list(p), dtype="U1").view("<u4"))
        self.piece_ids = np.array(list(self.pieces.values()), dtype=np.int64)
        self.piece_sizes = np.array(list(map(len, self.pieces)), dtype=np.int64)
        back = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.replace(SPACE, " ").encode()
                                                                for p, i in self.pieces.items()}
        texts = [back.get(i, b"") for i in ids]
        self.text_sizes = np.array(list(map(len, texts)), dtype=np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.cache: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _adjoin(self, pair: int) -> bool:
        """Does merging the characters of two pieces, best score first, end with just these two?"""
        a, b = (self.names[i] for i in divmod(pair, len(self.names)))
        parts, border = list(a + b), len(a)
        while len(parts) > 2:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                return False
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
            end = 0
            for part in parts:
                end += len(part)
                if end >= border:
                    break
            if end != border:
                return False
        return len(parts) == 2 and len(parts[0]) == border and a + b not in self.scores

    def _compatible(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pairs, at = np.unique(before * len(self.names) + piece, return_inverse=True)
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs
        for pair in pairs.tolist():
            if pair not in known:
                known[pair] = self._adjoin(pair)
        return np.array([known[p] for p in pairs.tolist()], dtype=bool)[at]

    def _edges(self, text: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every occurrence in ``text`` that stays within its word."""
        letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), return_inverse=True)
        kind = np.dtype(">u1" if len(letters) < 255 else ">u4")
        size = 8 * -(-self.longest * kind.itemsize // 8)
        raw = np.concatenate(((codes + 1).astype(kind).view(np.uint8), np.zeros(size, dtype=np.uint8)))
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, size)[:len(raw) - size:kind.itemsize])
        order = np.lexsort(rows.view(">u8").T[::-1])
        suffixes = rows[order].view(f"S{size}").ravel()
        # Codes of the vocabulary's letters in this text; the last entry fills up short pieces.
        at = np.minimum(np.searchsorted(letters, self.letters), len(letters) - 1)
        code = np.append(np.where(letters[at] == self.letters, at + 1, -1), 0)[self.spelled]
        there = (code >= 0).all(axis=1)
        code, length = code[there], self.piece_sizes[there]
        after = np.arange(self.longest) >= length[:, None]
        low, high = (np.searchsorted(suffixes, np.pad(np.where(after, fill, code).astype(kind).view(np.uint8), (
            (0, 0), (0, size - self.longest * kind.itemsize)), constant_values=fill & 255).view(f"S{size}").ravel(), side)
            for fill, side in ((0, "left"), (np.iinfo(kind).max, "right")))
        count = high - low
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        start, length, piece = order[at], np.repeat(length, count), np.repeat(self.piece_ids[there], count)
        inside = start + length <= ends[start]
        return start[inside], length[inside], piece[inside]

    def _learn(self, words: list[str]) -> None:
        """Encode words that the cache does not have."""
        text, sizes = "".join(words), np.array([len(w) for w in words])
        last = np.cumsum(sizes)
        first = last - sizes
        begin = np.repeat(first, sizes)
        start, length, piece = self._edges(text, np.repeat(last, sizes))
        # The piece that ends at each position, -1 for a character outside the vocabulary.
        ending, reach = np.full(len(text) + 1, -2), np.ones(len(text) + 1, dtype=np.int64)
        known = np.zeros(len(text), dtype=bool)
        known[start[length == 1]] = True
        ending[1:][~known] = -1
        stop = start + length
        depth = stop - begin[start]
        order = np.argsort(depth, kind="stable")
        bounds = np.searchsorted(depth[order], np.arange(1, int(sizes.max()) + 2))
        for a, b in zip(bounds[:-1], bounds[1:]):
            now = order[a:b]
            opening = start[now] == begin[start[now]]
            before = ending[start[now]]
            fits = opening | (before == -1)
            ask = np.flatnonzero(~opening & (before >= 0))
            fits[ask] = self._compatible(before[ask], piece[now[ask]])
            # A piece that merging never builds can open a word only if nothing else ends there.
            now = now[fits]
            now = now[np.argsort(length[now], kind="stable")]
            ending[stop[now]], reach[stop[now]] = piece[now], length[now]
        used, at = np.zeros(len(text) + 1, dtype=bool), last.copy()
        begins = first.copy()
        while len(at):
            used[at] = True
            at = at - reach[at]
            more = at > begins
            at, begins = at[more], begins[more]
        ends = np.flatnonzero(used)
        ids = ending[ends]
        bounds = np.searchsorted(ends, np.append(first, len(text)), side="right")
        flat = ids.astype("<u4").tobytes()
        spans = zip(words, bounds[:-1].tolist(), bounds[1:].tolist())
        self.cache.update((w[1:], flat[4 * a:4 * b]) for w, a, b in spans)
        for k in np.unique(np.searchsorted(bounds, np.flatnonzero(ids < 0), side="right") - 1).tolist():
            own = [[i] if i >= 0 else [self.bytes[x] for x in text[end - 1].encode()]
                   for end, i in zip(ends[bounds[k]:bounds[k + 1]].tolist(), ids[bounds[k]:bounds[k + 1]].tolist())]
            self.cache[words[k][1:]] = np.array(sum(own, []), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        # Every word starts with a space, which its key leaves out.
        split = [[w[1:] for w in _WORDS.findall(t)] if SPACE * 2 in t or t.endswith(SPACE) else t.split(SPACE)[1:]
                 for t in self.model.normalize(texts)]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = sorted({w for words in split for w in words}.difference(self.cache))
        for i in range(0, len(new), GROUP_WORDS):
            self._learn([SPACE + w for w in new[i:i + GROUP_WORDS]])
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, without the space that normalising put in front.

        Where a sequence was cut inside a character, a replacement character stands for the rest of it.
        """
        ids = np.frombuffer(ids, dtype="<u4")
        sizes = self.text_sizes[ids]
        at = np.arange(sizes.sum()) + np.repeat(self.text_starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.text_bytes[at].tobytes().removeprefix(b" ").decode(errors="replace")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for every row, ``ids`` as little-endian 32-bit integers; none for null and empty texts."""
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(shared.value)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(tokenizer.encode(part.column("text").to_pylist()), pa.binary())],
                    names=["id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(encode, "id long, ids binary"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(id, ids, text)`` for every row of ``(id, ids)``; a null ``ids`` decodes to an empty text."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(shared.value)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                texts = [tokenizer.decode(x or b"") for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 names=["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids binary, text string")
