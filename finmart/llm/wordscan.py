"""Vectorised word scanning of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words of a whole slice of documents are found and
hashed with array operations, so no Python loop touches single words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents are scanned in slices of about this many bytes; a longer document is a slice of its own.
SLICE_BYTES = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of some documents: byte spans, and for each document its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_document(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, row offsets) for slices of a string column; null reads as empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte spans of all words; a document's end also ends a word."""
    inside = np.append(~_SPACE[data], False)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = offsets[:-1][inside[offsets[:-1]]]
    opens[cut] = True
    starts = np.flatnonzero(opens)
    closes = np.zeros(len(inside), dtype=bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    closes[cut[cut > 0]] |= inside[cut[cut > 0] - 1]
    return Words(data, starts, np.flatnonzero(closes), np.searchsorted(starts, offsets))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    have = _powers.__dict__.get("table")
    if have is None or len(have[0]) < count:
        size = max(count, SLICE_BYTES + 1)
        both = []
        for base in (_ODD_BASE, pow(_ODD_BASE, -1, 1 << 64)):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        have = _powers.__dict__["table"] = tuple(both)
    return have[0][:count], have[1][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span, from one running sum."""
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(_BYTE_CODES[words.data], words.starts, words.ends)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, document ends not considered."""
    at = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, at, at + length)


def inside_document(words: Words, length: int) -> np.ndarray:
    """For every run of ``length`` words: does it lie within one document?"""
    n = len(words.starts)
    if n < length:
        return np.zeros(0, dtype=bool)
    owner_end = np.repeat(words.first[1:], words.per_document)
    return np.arange(n - length + 1) + length <= owner_end[:n - length + 1]


def compact_words(words: Words, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words joined by one space within each document: bytes, and the new start and end of every kept word.

    With ``kept`` (a flag per word) only those words stay.
    """
    starts, ends = words.starts, words.ends
    owner = np.repeat(np.arange(len(words.first) - 1), words.per_document)
    if kept is not None:
        starts, ends, owner = starts[kept], ends[kept], owner[kept]
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    followed = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, dtype=bool)
    data = words.data.copy()
    data[ends[followed]] = 32
    chosen[ends[followed]] = True
    sizes = ends - starts
    stops = np.cumsum(sizes + followed)
    return data[chosen], stops - sizes - followed, stops - followed


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:]) if len(values) > done else values[:0]
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


@cache
def _letter_kinds() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark that letters can carry, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)], dtype=np.uint8)


def _letter_bytes(data: np.ndarray) -> np.ndarray:
    """The kind of the character that every byte belongs to."""
    kinds = _letter_kinds()
    out = kinds[np.minimum(data, 127)]
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead]
    more = 1 + (first >= 0xE0).astype(np.int8) + (first >= 0xF0)
    code = (first & (0x3F >> more)).astype(np.int32)
    for i in (1, 2, 3):
        some = more >= i
        code[some] = code[some] << 6 | (data[lead[some] + i] & 0x3F)
    kind = kinds[code]
    for i in range(4):
        some = more >= i
        out[lead[some] + i] = kind[some]
    return out


@dataclass
class Terms(Words):
    """Runs of letters in lower case, with the byte position of every character."""

    characters: np.ndarray

    def prefix_ends(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which terms have more than ``length`` characters, and where their first ``length`` end."""
        first = np.searchsorted(self.characters, self.starts)
        after = first + length
        after[after >= len(self.characters)] = len(self.characters) - 1
        ends = self.characters[after]
        longer = (ends > self.starts) & (ends < self.ends) & (after == first + length)
        return longer, ends


def find_terms(data: np.ndarray, offsets: np.ndarray) -> Terms:
    """All runs of letters of any script, with the marks on them. A-Z and accented Latin capitals are folded."""
    data, kinds = data.copy(), _letter_bytes(data)
    data[(data >= 65) & (data < 91)] += 32
    after_c3 = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[after_c3[(data[after_c3] < 0x9F) & (data[after_c3] != 0x97)]] += 32
    found = find_words(np.where(kinds > 0, data, 32).astype(np.uint8), offsets)
    # Marks alone, as on emoji, make no word.
    letters = np.concatenate(([0], np.cumsum(kinds == 2)))
    real = letters[found.ends] > letters[found.starts]
    starts, ends = found.starts[real], found.ends[real]
    return Terms(data, starts, ends, np.searchsorted(starts, offsets), np.flatnonzero((data & 0xC0) != 0x80))


def term_hashes(terms: Words, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
    """Hashes of byte spans, different for every kind of feature."""
    return mix(span_hashes(_BYTE_CODES[terms.data], starts, ends) + np.uint64(kind))


def find_keys(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of every wanted value in sorted ``keys``, -1 where it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, whole_rows: bool) -> tuple[str, DataFrame]:
    """Texts, null as empty, beside their ``id`` or beside the whole input ``row`` as a struct; and that column's name."""
    text = F.coalesce(text_col, F.lit("")).alias("text")
    if whole_rows:
        return "row", docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text)
    return "id", docs.select(F.col(id_col).cast("long").alias("id"), text)
