"""Token ids by a byte-level BPE rank file, and back to the bytes of the text."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.llm.byte_tokens import SPACE, SPLIT

# Longer texts are encoded in parts of about this many characters.
PART = 1 << 20
# The library's pattern matcher runs out of stack on runs of white space some ten times as long.
LONG_SPACE = 100_000
# Rows that a task encodes before it passes them on.
ROWS = 500

# No match of the split pattern goes from a character to white space, or from a letter to a punctuation mark.
_SAFE_END = re.compile(rf"[^{SPACE}](?=[{SPACE}])|[^\W\d_](?=[!-/:-@、。！，？])")
_LONG_SPACE = re.compile(rf"[{SPACE}]{{{LONG_SPACE},}}")


class RankTokenizer:
    """Encodes with the content of a rank file; ids are little-endian 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}
        self.encoding = self._encoding(pattern)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def one_match(self) -> tiktoken.Encoding:
        """Takes a whole text for one match of the split pattern."""
        return self._encoding(r"(?s).+")

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PART and (end := _SAFE_END.search(text, start + PART)):
            yield text[start:end.end()]
            start = end.end()
        yield text[start:]

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) > LONG_SPACE else ():
            # A run is one match, but for its last character if more text follows.
            end = run.end() - (run.end() < len(text))
            parts += [(self.encoding, part) for part in self._parts(text[start:run.start()])]
            parts.append((self.one_match, text[run.start():end]))
            start = end
        parts += [(self.encoding, part) for part in self._parts(text[start:])]
        return b"".join(encoding.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()
                        for encoding, part in parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes of any cut of a sequence, also where it begins or ends within a character."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _per_row(rows: DataFrame, ranks_file: str, pattern: str, source: str, target: str, method: str) -> DataFrame:
    """Add the column ``target`` by applying a method of the tokenizer to the column ``source``."""
    with open(ranks_file, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(RankTokenizer(shared.value, pattern), method)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                yield part.append_column(target, pa.array(map(apply, part.column(source).to_pylist()), pa.binary()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(target, T.BinaryType())]))


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, ids)``: the token ids of every whole text, as the library gives them without special tokens.

    Null and empty texts have no token. Rows stay as many as they are, with repeated and null ids.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _per_row(texts, ranks_file, pattern, "text", "ids", "encode").drop("text")


def decode_ids(encoded: DataFrame, ranks_file: str, pattern: str = SPLIT) -> DataFrame:
    """Add ``bytes``, what the column ``ids`` stands for. A sequence cut inside a character gives part of its bytes."""
    return _per_row(encoded, ranks_file, pattern, "ids", "bytes", "decode")
