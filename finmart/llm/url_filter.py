"""Allow and block rules for URLs, matched all at once by one bit-parallel automaton."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY_PART = "*"
ANYTHING = "**"


def rule_glob(rule: str) -> str:
    """Glob over ``.host/path`` for a rule such as ``example.net/en/``: the host, its subdomains, and the path start."""
    return f"{ANY_PART}.{rule}{ANYTHING}"


class GlobSet:
    """Many globs as bit masks. ``*`` stands for any run of bytes without a slash, ``**`` for any run.

    Every glob owns a run of bits: its start, then one for each literal byte. A byte of the text moves set bits
    on where the next literal equals it; bits followed by a wildcard also stay while the wildcard takes the byte.
    """

    def __init__(self, globs: Sequence[str]):
        parsed = []
        for glob in globs:
            literals, loops = [], {}
            for i, part in enumerate(glob.split(ANYTHING)):
                if i:
                    loops[len(literals)] = ANYTHING
                for j, piece in enumerate(part.split(ANY_PART)):
                    if j:
                        loops.setdefault(len(literals), ANY_PART)
                    literals += piece.encode()
            parsed.append((literals, loops))
        bits = sum(len(x) + 1 for x, _ in parsed)
        self.words = max(1, -(-bits // 64))
        moves, stays = (np.zeros((256, 64 * self.words), dtype=bool) for _ in range(2))
        self.start, self.final = np.zeros(64 * self.words, dtype=bool), []
        at = 0
        for literals, loops in parsed:
            self.start[at] = True
            for i, byte in enumerate(literals):
                moves[byte, at + i + 1] = True
            for i, kind in loops.items():
                stays[:, at + i] = True
                if kind == ANY_PART:
                    stays[ord("/"), at + i] = False
            at += len(literals) + 1
            self.final.append(at - 1)
        self.moves, self.stays, self.start = (self._pack(x) for x in (moves, stays, self.start))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """For every text and glob: does the whole text match?"""
        sizes = np.array([len(x) for x in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        state = np.repeat(self.start.reshape(1, -1), len(texts), axis=0)
        for i in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -i, side="left"))
            byte, now = data[begins[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.moves[byte]) | (now & self.stays[byte])
        out = np.zeros((len(texts), len(self.final)), dtype=bool)
        for j, bit in enumerate(self.final):
            out[order, j] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, rf"(?s)\A.*?://{pattern}", 1), F.lit(""))

    return (F.translate(part("([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase),
            part("[^/?#]*([^?#]*)"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row.

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and all subdomains where the path
    starts with the rule's. The longest fitting rule decides, the first given among equally long ones;
    ``default`` holds where none fits, as for null and malformed URLs.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    automaton = GlobSet([rule_glob(rule) for _, rule in ranked])
    names = np.array([rule for _, rule in ranked] + [None], dtype=object)
    verdicts = np.array([verdict for verdict, _ in ranked] + [default], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (batch.column(c).to_pylist() for c in ("host", "path"))
            fits = automaton.match([f".{h}{p}".encode() for h, p in zip(hosts, paths)])
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(
                len(hosts), dtype=int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("host"), batch.column("path"),
                 pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())],
                names=["id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(url_col))
    return (pages.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
            .mapInArrow(judge, "id long, host string, path string, rule string, verdict string"))
