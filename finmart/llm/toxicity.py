"""Toxic passages: the highest-scoring runs of words under learned log-odds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.llm.samples import sample_per_label
from finmart.llm.wordscan import Terms, find_keys, find_terms, keyed_texts, term_hashes, text_slices
from finmart.sources.scratch import keep, run_folder

SAMPLE_PER_CLASS = 5000
# A word counts by itself or, where it is not listed, by its longest listed beginning of so many letters.
BEGINNINGS = (0, 7, 6, 5, 4)
# The Dirichlet prior of a word is worth so many texts, and says what its beginning says.
PRIOR_TEXTS = 10.0
# Every word costs this much, so that scores of clean text drift down and only clearly toxic words lift them.
DRIFT = 2.0
# The sample is dealt to folds; a text is judged by what the other folds say when the model is calibrated.
FOLDS = 3


@dataclass
class ToxicityModel:
    """Log-odds of listed words and beginnings by sorted hash, and what turns passages into a probability.

    ``scale`` and ``rate`` are the extreme-value parameters: a clean text of n words is expected to hold
    ``n * rate * exp(-scale * s)`` passages scoring s or more.
    """

    keys: np.ndarray
    odds: np.ndarray
    scale: float = 1.0
    rate: float = 1.0
    bias: float = -3.0
    slope: float = 1.0


def _features(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every kind of feature, the terms that have it and its hashes."""
    for length in BEGINNINGS:
        if length:
            longer, ends = terms.prefix_ends(length)
            some = np.flatnonzero(longer)
            yield some, term_hashes(terms, terms.starts[some], ends[some], length)
        else:
            yield np.arange(len(terms.starts)), term_hashes(terms, terms.starts, terms.ends, 0)


def term_odds(terms: Terms, model: ToxicityModel) -> np.ndarray:
    odds = np.full(len(terms.starts), np.nan)
    for some, keys in _features(terms):
        at = find_keys(model.keys, keys)
        use = (at >= 0) & np.isnan(odds[some])
        odds[some[use]] = model.odds[at[use]]
    return np.where(np.isnan(odds), 0, odds) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(first, end, score)`` of a sequence, in time linear in its length.

    Each holds more than any part of it, and none can be made larger by extending or joining it. With every run
    stands the last one before it that begins lower, so the search for a run to join never passes one twice.
    """
    running = np.concatenate(([0.0], np.cumsum(scores))).tolist()
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, low, high = i, running[i], running[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, i + 1, low, high, j))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def scan_passages(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For every text its number of words and its segments, as character positions and scores."""
    for first, last, data, offsets in text_slices(texts):
        terms = find_terms(data, offsets)
        odds = term_odds(terms, model)
        hits = np.concatenate(([0], np.cumsum(odds > 0)))[terms.first]
        for row in range(last - first):
            a, b = int(terms.first[row]), int(terms.first[row + 1])
            segments = []
            if hits[row] < hits[row + 1]:
                begin = np.searchsorted(terms.characters, offsets[row])
                for i, j, score in maximal_segments(odds[a:b]):
                    spot = np.searchsorted(terms.characters, (terms.starts[a + i], terms.ends[a + j - 1])) - begin
                    segments.append((int(spot[0]), int(spot[1]), float(score)))
            yield b - a, segments


def evidence(words: int, segments: list, model: ToxicityModel) -> tuple[float, list]:
    """Summed surprise of the significant segments: those of which a clean text is expected to hold less than one."""
    chance = np.log(max(words, 1) * model.rate)
    kept = [s for s in segments if model.scale * s[2] > chance]
    return float(sum(model.scale * s[2] - max(chance, -20.0) for s in kept)), kept


def _word_counts(sample: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Texts per fold and class that have each word or beginning, and the texts per fold and class.

    What a single text has is left to its beginning. The result is bounded by the sample.
    """
    columns = [f"{label}_{fold}" for fold in range(FOLDS) for label in ("good", "bad")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = 2 * batch.column("fold").to_numpy() + batch.column("toxic").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                terms = find_terms(data, offsets)
                owner = np.repeat(np.arange(first, last), terms.per_document)
                # From short to long, so that each feature knows the longest beginning below it.
                below, every = np.zeros(len(owner), dtype=np.uint64), []
                for level, (some, keys) in enumerate(reversed(list(_features(terms)))):
                    every.append((keys, below[some].copy(), owner[some], np.full(len(some), level)))
                    below[some] = keys
                keys, parents, owner, level = (np.concatenate(x) for x in zip(*every))
                # A text counts once for a word, however often it repeats it.
                order = np.lexsort((owner, keys))
                once = order[np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(owner[order]) != 0)]] if len(order) else order
                found, at, inverse = np.unique(keys[once], return_index=True, return_inverse=True)
                counts = np.zeros((len(found), 2 * FOLDS), dtype=np.int64)
                np.add.at(counts, (inverse, group[owner[once]]), 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(parents[once][at].view(np.int64)), pa.array(level[once][at]),
                     *(pa.array(c) for c in counts.T)], names=["key", "parent", "level", *columns])

    schema = "key long, parent long, level long, " + ", ".join(f"{c} long" for c in columns)
    counts = sample.mapInArrow(count, schema).groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("level").alias("level"), *[F.sum(c).alias(c) for c in columns])
    found = counts.where(" + ".join(columns) + " > 1").orderBy("key").toArrow()
    totals = np.zeros(2 * FOLDS)
    for r in sample.groupBy("fold", "toxic").count().collect():
        totals[2 * r["fold"] + r["toxic"]] = r["count"]
    return {c: found[c].to_numpy() for c in ("key", "parent", "level")} | {
        "texts": np.stack([found[c].to_numpy() for c in columns], axis=1)}, totals


def _word_model(counts: dict[str, np.ndarray], totals: np.ndarray, without: int | None = None) -> ToxicityModel:
    """Log-odds of every word and beginning, leaving out one fold.

    The prior of a word is a number of texts split as its beginning splits them, so a word that few texts
    have says about what its beginning says, and a beginning that few have says nothing.
    """
    columns = [i for i in range(2 * FOLDS) if i // 2 != without]
    good, bad = (counts["texts"][:, [i for i in columns if i % 2 == label]].sum(axis=1) for label in (0, 1))
    n_good, n_bad = (totals[[i for i in columns if i % 2 == label]].sum() for label in (0, 1))
    key = counts["key"].view(np.uint64)
    order = np.argsort(key)
    if not n_good or not n_bad:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    base = n_bad / (n_good + n_bad)
    share = np.full(len(key), base)
    for level in range(len(BEGINNINGS)):
        own = np.flatnonzero(counts["level"] == level)
        above = find_keys(key[order], counts["parent"][own].view(np.uint64))
        prior = np.where(above >= 0, share[order[above]], base) if len(order) else base
        share[own] = (bad[own] + PRIOR_TEXTS * prior) / (good[own] + bad[own] + PRIOR_TEXTS)
    odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
    return ToxicityModel(key[order], odds[order])


def _fit_chance(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one value, by Newton's method with a small ridge."""
    design, beta = np.stack((np.ones_like(x), x), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from up to about ``per_class`` labelled whole documents of each class.

    The labels of the sample are few enough to reach every task. Exact copies count once. Every text of the sample is
    then scored by a model that has not seen it: clean ones show how high passages score by chance, and all of
    them how far a score can be trusted. Null labels and texts are left out.
    """
    marks, shares = sample_per_label(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int")
                                                   .alias("toxic")).where("toxic in (0, 1)"), "toxic", per_class)
    folder = run_folder(docs.sparkSession, "toxicity")
    sample = keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                  .join(F.broadcast(marks), "id").withColumn("hash", F.xxhash64("text"))
                  .dropDuplicates(["hash", "toxic"]).withColumn("fold", F.pmod("hash", F.lit(FOLDS)).cast("int")), f"{folder}/sample")
    counts, totals = _word_counts(sample)
    model = _word_model(counts, totals)
    others = docs.sparkSession.sparkContext.broadcast([_word_model(counts, totals, fold) for fold in range(FOLDS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, other in enumerate(others.value):
                own = batch.filter(pa.compute.equal(batch.column("fold"), fold))
                n, found = zip(*scan_passages(own.column("text"), other)) if len(own) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [own.column("toxic"), pa.array(n, pa.int64()),
                     pa.array([[s for _, _, s in x] for x in found], pa.list_(pa.float64()))], names=["toxic", "n", "found"])

    seen = sample.mapInArrow(scan, "toxic int, n long, found array<double>").toArrow().to_pydict()
    clean = [i for i, t in enumerate(seen["toxic"]) if t == 0]
    chance = [s for i in clean for s in seen["found"][i]]
    # Scores of chance passages fall off exponentially. One passage of score 1 is taken as seen.
    model.scale = (1 + len(chance)) / (1 + sum(chance))
    model.rate = (1 + len(chance)) / (1 + sum(seen["n"][i] for i in clean))
    if shares.keys() >= {0, 1}:
        x = np.array([np.log1p(evidence(n, [(0, 0, s) for s in found], model)[0])
                      for n, found in zip(seen["n"], seen["found"])])
        y = np.array(seen["toxic"], dtype=float)
        model.bias, model.slope = _fit_chance(x, y, np.array([1 / shares[t] for t in seen["toxic"]]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   whole_rows: bool = False) -> DataFrame:
    """``(id, score, passages)`` for every row.

    ``passages`` are the significant toxic runs with their character positions; ``score`` is the probability,
    from 0 to 1, that a text with such passages is toxic. Null and empty texts have no passage.
    With ``whole_rows`` a column ``row`` holds the input row as a struct in place of its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [evidence(n, segments, model) for n, segments in scan_passages(batch.column("text"), model)]
            x = model.bias + model.slope * np.log1p([e for e, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(1 / (1 + np.exp(-x))),
                 pa.array([[dict(zip(("start", "stop", "score"), s)) for s in kept] for _, kept in found], kind)],
                names=[key, "score", "passages"])

    key, rows = keyed_texts(docs, id_col, text_col, whole_rows)
    passages = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
                                         T.StructField("score", T.DoubleType())]))
    return rows.mapInArrow(score, rows.drop("text").schema.add("score", "double").add("passages", passages))
