"""Language identification from words, with character n-grams for words that were never seen."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.samples import sample_per_label
from finmart.llm.wordscan import Terms, find_keys, find_terms, keyed_texts, term_hashes, text_slices

LONGEST_GRAM = 4
SAMPLE_PER_LANGUAGE = 4000
# The most frequent words and n-grams of every language; a small language keeps as many as a large one.
ROWS_PER_LANGUAGE = 100_000
# A long text proves no more than this many words do; it keeps scores from all being 0 or 1.
EVIDENCE_WORDS = 12
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language of words (order 0) and of n-grams (order n), by sorted hash."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray


def _grams(terms: Terms, some: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``order``-character n-grams of some terms, and the place in ``some`` that each belongs to."""
    first = np.searchsorted(terms.characters, terms.starts[some])
    size = np.searchsorted(terms.characters, terms.ends[some]) - first
    count = np.maximum(size - order + 1, 0)
    owner = np.repeat(np.arange(len(some)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    edges = np.append(terms.characters, len(terms.data))
    return term_hashes(terms, edges[at], edges[at + order], order), owner


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count words and n-grams of up to about ``per_language`` whole documents of each language.

    The model keeps the ``ROWS_PER_LANGUAGE`` most frequent counts of each, so its size has a bound. Rows without a
    label are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.col(label_col).alias("label")).where("label is not null")
    sample, _ = sample_per_label(rows, "label", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            names, codes = labels.dictionary.to_pylist(), labels.indices.to_numpy()
            keys: dict[tuple[int, int], list[np.ndarray]] = {}
            for first, last, data, offsets in text_slices(batch.column("text")):
                terms = find_terms(data, offsets)
                owner = np.repeat(codes[first:last], terms.per_document)
                for label in np.unique(owner).tolist():
                    own = np.flatnonzero(owner == label)
                    keys.setdefault((label, 0), []).append(
                        term_hashes(terms, terms.starts[own], terms.ends[own], 0))
                    for order in range(1, LONGEST_GRAM + 1):
                        keys.setdefault((label, order), []).append(_grams(terms, own, order)[0])
            for (label, order), parts in keys.items():
                key, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[label]] * len(n), pa.string()), pa.array(np.full(len(n), order)),
                     pa.array(key.view(np.int64)), pa.array(n)], names=["label", "size", "key", "n"])

    counts = (sample.mapInArrow(count, "label string, size long, key long, n long")
              .groupBy("label", "size", "key").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "key")))
              .where(F.col("rank") <= ROWS_PER_LANGUAGE).drop("rank").toArrow().to_pandas())
    languages = sorted(counts["label"].unique())
    keys, place = np.unique(counts["key"].to_numpy().view(np.uint64), return_inverse=True)
    column = np.searchsorted(np.array(languages, dtype=object), counts["label"].to_numpy()) if languages else place
    table = np.zeros((len(keys), len(languages)))
    table[place, column] = counts["n"]
    size = np.zeros(len(keys), dtype=np.int64)
    size[place] = counts["size"]
    for order in range(LONGEST_GRAM + 1):
        own = size == order
        table[own] = np.log((table[own] + 0.5) / (table[own].sum(axis=0) + 0.5 * own.sum()))
    return LanguageModel(languages, keys, table.astype(np.float32))


def score_terms(terms: Terms, model: LanguageModel) -> np.ndarray:
    """Log score of every term per language: its own, or the mean over its longest known n-grams."""
    at = find_keys(model.keys, term_hashes(terms, terms.starts, terms.ends, 0))
    scores = np.where((at >= 0)[:, None], model.logs[at], np.float32(0))
    unseen = np.flatnonzero(at < 0)
    for order in range(LONGEST_GRAM, 0, -1):
        if not len(unseen):
            break
        keys, owner = _grams(terms, unseen, order)
        at = find_keys(model.keys, keys)
        at, owner = at[at >= 0], owner[at >= 0]
        found = np.bincount(owner, minlength=len(unseen))
        for j in range(scores.shape[1]):
            total = np.bincount(owner, model.logs[at, j], len(unseen))
            scores[unseen, j] = total / np.maximum(found, 1)
        unseen = unseen[found == 0]
    return scores


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       whole_rows: bool = False) -> DataFrame:
    """``(id, lang_pred, score)`` for every row; ``und`` with score 0 where a text is null or has no letter.

    Letters are those of all scripts; digits, signs and emoji are none. Of equally likely languages the first in
    alphabetical order is taken.

    With ``whole_rows`` a column ``row`` holds the input row as a struct in place of its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                terms = find_terms(data, offsets)
                n = terms.per_document
                best, score = np.full(last - first, len(model.languages)), np.zeros(last - first)
                full = np.flatnonzero(n)
                if len(full) and model.languages:
                    total = np.add.reduceat(score_terms(terms, model).astype(np.float64), terms.first[full], axis=0)
                    total *= np.minimum(1, EVIDENCE_WORDS / n[full])[:, None]
                    chance = np.exp(total - total.max(axis=1, keepdims=True))
                    best[full] = chance.argmax(axis=1)
                    score[full] = chance.max(axis=1) / chance.sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(first, last - first),
                                                  pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[key, "lang_pred", "score"])

    key, rows = keyed_texts(docs, id_col, text_col, whole_rows)
    return rows.mapInArrow(identify, rows.drop("text").schema.add("lang_pred", "string").add("score", "double"))
