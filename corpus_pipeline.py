"""From raw documents to packed training sequences, in stages that each build on what the one before kept.

Null and empty texts have no language, so the first stage drops them. Repeated rows stay together: each stage decides by
id and text. An empty table passes through all stages, and extra columns stay until the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import language, passages, queries, simhash, toxicity
from finmart.sources.scratch import keep, run_folder

LEAST_LANGUAGE_SCORE = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without letters or without a clear language go."""
    model = language.train_language_model(docs)
    found = language.identify_languages(docs, model, whole_rows=True)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, whole_rows=True).where(F.col("score") < queries.TOXIC_FROM).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies."""
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 and more words that an earlier document has; untouched texts stay as they are.

    A document stays in the table even if all of its text was cut.
    """
    cut = passages.remove_repeated_passages(docs, whole_text=True)
    return cut.select("row.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048; ``ids`` holds them, to be read by sequence and offset."""
    return queries.pack_documents(docs, queries.tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", identified_language),
    ("toxicity", not_toxic),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its result, which the next one reads."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
