"""Jobs over the corpus tables, each ``(spark, tables_dir) -> DataFrame`` over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import (byte_tokens, fingerprints, language, packing, passages, piece_tokens, rank_tokens, sharding, simhash,
                         topk, toxicity, url_filter, whitening)

SHARD_BYTES = 16 << 20
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TOXIC_FROM = 0.7


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """Part of the table that a row belongs to, for holding some out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents and of a half-replaced form of each."""
    return (fingerprints.fingerprint_edits(table(spark, tables_dir, "documents"))
            .withColumnsRenamed({"id": "doc_id", "edited_text_sha256": "edited_sha256"}))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold(3) == 1
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels.where(~held_out)))
    return scores.select(F.col("id").alias("doc_id"), (fold(3, "id") == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.size("passages").alias("n_passages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(fold(4) != 2))
    found = language.identify_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), (fold(4, "id") == 2).alias("held_out"), "lang_pred", "score")


def byte_limited_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, none over 16 MiB of text."""
    return (sharding.assign_shards(table(spark, tables_dir, "documents"), SHARD_BYTES)
            .withColumnRenamed("id", "doc_id"))


def finite(embeddings: DataFrame) -> DataFrame:
    """Rows with a vector whose components are all there and finite."""
    return embeddings.where(~F.coalesce(F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x) == float("inf"))), F.lit(True)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by the inner product of their rounded components."""
    rounded = finite(table(spark, tables_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
        .alias("values"))
    best = topk.nearest_vectors(rounded, rounded.where("id % 50 = 0"), 5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one has."""
    cut = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(table(spark, tables_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in sequences of 2048 tokens, and with their token ids on request."""
    pieces = byte_tokens.tokenize_pieces(docs, tokenizer_file).select(
        "id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * with_ids)
    return packing.pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded in SentencePiece ids and decoded again, with checksums of both."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = piece_tokens.encode_texts(table(spark, tables_dir, "documents"), model)
    return piece_tokens.decode_texts(encoded, model).select(
        F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))


def rank_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by a rank file and decoded again, with hashes of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    found = rank_tokens.decode_ids(rank_tokens.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading components of all vectors, scaled to unit variance, one row per vector and component."""
    rounded = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = finite(table(spark, tables_dir, "embeddings")).select(F.col("vec_id").alias("id"), rounded.alias("values"))
    return whitening.whiten(vectors, 4).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        "explained", "identity_error")
