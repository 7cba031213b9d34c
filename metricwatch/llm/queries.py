"""The corpus operators applied to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import (
    audit, clustering, extraction, jaccard, linedup, mixing, neighbours, packing, quality, scoring, surrogates, tokens, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix in which sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixing.with_targets(mixing.taken_words(mixed), mixed).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence, and the place in it, of every piece of every document; near duplicates go to different ones."""
    docs = _table(spark, folder, "documents")
    found = jaccard.near_duplicates(docs).where("n_shingles > 0 and component_id is not null")
    return packing.pack(docs, groups=found.select("doc_id", "component_id").distinct())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and whether the current quality policy keeps it."""
    entries = quality.ledger(_table(spark, folder, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(F.col("failed"), "base").alias("base_failed"),
        (~quality.fails(F.col("failed"), "v1")).alias("kept"),
        "failed",
    )


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them many documents share, and the digest of the text without those."""
    cleaned = linedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records as they read back."""
    found = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))
    return found.select(
        F.col("page").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data, under the key in SURROGATE_KEY or else a new one."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex()
    return surrogates.replace_personal(_table(spark, folder, "documents"), key.encode())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and describe each document as it reads back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.read_tokens(tokens.write_tokens(_table(spark, folder, "documents"), tokenizer))
    return found.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return scoring.text_scores(_table(spark, folder, "documents"), model)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, in every order in which they could run."""
    return audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every vector, by exact integer distances."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))
