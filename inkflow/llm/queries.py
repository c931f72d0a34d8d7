"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkflow.llm.decontamination import benchmark_passages
from inkflow.llm.fingerprints import edited_fingerprints
from inkflow.llm.importance import resample
from inkflow.llm.jaccard_join import jaccard_classes
from inkflow.llm.language_id import identify_languages
from inkflow.llm.main_text import extract_main_text
from inkflow.llm.mixing import mix_sources
from inkflow.llm.repeated_passages import repeated_passages
from inkflow.llm.sharding import shard_documents
from inkflow.llm.simhash import simhash_classes
from inkflow.llm.token_files import read_token_files, write_token_files
from inkflow.llm.toxicity import score_toxicity
from inkflow.session import scratch_path, table_path

#: The vocabulary of the token files and the id that ends a document in them.
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the class of texts that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    return jaccard_classes(documents, percent=90, width=3)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = identify_languages(documents, allowed=~held_out)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(table_path(tables, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix with the default source weights takes."""
    mixed = mix_sources(spark.read.parquet(table_path(tables, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def vocabulary_text(folder: str | None = None) -> str:
    """The tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and checksum in token files, read back from them."""
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(tables, "documents")), path, vocabulary_text(), END_ID)
    return read_token_files(spark, path)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The piecewise hash of every document and how it stands an edit of half the text."""
    return edited_fingerprints(spark.read.parquet(table_path(tables, "documents")))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents, labels = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels"))
    scored = score_toxicity(documents, labels, allowed=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def leaked_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of a benchmark item that a document holds."""
    documents, benchmark = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "benchmark"))
    return benchmark_passages(documents, benchmark)


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    articles = extract_main_text(spark.read.parquet(table_path(tables, "pages")))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(spark.read.parquet(table_path(tables, "documents")))


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A draw of a tenth of the documents, those whose words are most like the benchmark's."""
    documents, benchmark = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "benchmark"))
    return resample(documents, benchmark)


def fingerprint_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the class of texts whose SimHash fingerprints differ in at most three bits."""
    return simhash_classes(spark.read.parquet(table_path(tables, "documents")))
