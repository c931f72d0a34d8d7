"""From raw documents to token files: language filter, deduplication, decontamination, mixing and encoding.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame, which is written as Parquet
and read again as the documents of the next stage. The last stage returns the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkflow.llm.decontamination import documents_without_passages
from inkflow.llm.jaccard_join import without_near_duplicates
from inkflow.llm.language_id import documents_in_known_languages
from inkflow.llm.mixing import mixed_documents
from inkflow.llm.queries import END_ID, vocabulary_text
from inkflow.llm.token_files import read_token_files, write_token_files
from inkflow.session import bound_batches, materialize, scratch_path, table_path


def known_languages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is told with certainty."""
    bound_batches(spark)
    return documents_in_known_languages(documents)


def distinct_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return without_near_duplicates(documents)


def clean_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    bound_batches(spark)
    return documents_without_passages(documents, spark.read.parquet(table_path(tables, "benchmark")))


def weighted_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(documents)


def token_files(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Write token files and return the place of every document in them."""
    bound_batches(spark)
    path = scratch_path(spark, "corpus-tokens")
    write_token_files(documents, path, vocabulary_text(), END_ID)
    return read_token_files(spark, path)


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("clean documents", clean_documents),
    ("weighted documents", weighted_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
