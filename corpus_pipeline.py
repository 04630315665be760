"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept as Parquet and returns the documents
that it keeps; the last one returns where their tokens stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm.language_id import documents_in_known_language
from tastemill.llm.line_dedup import documents_with_own_lines
from tastemill.llm.ngram_jaccard import one_of_each_group
from tastemill.llm.packing import documents_packed
from tastemill.llm.quality_rules import good_documents
from tastemill.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    return documents_in_known_language(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier documents hold."""
    return documents_with_own_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies (five-word n-grams, similarity 0.8)."""
    return one_of_each_group(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return documents_packed(docs)


STAGES = [
    ("quality", quality),
    ("language", language),
    ("repeated_passages", repeated_passages),
    ("near_copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, writing each result to the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
