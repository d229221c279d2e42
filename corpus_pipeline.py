"""Prepares a corpus for training: cleans, removes repetition and benchmark
passages, and encodes what is left.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents with the same columns; the last
returns token ids. An empty table stays empty through all stages. What a stage
does with NULLs, repeated rows and the like is said at its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.llm import decontamination, jaccard_join, line_cleaning, line_dedup, queries, word_bpe
from gridload.sources.tables import checkpointed


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Good lines of the documents that keep enough of them."""
    return line_cleaning.clean_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return jaccard_join.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, queries.benchmark(spark, tables_dir))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as token ids."""
    return word_bpe.encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", benchmark_passages),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder. Each result is written
    to the session's shared folder and read again by the next stage."""
    docs = queries.documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
