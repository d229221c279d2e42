"""The corpus operators over a folder of tables, one function each, taking the
session and the folder that holds documents.parquet and benchmark.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.llm import (
    decontamination,
    importance,
    jaccard_join,
    language_crf,
    line_cleaning,
    line_dedup,
    private_data,
    secret_scan,
    sharding,
    web_archive,
    whitening,
    word_bpe,
)

SHARDS = 8


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.duplicate_groups(documents(spark, tables_dir))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    return language_crf.language_report(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in documents."""
    return decontamination.benchmark_matches(documents(spark, tables_dir), benchmark(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there."""
    return sharding.document_shards(documents(spark, tables_dir), SHARDS)


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    return private_data.private_data_report(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(documents(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return word_bpe.encoding_report(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    return line_cleaning.quality_report(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings as uncorrelated components of unit variance."""
    return whitening.whitening_report(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captures in web archives written from all pages."""
    return web_archive.archive_report(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the tenth drawn by it."""
    return importance.importance_report(documents(spark, tables_dir), benchmark(spark, tables_dir))
