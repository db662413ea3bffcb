"""Runnable jobs over a folder of corpus tables: ``job(spark, tables_dir) -> DataFrame``.

Each reads whole tables (``documents``, ``benchmark``, ``pages`` or ``embeddings``) and applies
one operator of this package with the settings used in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainpulse.llm import (
    decontamination, language_model, lexical, mixing, near, packing, quality, repeats, sharding, urls, vectors,
)

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and number of links of every document: word five-grams, similarity 0.8 or more."""
    return near.near_duplicate_groups(_read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every crawled page, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_read(spark, tables_dir, "pages"), rules)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_verdicts(_read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document earlier ones have in runs of 50 or more, and a digest of the rest."""
    return repeats.repeat_digests(_read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with sources brought to smoothed weights, in random order."""
    return mixing.mix(_read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal size, equal texts together."""
    return sharding.shard_by_bytes(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, by exact inner product."""
    return vectors.nearest_by_inner_product(_read(spark, tables_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of nine tenths of them."""
    return language_model.score_held_out(_read(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in test items, and a digest of these items."""
    return decontamination.contamination_digests(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each test item best."""
    return lexical.search(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
