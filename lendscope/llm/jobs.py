"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    licenses,
    mixing,
    neighbours,
    ngrams,
    packing,
    phrases,
    pii,
    quality,
    ranking,
    sharding,
    simhash,
    suffixes,
    vectors,
)
from lendscope.session import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes over all documents."""
    return sharding.shard_documents(_documents(spark, data_dir), shards=8)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the target mix takes of every document."""
    return mixing.mix_amounts(_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_report(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), capacity=2048)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document and the license each one names."""
    return licenses.license_notices(_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.95 or more."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from about six sevenths of them."""
    return ngrams.score_documents(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    return suffixes.removal_report(_documents(spark, data_dir))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, by its terms."""
    return ranking.rank_documents(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), top=10)


def phrase_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most closely bound phrases of each language."""
    return phrases.find_phrases(_documents(spark, data_dir), top=2000)


def neighbour_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens, beside documents with the same rare words."""
    pieces = neighbours.pack_with_neighbours(_documents(spark, data_dir), capacity=2048)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
