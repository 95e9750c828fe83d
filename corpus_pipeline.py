"""The corpus pipeline: from raw documents to a tokenised, mixed training set.

Stages in order: drop documents of low quality, drop exact copies, keep one
document of each group of near duplicates, mix the sources to their target
weights, and encode the texts.  Every stage takes the table that the one before
it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadcluster.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from threadcluster.llm.rows import read_table
from threadcluster.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, learned from the table ``labels``."""
    field = quality.learn_field(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.drop_bad_documents(docs, field)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles differ in three bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its share."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids`` in place of ``text``."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the tables between them stay in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
