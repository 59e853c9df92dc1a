"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage is a function of (spark, docs, tables_dir) and works on everything
that the stage before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm import exact_dedup, mixing, packing, quality, simhash
from retentionkit.llm.common import documents, job_labels
from retentionkit.llm.jobs import word_tokenizer
from retentionkit.spark import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    score = quality.quality_score(docs, job_labels(spark, tables_dir, "quality", 3, 1))
    return docs.where(F.coalesce(score, F.lit(1.0)) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Brings the sources to their target sizes; a document may come out twice or not at all."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokenized documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read again by the next."""
    docs, folder = documents(spark, tables_dir), job_dir(spark, "corpus-pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
