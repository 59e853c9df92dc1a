"""Runnable corpus jobs: each takes (spark, tables_dir), reads whole tables and returns one row per document, piece or hit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm import exact_dedup, language, mixing, neighbours, packing, piece_counts, quality, repeats, simhash, token_files, toxicity
from retentionkit.llm.common import documents, held_out, job_labels
from retentionkit.llm.tokens import read_tokenizer
from retentionkit.spark import job_dir


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its size in longest-match pieces of the tokenizer's vocabulary."""
    return documents(spark, tables_dir).select("doc_id", piece_counts.piece_count(F.col("text"), word_tokenizer()).alias("n_tokens"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is good, learned from two thirds of the labels."""
    docs = documents(spark, tables_dir)
    score = quality.quality_score(docs, job_labels(spark, tables_dir, "quality", 3, 1))
    return _decided(docs.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is toxic, learned from four fifths of the labels."""
    docs = documents(spark, tables_dir)
    score = toxicity.toxicity_score(docs, job_labels(spark, tables_dir, "toxic", 5, 0))
    return _decided(docs.select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score")))


def _decided(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.mark_copies(documents(spark, tables_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicate_groups(documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of sources takes."""
    return mixing.plan_mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), word_tokenizer())


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as compressed token files and reads each document's place and checksum back."""
    path = job_dir(spark, "token-files", fresh=True)
    token_files.write_token_files(documents(spark, tables_dir), path, word_tokenizer())
    return token_files.read_token_files(spark, path)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its language, learned from three quarters of the documents that name one."""
    docs = documents(spark, tables_dir)
    found = language.identify_language(docs, language.example_texts(docs, ~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left of it without the passages of 400 bytes or more that occur elsewhere."""
    found = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
