"""Small helpers shared by the corpus operators.

Inner columns carry the ``__corpus_`` prefix, so an input may have columns of
any other name.  An output column replaces an input column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.spark import ensure_checkpoint_dir, job_dir


def hidden(name: str) -> str:
    """The name of an inner column."""
    return f"__corpus_{name}"


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(modulus: int, remainder: int, column: str = "doc_id") -> Column:
    """Whether a row is kept from training: crc32 of its id as text leaves ``remainder``. A null id is never held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so a lost executor never costs a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_labels(spark: SparkSession, tables_dir: str, column: str, modulus: int, remainder: int) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled rows that are not held out."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.where(~held_out(modulus, remainder)).select("doc_id", F.col(column).alias("label"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`cut`, as a compressed table of its own; for many rows."""
    path = job_dir(df.sparkSession, "steps", fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``label``, ``text`` and ``place`` of at most ``most`` labelled documents, the first by hash of their id.

    The labels are cut to that number before they are joined, so what is
    broadcast has a fixed bound.  Rows come in any order; sorted by ``place``
    and ``label`` they are always in the same one.
    """
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text", F.xxhash64("doc_id", "text").alias("place")).limit(most)
