"""Mixing sources to target sizes by systematic sampling.

Every document of a source is expected equally often: its source's target over
the source's size.  Summing these expected copies along a fixed order and
adding one random offset per source gives a line; a document is emitted once
for each integer that its stretch of the line crosses.  The order follows
document size, so the taken words stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.common import cut, hidden, whole_text

ROWS_PER_SLOT = 100_000
CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2) -> DataFrame:
    """Adds ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources by code point, null last, take ``weights`` in turn and split
    ``share`` of the total size by weight.  A target stops at ``most`` times
    its source's size, and the others split what is left over, again by
    weight.  So each target is the smaller of its cap and weight times one
    common level, which running sums over the sources ordered by cap per
    weight give at once.  The windows see one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))
    cap = F.col("source_size") * float(most)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    leveled = weighted.withColumn("level", (total * share - full) / open_weight)
    top = F.max("level").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("target", F.least(cap, F.col("weight") * top)).drop("weight", "level")


ADDED = ("size", "source_size", "target", "copies", "taken")


def _planned(docs: DataFrame, share: float, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    """``docs`` and the columns of ``ADDED`` under hidden names."""
    key, size_class, slot, tie, first = (hidden(c) for c in ("source", "class", "slot", "tie", "first"))
    size, source_size, target, copies, taken = map(hidden, ADDED)
    n_slots = docs.count() // ROWS_PER_SLOT + 1
    sized = docs.withColumns({size: word_count(F.col("text")), key: F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")), tie: F.xxhash64("doc_id", whole_text())})
    sized = sized.withColumns({size_class: F.floor(F.log2(F.col(size) + 1) * CLASSES_PER_DOUBLING), slot: F.pmod(F.col(tie), F.lit(n_slots))})
    groups = cut(sized.groupBy(key, size_class, slot).agg(F.first("source").alias("source"), F.count("*").alias("rows"), F.sum(size).alias("words")))
    sources = groups.groupBy(key).agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources, share, weights, most).select(key, F.col("source_size").alias(source_size), F.col("target").alias(target))
    before = F.sum("rows").over(Window.partitionBy(key).orderBy(size_class, slot)) - F.col("rows")
    placed = sized.join(groups.select(key, size_class, slot, before.alias(first)).join(targets, key), [key, size_class, slot])
    at = F.col(first) + F.row_number().over(Window.partitionBy(key, size_class, slot).orderBy(size, "doc_id", tie)) - 1
    each = F.coalesce(F.try_divide(F.col(target), F.col(source_size)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return placed.withColumn(copies, F.floor((at + 1) * each + offset) - F.floor(at * each + offset)).withColumn(taken, F.col(copies) * F.col(size))


def plan_mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words the mix takes).

    These replace input columns of the same name in any case.  A null text has
    no words, rows that tie are ordered by id and text, and an empty table gives
    no rows.  No row is taken more than ``most`` times.  A source without words has
    target 0 and nothing is taken.  The same rows give the same mix again.
    Rows are numbered within (source, size class, slot); the number of slots
    follows the number of rows, so no group outgrows a task.
    """
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    return _planned(docs, share, weights, most, seed).select(*kept, *(F.col(hidden(c)).alias(c) for c in ADDED))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`plan_mix` takes it, with the columns of ``docs``."""
    copies = F.col(hidden("copies"))
    mixed = _planned(docs, share, weights, most, seed).where(copies > 0)
    return mixed.withColumn(hidden("copy"), F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(docs.columns)
