"""Exact duplicates by two-pass Bloom filtering.

The first pass counts, per slot of a Bloom filter, how many rows hash there,
and keeps the slots hit at least twice.  The second pass looks each row up:
a row with a slot hit only once has no equal and goes straight through.  Only
the other rows are shuffled and compared by SHA-256, so a false hit of the
filter costs a little work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.common import cut, hidden, whole_text

SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 29
"""Bound of the broadcast filter: one bit a slot, 64 MB. In larger corpora more single rows take the shuffled path."""


def _slots(probe: Column, n_slots: int) -> list[Column]:
    """Two slots of a row: the low and the high half of its 64-bit hash."""
    return [probe.bitwiseAND(n_slots - 1), F.shiftrightunsigned(probe, 32).bitwiseAND(n_slots - 1)]


def repeated_slots(probes: DataFrame, column: str, n_rows: int) -> np.ndarray:
    """The filter as an array of 64-bit words: a bit is set where at least two rows hashed to the slot."""
    n_slots = 1 << min(MAX_SLOTS.bit_length() - 1, max(10, (SLOTS_PER_ROW * n_rows).bit_length()))
    words = (
        probes.select(F.explode(F.array_distinct(F.array(*_slots(F.col(column), n_slots)))).alias("slot"))
        .groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    found = np.zeros(n_slots // 64, np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def may_repeat(rows: DataFrame, column: str, n_rows: int) -> Callable[[str], Column]:
    """A test of the hash ``column``: false only where no other row of ``rows`` has the same hash."""
    bits = rows.sparkSession.sparkContext.broadcast(repeated_slots(rows, column, n_rows))

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        h, words = hashes.to_numpy(zero_copy_only=False).view(np.uint64), bits.value
        last = np.uint64(len(words) * 64 - 1)
        hit = np.ones(len(h), bool)
        for slot in (h & last, (h >> np.uint64(32)) & last):
            hit &= (words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        return pa.array(hit)

    return test


ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with what its exact copies decide.

    Texts are equal when identical; null counts as empty.  Of equal texts the
    row with the largest ``doc_id`` stays; if several rows repeat both text
    and id, exactly one of them stays.  A null id is smaller than any other.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (lowercase hex), in place of input columns of these names in
    any case.  An empty input gives an empty result.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() not in ADDED))
    probe, sha, copy = hidden("probe"), "text_sha256", hidden("copy")
    hashed = docs.withColumn(probe, F.xxhash64(whole_text()))
    repeats = may_repeat(hashed, probe, docs.count())
    hashed = hashed.withColumn(sha, F.sha2(whole_text().cast("binary"), 256))
    single = hashed.where(~repeats(probe)).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    maybe = hashed.where(repeats(probe))
    # Written first: a join of two plain shuffles can split the many copies of one text.
    groups = cut(maybe.groupBy(F.col(sha).alias(hidden("sha"))).agg(F.max("doc_id").alias(hidden("keep")), F.count("*").alias(hidden("size"))))
    # Rows are numbered within (text, id), which spreads the copies of one text over all tasks.
    numbered = maybe.withColumn(copy, F.row_number().over(Window.partitionBy(sha, "doc_id").orderBy(probe)))
    compared = numbered.join(groups, F.col(sha) == F.col(hidden("sha"))).withColumns(
        {"keep_id": F.col(hidden("keep")), "group_size": F.col(hidden("size")), "kept": F.col("doc_id").eqNullSafe(F.col(hidden("keep"))) & (F.col(copy) == 1)}
    )
    names = [*docs.columns, *ADDED]
    return single.select(names).unionByName(compared.select(names))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each distinct text, with the columns of ``docs``, whatever their names."""
    aside = {c: hidden(f"own_{k}") for k, c in enumerate(docs.columns) if c.lower() in ADDED}
    kept = mark_copies(docs.withColumnsRenamed(aside)).where("kept")
    return kept.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))
