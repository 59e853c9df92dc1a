"""Packing tokenized documents into sequences of fixed length by best-two-fit.

Only lengths matter for a packing, and there are no more of them than tokens
in a sequence.  So the plan is made from the number of pieces of each length:
a bin is filled greedily, its smallest piece is exchanged for two others if
these fit its gap more tightly, and the bin is repeated for as long as the
pieces last.  The plan is as small for a large corpus as for a small one; the
pieces then take their places in it in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.common import cut
from retentionkit.llm.tokens import word_ids
from retentionkit.llm.wordbytes import small_batches


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every tokenized document."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        for batch in small_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            lengths = np.diff(ends, prepend=0)
            count = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, lengths[doc] - start)
            raw, at = memoryview(ids.astype("<u4").tobytes()), 4 * ((ends - lengths)[doc] + start)
            crc = [zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()), "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())}
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n``, in bins of ``len(counts) - 1``.

    Returns rows (length, first piece, first bin, offset): from the first piece
    on, each piece of this length goes to the next bin, at the offset.
    """
    left, capacity = counts.astype(np.int64), len(counts) - 1
    left[0] = 0
    lengths, places, taken, bins = np.arange(capacity + 1), [], np.zeros(capacity + 1, np.int64), 0
    while left.any():
        free = left.copy()
        # The longest length at hand that is no longer than each gap.
        fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        chosen, gap = [], capacity
        while gap and fits[gap]:
            n = int(fits[gap])
            chosen.append(n)
            free[n] -= 1
            gap -= n
            if not free[n]:
                fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        if gap:
            smallest = chosen[-1]
            room = gap + smallest
            one = lengths[1:room][free[1:room] > 0]
            two = fits[room - one]
            two = np.where((two == one) & (free[one] < 2), fits[np.maximum(one - 1, 0)], two)
            both = np.where(two > 0, one + two, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                chosen[-1:] = sorted((int(one[best]), int(two[best])), reverse=True)
        used, uses = np.unique(chosen, return_counts=True)
        repeat, offset = int((left[used] // uses).min()), 0
        for n in chosen:
            places.append((n, taken[n], bins, offset))
            taken[n] += repeat
            left[n] -= repeat
            offset += n
        bins += repeat
    return np.array(places, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are numbered within their length: those of one partition of the
    written table get a block of numbers, so a length that a third of all
    pieces share is numbered by many tasks.
    """
    pieces = cut(pieces.withColumn("part", F.spark_partition_id()))
    blocks = cut(pieces.groupBy("part", "length").agg(F.count("*").alias("rows")))
    totals = blocks.groupBy("length").agg(F.sum("rows").alias("rows")).toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[totals["length"].to_numpy()] = totals["rows"].to_numpy()
    places = plan_bins(counts)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    plan = pieces.sparkSession.sparkContext.broadcast((places, np.searchsorted(places[:, 0], np.arange(capacity + 2))))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        (rows, first), n, k = plan.value, length.to_numpy(), number.to_numpy()
        # Numbers start anew with each length, so the length leads the sort key.
        span = np.int64(rows[:, 1].max() + k.max() + 1) if len(rows) and len(k) else 1
        at = np.searchsorted(rows[:, 0] * span + rows[:, 1], n * span + k, "right") - 1
        return pa.StructArray.from_arrays([pa.array(rows[at, 2] + k - rows[at, 1]), pa.array(rows[at, 3])], ["sequence_id", "offset"])

    before = F.sum("rows").over(Window.partitionBy("length").orderBy("part")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece")) - 1
    numbered = pieces.join(blocks.select("part", "length", before.alias("before")), ["part", "length"]).withColumn("number", F.col("before") + number)
    return numbered.withColumn("place", place("length", "number")).select(*[c for c in pieces.columns if c != "part"], "place.*")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Packs all rows of ``docs`` into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; null counts as empty.  Only
    longer documents are cut, into pieces of ``capacity``.  Returns one row
    per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of its little-endian 32-bit ids), ``sequence_id`` and ``offset``.  A
    repeated row is packed each time it occurs.
    """
    return pack(cut_into_pieces(docs, tokenizer_json, capacity, end_id), capacity)
