"""Removes passages that occur more than once anywhere in a corpus, exactly.

A string of ``length`` bytes is repeated if it also starts anywhere else.  To
find these without sorting every suffix, each string is filed under its
anchor: the place inside it where a hash of ``GRAM`` bytes is least.  Equal
strings have equal anchors.  Strings that start next to each other mostly
share one, so they form a region, and whole regions are compared first.  Only
where different regions have the same anchor are their strings compared one
by one; this happens at the edges of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.common import hidden, stored, whole_text
from retentionkit.llm.exact_dedup import may_repeat
from retentionkit.llm.wordbytes import mixed, powers, small_batches, text_buffer

GRAM = 32
SEGMENT = 1 << 21
"""Longer texts are searched in overlapping segments of so many bytes."""
CROWDED = 2_000
REGIONS_PER_SHARD = 3_000
"""Regions compared at once, at about 30 KB of memory each."""
LOW = np.uint64(0xFFFFFFFF)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch follows, see :func:`stretch`."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(len(data))[0][: len(data)], out=total[1:])
    return total


def stretch(total: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the bytes from ``start`` to ``end``."""
    return mixed((total[end] - total[start]) * powers(len(total))[1][: len(total)][start])


def regions(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, last start, anchor hash, and hash of all their bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    total = prefix_hashes(data)
    grams = stretch(total, slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    # The least hash in each string, leftmost first, by minima over doubled spans.
    least, span, width = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchor = (np.minimum(least[:n], least[width - span :][:n]) & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], n) - 1
    return first, last, grams[anchor[first]].view(np.int64), stretch(total, first, last + length).view(np.int64)


def _find_regions(length: int, segment: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_buffer(batch["text"])
            found: list[tuple[np.ndarray, ...]] = []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for at in range(a, max(a + 1, b - length + 1), segment):
                    first, last, anchor, whole = regions(data[at : min(b, at + segment + length - 1)], length)
                    found.append((np.full(len(first), row), first + at - a, last + at - a, anchor, whole))
            row, first, last, anchor, whole = (np.concatenate(c) for c in zip(*found))
            at = pa.array(row)
            yield pa.RecordBatch.from_pydict({"id": batch["id"].take(at), "print": batch["print"].take(at), "first": first, "last": last, "anchor": anchor, "whole": whole})

    return find


def _find_strings(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row in range(len(batch)):
                data, _ = text_buffer(batch["text"].slice(row, 1))
                places = batch["places"][row].values
                first, last, anchor = (places.field(c).to_numpy() for c in ("first", "last", "anchor"))
                total, count = prefix_hashes(data), last - first + 1
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_pydict(
                    {"id": pa.repeat(batch["id"][row], len(start)), "print": pa.repeat(batch["print"][row], len(start)), "first": start, "anchor": np.repeat(anchor, count), "string": stretch(total, start, start + length).view(np.int64)}
                )

    return find


def _cut_regions(length: int):
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row in range(len(batch)):
                data, places = text_buffer(batch["text"].slice(row, 1))[0], batch["places"][row].values
                first, last, anchor = (places.field(c) for c in ("first", "last", "anchor"))
                texts = [data[a : b + length].tobytes() for a, b in zip(first.to_pylist(), last.to_pylist())]
                yield pa.RecordBatch.from_pydict({"id": pa.repeat(batch["id"][row], len(texts)), "print": pa.repeat(batch["print"][row], len(texts)), "first": first, "anchor": anchor, "text": pa.array(texts, pa.binary())})

    return cut_out


def _compare_regions(length: int):
    def compare(table: pa.Table) -> pa.Table:
        data, bounds = text_buffer(table["text"])
        total, count = prefix_hashes(data), np.diff(bounds) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = bounds[row] + inside
        # The anchor's hash is part of the comparison, as a second hash of the string.
        strings = stretch(total, start, start + length) ^ mixed(table["anchor"].to_numpy().view(np.uint64))[row]
        _, which, times = np.unique(strings, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[which] > 1)
        begins = np.flatnonzero((np.diff(twice, prepend=-2) != 1) | (np.diff(row[twice], prepend=-1) != 0))
        ends = np.append(begins[1:], len(twice))[: len(begins)] - 1
        at, first = pa.array(row[twice[begins]]), table["first"].to_numpy()
        return pa.table(
            {"id": table["id"].take(at), "print": table["print"].take(at), "first": first[row[twice[begins]]] + inside[twice[begins]], "last": first[row[twice[ends]]] + inside[twice[ends]]}
        )

    return compare


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``print`` and ``places``: the runs (``first``, ``last``) of starts of repeated strings in each text that has any.

    Regions with one anchor are compared together, in shards of many anchors.
    Where over ``CROWDED`` different regions share one, as around a passage
    that very many texts quote, their strings are dealt out by hash instead.
    """
    key = ["id", "print"]
    found = stored(texts.mapInArrow(_find_regions(length, SEGMENT), "id long, print long, first long, last long, anchor long, whole long"))
    found = found.where(may_repeat(found, "anchor", found.count())("anchor"))
    wholes = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*key, "first")).alias("one"))
    kinds = wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1").select("anchor", "kinds")
    known = stored(found.join(wholes.join(kinds, "anchor"), ["anchor", "whole"]))
    same = known.where("n > 1").select(*key, "first", "last")
    # One region of each kind stands for its equals.
    edges = known.where((F.col("kinds") > 1) & (F.struct(*key, "first") == F.col("one")))
    place, crowded = F.struct("first", "last", "anchor"), F.col("kinds") > CROWDED
    edges = edges.groupBy(key).agg(F.collect_list(F.when(~crowded, place)).alias("few"), F.collect_list(F.when(crowded, place)).alias("many"))
    # Only texts with such regions are needed again; each goes out once for both ways.
    some = texts.join(edges, key)
    n_shards = known.count() // REGIONS_PER_SHARD + 1
    few = some.where(F.size("few") > 0).select(*key, "text", F.col("few").alias("places")).mapInArrow(_cut_regions(length), "id long, print long, first long, anchor long, text binary")
    few = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards))).applyInArrow(_compare_regions(length), "id long, print long, first long, last long")
    many = some.where(F.size("many") > 0).select(*key, "text", F.col("many").alias("places")).mapInArrow(_find_strings(length), "id long, print long, first long, anchor long, string long")
    many = stored(many)
    twice = many.groupBy("anchor", "string").count().where("count > 1").drop("count")
    many = many.join(twice, ["anchor", "string"]).select(*key, "first").distinct()
    # Neighbouring places become one run, so a text gets an entry for each passage, not for each byte.
    run = F.col("first") - F.row_number().over(Window.partitionBy(*key).orderBy("first"))
    many = many.withColumn("run", run).groupBy(*key, "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")
    return same.unionByName(few).unionByName(many).groupBy(key).agg(F.collect_list(F.struct("first", "last")).alias("places"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every row of ``docs`` with its text without repeated passages.

    Each byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else goes, in the same text or another; strings never cross
    texts, and all are judged on the input.  Null counts as empty.  Adds
    ``kept`` (binary, as a cut may fall inside a letter), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).
    """
    print_, id_, places = hidden("print"), hidden("id"), hidden("places")
    # Rows with one id and one text have one result, so they may share a key.
    keyed = docs.withColumns({print_: F.xxhash64(whole_text()), id_: F.coalesce(F.col("doc_id"), F.lit(-(2**63)))})
    found = repeated_places(keyed.select(F.col(id_).alias("id"), F.col(print_).alias("print"), whole_text().alias("text")), length)
    joined = keyed.join(found.select(F.col("id").alias(id_), F.col("print").alias(print_), F.col("places").alias(places)), [id_, print_], "left")

    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def removed(texts: pa.Array, lists: pa.Array) -> pa.Array:
        data, bounds = text_buffer(texts)
        rows = []
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            text, some = data[a:b], lists[row].values
            if some is None:
                rows.append((text.tobytes(), b - a, 0, 0))
                continue
            change = np.zeros(b - a + 1, np.int64)
            np.add.at(change, some.field("first").to_numpy(), 1)
            np.add.at(change, some.field("last").to_numpy() + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((text[~gone].tobytes(), b - a, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        kept, n_bytes, n_removed, n_spans = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans))], ["kept", "n_bytes", "n_removed", "n_spans"])

    added = ("kept", "n_bytes", "n_removed", "n_spans")
    result = joined.withColumn(places, removed(whole_text(), F.col(places)))
    return result.select(*(c for c in docs.columns if c not in added), *(F.col(f"{places}.{c}") for c in added))
