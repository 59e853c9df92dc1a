"""Near duplicates by SimHash and a hierarchical index in Gray-code order.

Fingerprints are sorted by their rank in the binary-reflected Gray code, so
neighbours share many bits.  A node of the index holds the bits on which all
fingerprints below it agree and that its parent does not hold yet.  A search
adds up the differences on the way down and drops a whole group once they
exceed the limit.

Two fingerprints that differ in fewer bits than there are blocks agree on a
whole block.  So each fingerprint goes to one shard per block, dealt by the
value of that block, and every shard builds and searches an index of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import cut, hidden
from retentionkit.llm.components import connected_components

SHARD_ROWS = 16_000
FANOUT = 8
QUERIES_AT_ONCE = 4_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of ``text`` over shingles of lower-cased words; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    last = (ends - 1).tolist()[words_per_shingle - 1 :] or [len(joined)]
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words_per_shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_buffer().to_pybytes(), words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the binary-reflected Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Finds the fingerprints within ``limit`` differing bits of a query; they must come in Gray order."""

    def __init__(self, prints: np.ndarray):
        levels = [(prints, np.full(len(prints), ALL))]
        while len(levels[-1][0]) > FANOUT:
            below, known = levels[-1]
            at = np.arange(0, len(below), FANOUT)
            ones = np.bitwise_and.reduceat(below, at)
            agreed = np.bitwise_and.reduceat(known, at) & ~(np.bitwise_or.reduceat(below, at) ^ ones)
            levels.append((ones & agreed, agreed))
        self.levels = []
        for k, (pattern, mask) in enumerate(levels):
            own = mask if k + 1 == len(levels) else mask & ~np.repeat(levels[k + 1][1], FANOUT)[: len(mask)]
            self.levels.append((pattern & own, own))

    def search(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, fingerprint position) within the limit."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for k in range(len(self.levels) - 1, -1, -1):
            pattern, own = self.levels[k]
            apart = apart + np.bitwise_count((queries[query] & own[node]) ^ pattern[node])
            near = apart <= limit
            query, node, apart = query[near], node[near], apart[near]
            if k:
                size = np.minimum(FANOUT, len(self.levels[k - 1][0]) - node * FANOUT)
                first = np.repeat(node * FANOUT - (np.cumsum(size) - size), size)
                query, node, apart = np.repeat(query, size), first + np.arange(size.sum()), np.repeat(apart, size)
        return query, node


def local_roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable position of each of ``n`` positions over the links ``a``-``b`` and those of ``root``."""
    root = np.arange(n) if root is None else root.copy()
    while True:
        low = np.minimum(root[a], root[b])
        if not ((root[a] != low) | (root[b] != low)).any():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def _search_shard(limit: int):
    def search(table: pa.Table) -> pa.Table:
        prints = np.unique(table["print"].to_numpy()).view(np.uint64)
        prints = prints[np.argsort(gray_rank(prints))]
        index, root = GrayIndex(prints), np.arange(len(prints))
        for k in range(0, len(prints), QUERIES_AT_ONCE):
            query, entry = index.search(prints[k : k + QUERIES_AT_ONCE], limit)
            root = local_roots(len(prints), query + k, entry, root)
        linked = np.flatnonzero(root != np.arange(len(prints)))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})

    return search


def blocks(bits: range | list[int], n: int) -> list[tuple[int, list[int]]]:
    """Splits bit positions into ``n`` blocks: for each its mask as a signed long, and the positions outside it."""
    bits = list(bits)
    parts = [bits[k * len(bits) // n : (k + 1) * len(bits) // n] for k in range(n)]
    return [((sum(1 << b for b in part) + 2**63) % 2**64 - 2**63, [b for b in bits if b not in part]) for part in parts]


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Connected groups of fingerprints, one row (``node``, ``root``) per fingerprint that is not its group's root.

    ``prints`` has one column of distinct non-null longs.  Where over
    ``SHARD_ROWS`` of them agree on a block, the same rule deals them on by
    blocks of their other bits.  A shard returns a spanning forest of the
    links it finds, never all pairs of a group.
    """
    (name,), n = prints.columns, max_bits + 1
    n_shards = n * prints.count() // SHARD_ROWS + 1
    first = blocks(range(64), n)
    dealt = prints.select(F.col(name).alias("print"), F.explode(F.array(*(F.lit(mask) for mask, _ in first))).alias("mask"))
    dealt = dealt.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
    hot = dealt.groupBy("mask", "value").count().where(F.col("count") > SHARD_ROWS).select("mask", "value", F.lit(True).alias("hot"))
    finer = F.create_map(*(x for mask, rest in first for x in (F.lit(mask), F.array(*(F.lit(mask | more) for more, _ in blocks(rest, n))))))
    dealt = dealt.join(hot, ["mask", "value"], "left").select("print", F.explode(F.when(F.col("hot"), finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"))
    shard = F.pmod(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))), F.lit(n_shards))
    return connected_components(dealt.groupBy(shard.alias("shard")).applyInArrow(_search_shard(max_bits), "a long, b long"))


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``root`` and ``first`` (smallest id) of every distinct fingerprint."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = link_fingerprints(first.select("fingerprint"), max_bits)
    return first.join(roots, first.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Fingerprints link at ``max_bits`` or fewer differing bits, and groups are
    the connected components.  ``component_id`` is the smallest ``doc_id`` in
    the group (null if all are null).  Texts without words have fingerprint 0
    and link like any other.  An empty input gives an empty result.
    """
    prints = cut(docs.select("doc_id", fingerprint_column(F.col("text"), words_per_shingle).alias("fingerprint")))
    placed = _grouped(prints, max_bits)
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``, with the columns of ``docs``.

    Where several rows share that id, one of those that belong to the group
    stays.  A null id counts as larger than any other.
    """
    key, chosen, many = hidden("key"), hidden("print"), hidden("many")
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    prints = cut(docs.select("doc_id", fingerprint_column(F.col("text"), words_per_shingle).alias("fingerprint")))
    best = _grouped(prints, max_bits).groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "fingerprint")).alias("b"))
    shared = prints.groupBy(id_key.alias(key)).agg((F.count("*") > 1).alias(many))
    keep = best.select(F.coalesce(F.col("b.first").cast("string"), F.lit("null")).alias(key), F.col("b.fingerprint").alias(chosen)).join(shared, key)
    found = docs.withColumn(key, id_key).join(keep, key)
    # Only rows whose id is shared need their fingerprint again, to tell them apart.
    again = fingerprint_column(F.when(F.col(many), F.col("text")), words_per_shingle)
    return found.where(~F.col(many) | (again == F.col(chosen))).dropDuplicates([key, chosen]).select(docs.columns)
