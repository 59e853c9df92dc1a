"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retentionkit.llm import exact_dedup, simhash
from retentionkit.llm.components import connected_components
from tests.llm.helpers import SCHEMA, made_up_docs


def test_copies_match_grouping_by_text(spark):
    docs = made_up_docs(spark).withColumn("kept", F.lit("a column of the same name"))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = [i for i in groups[r.text or ""] if i is not None]
        assert r.keep_id == max(ids, default=None) and r.group_size == len(groups[r.text or ""])
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(r.text or "" for r in got if r.kept) == sorted(groups)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, limit):
    distinct = sorted(set(prints))
    root = {p: p for p in distinct}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= limit:
                root[find(a)] = find(b)
    return {p: find(p) for p in distinct}


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 40)
    docs = made_up_docs(spark)
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = components_by_hand(prints, 2)
    smallest = {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            smallest[group[p]] = min(r.doc_id, smallest.get(group[p], r.doc_id))
    expected = sorted(((r.doc_id, p, smallest.get(group[p])) for r, p in zip(rows, prints)), key=str)
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=str) == expected
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(group[plain_fingerprint(r.text)] for r in kept) == sorted(set(group.values()))


def test_index_finds_every_close_pair():
    r = np.random.default_rng(2)
    prints = r.integers(0, 2**64, 3000, np.uint64)
    close = prints[:900] ^ (np.uint64(1) << r.integers(0, 64, 900, np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 900, np.uint64))
    every = np.unique(np.concatenate([prints, close]))
    ordered = every[np.argsort(simhash.gray_rank(every))]
    query, entry = simhash.GrayIndex(ordered).search(ordered, 2)
    apart = np.bitwise_count(ordered[:, None] ^ ordered[None, :])
    assert set(zip(query.tolist(), entry.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(apart <= 2))))


def test_components_of_long_chains_and_hubs(spark):
    r = random.Random(4)
    names = list(range(1000))
    r.shuffle(names)
    edges = [(names[k], names[k + 1]) for k in range(300)] + [(names[400], names[k]) for k in range(401, 900)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    for part in (names[:301], names[400:900]):
        low = min(part)
        assert all(got.get(n, n) == low for n in part)


@pytest.mark.parametrize("name", ["kept", "Kept", "Text_SHA256"])
def test_dropping_copies_keeps_all_columns(spark, name):
    docs = made_up_docs(spark, 40).withColumn(name, F.concat(F.lit("own "), "doc_id"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert kept.where(~F.col(name).eqNullSafe(F.concat(F.lit("own "), "doc_id"))).isEmpty()
    assert exact_dedup.mark_copies(docs).count() == docs.count()
