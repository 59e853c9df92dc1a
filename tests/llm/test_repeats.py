"""Repeated passages against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from retentionkit.llm import repeats
from tests.llm.helpers import SCHEMA, made_up_docs


def removed_by_hand(texts, length):
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans


@pytest.mark.parametrize("length, segment, crowded", [(60, 1 << 21, 2000), (60, 97, 3), (32, 1 << 21, 0), (400, 1 << 21, 2000)])
def test_every_repeated_string_goes(spark, monkeypatch, length, segment, crowded):
    monkeypatch.setattr(repeats, "SEGMENT", segment)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    r = random.Random(length)
    shared = "".join(r.choice("abc dé") for _ in range(900))
    extra = [(1000 + k, "".join(r.choice("xyz ") for _ in range(r.randint(0, 90))) + shared[r.randint(0, 300) : r.randint(300, 900)] + "-" * k, "en", "s", 0) for k in range(25)]
    extra += [(2000, "ab" * 500, "en", "s", 0), (2001, "tail " * 13, "en", "s", 0), (2002, "é" * 700, "en", "s", 0)]
    docs = made_up_docs(spark, 60, extra=extra)
    rows = docs.collect()
    expected = sorted(zip((str(r.doc_id) for r in rows), removed_by_hand([(r.text or "").encode() for r in rows], length)))
    got = repeats.remove_repeats(docs, length).collect()
    assert sorted((str(r.doc_id), (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)) for r in got) == expected


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
