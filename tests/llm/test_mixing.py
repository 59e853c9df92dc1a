"""Source targets and systematic sampling."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from retentionkit.llm import mixing
from tests.llm.helpers import SCHEMA, made_up_docs


def targets_by_hand(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Shares by weight; whoever is above the cap is fixed there and the rest is dealt again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    fixed = {}
    while True:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        wanted = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if wanted[s] > most * sizes[s]]
        if not over:
            return fixed | wanted
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("rows_per_slot", [100_000, 40])
def test_mix_meets_targets(spark, monkeypatch, rows_per_slot):
    monkeypatch.setattr(mixing, "ROWS_PER_SLOT", rows_per_slot)
    docs = made_up_docs(spark, 900)
    got = mixing.plan_mix(docs).collect()
    assert len(got) == docs.count()
    sizes, taken = Counter(), defaultdict(int)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = targets_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= max(r.size for r in got if r.source == s) + 1
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.text, r.taken) for r in got) == Counter((r.doc_id, r.text, r.taken) for r in again)
    emitted = Counter((r.doc_id, r.text) for r in mixing.mix_sources(docs).collect())
    planned = Counter()
    for r in got:
        planned[r.doc_id, r.text] += r.copies
    assert emitted == +planned


def test_clashing_names_and_no_rows(spark):
    docs = made_up_docs(spark, 60).selectExpr("*", "'x' as size", "'y' as target", "'z' as weight")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} == {"x"}
    other = docs.withColumnRenamed("size", "Size")
    assert mixing.mix_sources(other).columns == other.columns and "Size" not in mixing.plan_mix(other).columns
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mix(empty).count() == 0 and mixing.mix_sources(empty).count() == 0
