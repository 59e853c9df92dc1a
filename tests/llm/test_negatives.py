"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import negatives
from retentionkit.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, Rank string"


def plain_search(rows, low=80):
    once = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            whole = [int(np.floor(256 * float(np.float32(x)))) for x in v]
            once[i] = min(once.get(i, (label, whole)), (label, whole))
    found = {}
    for a, (label, vector) in once.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in once.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fits = [(n, t) for t, n, other in scores if other != label and -low * s <= -100 * t <= -100 * s][:5]
            found |= {(a, p, k + 1): (n, -s, -t) for k, (n, t) in enumerate(fits)}
    return found


@pytest.mark.parametrize("per_bucket", [negatives.ROWS_PER_BUCKET, 16])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(negatives, "ROWS_PER_BUCKET", per_bucket)
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * r.uniform(0.1, 2) + r.normal(size=8) * 0.3).tolist(), int(r.integers(3))) for i in range(400)]
    rows += [(i, rows[i % 7][1], i % 3) for i in range(400, 480)]
    rows += [(480, [0.0] * 8, 1), (490, None, 1), (500, [1.0] * 8, None), (None, [1.0] * 8, 1), (510, [1.0, None] * 4, 1), (520, [float("nan")] * 8, 1), (530, [1.0, 2.0], 1), (540, [], 2), (550, [1.0] * 8, 77)]
    rows += [rows[20], rows[20], (30, [1.0] * 8, 0)]
    got = hard_negatives(spark.createDataFrame([(*row, "other") for row in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {(x.anchor_id, x.positive_id, x["rank"]): (x.negative_id, x.positive_score, x.negative_score) for x in got.collect()} == plain_search(rows)


def test_ranges_leave_out_no_vector_that_reaches_the_product():
    r = np.random.default_rng(1)
    vectors = np.floor(r.normal(size=(3000, 6)) * 100)
    cell = negatives.Cell(np.arange(3000), np.zeros(3000, int), vectors)
    for anchor in vectors[:50]:
        products = vectors @ anchor
        needed = np.sort(products)[-20]
        some = np.concatenate([ids for ids, _, _ in cell.scan(anchor, lambda: needed)])
        assert set(np.flatnonzero(products >= needed)) <= set(some) and len(some) < 3000


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
