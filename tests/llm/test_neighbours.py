"""Neighbour search against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from retentionkit.llm import jobs, neighbours


def test_recall_and_exact_distances(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    ids = np.array(sorted(rows))
    every = np.array([rows[i] for i in ids])
    got = jobs.similar_vectors(spark, folder).collect()
    hits = 0
    for q in ids[ids % 100 == 0]:
        mine = sorted((r.rank, r.score, r.vec_id) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)
        apart = np.sqrt(((every - rows[q]) ** 2).sum(1))
        assert all(score == np.sqrt(((rows[v] - rows[q]) ** 2).sum()) for _, score, v in mine)
        hits += len({m[2] for m in mine} & set(ids[np.lexsort((ids, apart))][1:11].tolist()))
    assert hits / len(got) >= 0.9


def test_odd_vectors_take_no_part(spark):
    good = [(k, [float(k), 1.0]) for k in range(1, 6)] + [(100, [2.0, 1.0]), (200, [2.0, 1.0])]
    odd = [(6, None), (300, None), (7, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0]), (10, [float("inf"), 0.0]), (1, [1.0, 1.0])]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(100, 2, 0.0), (100, 200, 0.0), (100, 1, 1.0), (100, 3, 1.0), (100, 4, 2.0), (100, 5, 3.0), (200, 2, 0.0), (200, 100, 0.0), (200, 1, 1.0), (200, 3, 1.0), (200, 4, 2.0), (200, 5, 3.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_a_tiny_cluster_finds_its_neighbours_in_other_parts(spark):
    r = np.random.default_rng(0)
    rows = [(k, (r.normal(size=8) * 0.01 + (1 if k < 450 else 50)).tolist()) for k in range(456)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") >= 450).collect()
    for q in range(450, 456):
        mine = sorted((x.rank, x.vec_id) for x in got if x.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert {m[1] for m in mine[:5]} == set(range(450, 456)) - {q}


def test_a_repeated_id_takes_one_place(spark):
    rows = [(1, [1.0, 0.0])] + [(2, [1.0, k / 100]) for k in range(1, 13)] + [(k, [1.0, float(k)]) for k in range(3, 13)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(x.vec_id, x.score) for x in got] == [(2, np.sqrt((1 / 100) ** 2))] + [(k, float(k)) for k in range(3, 12)]
