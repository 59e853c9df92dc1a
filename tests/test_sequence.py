"""The bucketed ordered operators equal plain per-key windows, whatever the bucket width."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retentionkit.config import Settings
from retentionkit.functions.expr import bucket_of
from retentionkit.operators import sequence
from retentionkit.operators.progression import attempts_before_drop
from retentionkit.operators.sessions import stitch_sessions
from retentionkit.plans.investigations import concurrent_play_audit
from retentionkit.sources.tables import load_game_tables


def _frame(spark, seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        # One hot key with most rows, a few ordinary keys, and empty buckets in between.
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 6)
        t = base + timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.randint(0, 999999))
        value = None if rnd.random() < 0.3 else rnd.randint(0, 50)
        rows.append((key, t, i, value))
    return spark.createDataFrame(rows, "k long, t timestamp_ntz, id long, v int")


@pytest.mark.parametrize("width", [1, 600, 86400, 10**9])
@pytest.mark.parametrize("seed", [1, 2])
def test_neighbours_equal_lag_and_lead(spark, width, seed):
    df = _frame(spark, seed).withColumn("b", bucket_of("t", width))
    got = sequence.neighbours(df, "k", ["t", "id"], "b", prev=["v", "id"], next=["v", "t"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id",
        F.lag("v").over(w).alias("prev_v"),
        F.lag("id").over(w).alias("prev_id"),
        F.lead("v").over(w).alias("next_v"),
        F.lead("t").over(w).alias("next_t"),
        F.lag("id").over(w).isNotNull().alias("has_prev"),
        F.lead("id").over(w).isNotNull().alias("has_next"),
    )
    cols = ["id", "prev_v", "prev_id", "next_v", "next_t", "has_prev", "has_next"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("width", [1, 3600, 10**9])
def test_fill_forward_equals_last_ignore_nulls(spark, width):
    df = _frame(spark, 3).withColumn("b", bucket_of("t", width))
    got = sequence.fill_forward(df, "k", ["t", "id"], "b", F.col("v"), "ff")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("id", F.last("v", ignorenulls=True).over(w).alias("ff"))
    assert sorted(got.select("id", "ff").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [1, 3600, 10**9])
def test_rank_descending_equals_row_number(spark, width):
    df = _frame(spark, 4).withColumn("b", bucket_of("t", width))
    got = sequence.rank_descending(df, "k", ["t", "id"], "b", "rn")
    w = Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("id").desc())
    want = df.select("id", F.row_number().over(w).alias("rn"))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.collect())


def test_crowded_time_is_split_by_row_count(spark):
    # Account 0 has 6000 rows within ten minutes, 60 of them in one second; the others have a few a day.
    busy = spark.range(6000).select(F.lit(0).cast("long").alias("k"), "id", F.when(F.col("id") < 60, 5).otherwise(F.col("id") % 600).alias("s"))
    calm = spark.range(6000, 6100).select((F.col("id") % 20).alias("k"), "id", ((F.col("id") - 6000) * 7200).alias("s"))
    df = busy.unionByName(calm).select("k", "id", F.expr("timestamp_ntz'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, s)").alias("t"), (F.col("id") % 9).alias("v"))
    crowded = sequence.crowded_spans(df, "k", "t", 86400, 200)
    assert [r.k for r in crowded.collect()] == [0]
    split = sequence.split_timelines(df, crowded, "k", "t", 86400, "b")
    assert sorted(split.columns) == sorted([*df.columns, "b"]) and split.count() == df.count()
    parts = split.groupBy("k", "b").agg(F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last")).orderBy("k", "b").collect()
    assert max(p.n for p in parts) <= 200
    assert 30 <= sum(p.k == 0 for p in parts) <= 80
    for a, b in zip(parts, parts[1:]):
        assert a.k != b.k or a.last < b.first
    # Accounts with few rows stay whole, however many days they play.
    assert all(n == 1 for k, n in Counter(p.k for p in parts).items() if k)
    got = sequence.neighbours(split, "k", ["t", "id"], "b", prev=["v"], next=["id"]).select("id", "prev_v", "next_id")
    w = Window.partitionBy("k").orderBy("t", "id")
    assert sorted(got.collect(), key=lambda r: r.id) == df.select("id", F.lag("v").over(w), F.lead("id").over(w)).orderBy("id").collect()


def test_results_do_not_depend_on_the_splits(spark, data_root):
    t = load_game_tables(spark, os.path.join(data_root, "sf0.001"))
    churners = t.sessions.groupBy("account_id").agg(F.to_date(F.max("session_start_ts")).alias("last_active_day"))
    # Made up for this test: every session lasts a day longer, so that many are open at once.
    overlapping = replace(t, sessions=t.sessions.withColumn("session_end_ts", F.expr("session_end_ts + interval 1 day")))
    whole, fine = Settings(order_bucket_seconds=10**9), Settings(rows_per_split=4)
    for run in (lambda cfg: stitch_sessions(t.sessions, cfg), lambda cfg: attempts_before_drop(t.attempts, churners, cfg), lambda cfg: concurrent_play_audit(overlapping, cfg)):
        a, b = run(whole), run(fine)
        assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
