"""The join that spreads heavy keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentionkit.operators.joins import join_spread
from retentionkit.operators.progression import attempts_up_to_last_day


def test_a_busy_account_meets_its_lookup_row_in_many_tasks(spark):
    busy = F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).cast("long").alias("account_id")
    facts = spark.range(30_000).select(busy, F.col("id").alias("attempt_id"))
    lookup = spark.createDataFrame([(7, "a"), (7, "b"), (9, "c"), (1, "d"), (None, "e")], "account_id long, name string")
    got = join_spread(facts, lookup, "account_id", "attempt_id", rows_per_task=1_000)
    assert sorted(got.columns) == sorted(["account_id", "attempt_id", "name"])
    assert got.exceptAll(facts.join(lookup, "account_id").select(*got.columns)).isEmpty() and got.count() == 40_001
    # Two large sides: neither is broadcast, and small partitions stay apart.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        tasks = got.where("account_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in large:
            spark.conf.unset(name)
    assert len(tasks) >= 5 and max(r["count"] for r in tasks) < 20_000


def test_attempts_keep_their_date_bound(spark):
    attempts = spark.createDataFrame([(1, 10, "2026-03-02 23:59:59"), (2, 10, "2026-03-03 00:00:00"), (3, 11, "2026-03-01 10:00:00")], "attempt_id long, account_id long, ts string")
    attempts = attempts.withColumn("attempt_ts", F.col("ts").cast("timestamp_ntz"))
    churners = spark.createDataFrame([(10, "2026-03-02")], "account_id long, day string").select("account_id", F.to_date("day").alias("last_active_day"))
    assert [r.attempt_id for r in attempts_up_to_last_day(attempts, churners).collect()] == [1]
