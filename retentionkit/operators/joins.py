"""A join that stays balanced when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MOST_SPREAD = 1_000
"""How many keys are spread at most. Any other key holds under a thousandth of all rows."""


def join_spread(facts: DataFrame, lookup: DataFrame, key: str, deal_by: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``facts`` joined with ``lookup`` on ``key``; keys with many facts are dealt over several tasks.

    Facts are counted by key first.  A key with over ``rows_per_task`` of them
    gets as many places as it needs: its facts go to one each, by hash of
    ``deal_by``, and its lookup rows to all.  The result is that of an inner
    join.  The counted keys are few by definition, so they can be broadcast.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > rows_per_task)
    heavy = counts.orderBy(F.desc("__n"), key).limit(MOST_SPREAD).select(key, F.ceil(F.col("__n") / rows_per_task).alias("__places"))
    places = F.coalesce("__places", F.lit(1).cast("long"))
    dealt = facts.join(F.broadcast(heavy), key, "left").withColumn("__place", F.pmod(F.xxhash64(deal_by), places)).drop("__places")
    copied = lookup.join(F.broadcast(heavy), key, "left").withColumn("__place", F.explode(F.sequence(F.lit(0).cast("long"), places - 1))).drop("__places")
    return dealt.join(copied, [key, "__place"]).drop("__place")
