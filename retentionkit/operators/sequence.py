"""Ordered per-key computations that stay balanced when one key is huge.

``lag``/``lead``/``row_number`` over ``Window.partitionBy(key)`` send all rows
of a key to one task.  Telemetry has keys like that (a bot or QA account owns a
large share of all rows), so these helpers partition the window by
``(key, bucket)`` instead, where ``bucket`` is a coarse, monotone function of
the ordering.  :func:`split_timelines` makes such buckets from time and the
number of rows, and only for keys that need them.  The only cross-bucket information needed —
the last or first row of each neighbouring bucket, or a row count — comes from
a per-``(key, bucket)`` aggregate, which Spark pre-aggregates map-side.  The
small window over those per-bucket summaries holds at most one row per bucket
of a key, a number bounded by time span / bucket width, not by data volume.

Each helper returns exactly what the plain per-key window would return.  The
ordering columns must be non-NULL and unique within a key, and ``bucket`` must
be non-decreasing along that ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.functions.expr import bucket_of, epoch_seconds

_POS = "__seq_pos"
_LAST = "__seq_is_last"
_SPAN, _SECOND, _STARTS = "__seq_span", "__seq_second", "__seq_starts"
_MOST_SPLITS = 1 << 20


def _second(ts: str) -> Column:
    return F.floor(epoch_seconds(ts)).cast("long")


def crowded_spans(df: DataFrame, key: str, ts: str, width_seconds: int, rows_per_split: int) -> DataFrame:
    """The keys with over ``rows_per_split`` rows, and the seconds at which the timeline of each is to be split.

    Rows are counted by key, and by time span and second only for the keys that
    turn out crowded.  A split ends with its span, or once it has half of
    ``rows_per_split``, so it exceeds that number only if a single second holds
    more than the other half.  The result has at most one row for every
    ``rows_per_split`` rows of ``df``.
    """
    crowded = df.groupBy(key).count().where(F.col("count") > rows_per_split).select(key)
    timed = df.select(key, bucket_of(ts, width_seconds).alias(_SPAN), _second(ts).alias(_SECOND))
    seconds = timed.join(F.broadcast(crowded), key).groupBy(key, _SPAN, _SECOND).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(key, _SPAN).orderBy(_SECOND)) - F.col("__n")
    splits = seconds.withColumn("__split", F.floor(before * 2 / rows_per_split)).groupBy(key, _SPAN, "__split").agg(F.min(_SECOND).alias("__start"))
    return splits.groupBy(key).agg(F.sort_array(F.collect_list("__start")).alias(_STARTS))


def split_timelines(df: DataFrame, crowded: DataFrame, key: str, ts: str, width_seconds: int, bucket: str) -> DataFrame:
    """Add ``bucket``: one for all rows of a key, or several in the order of time where :func:`crowded_spans` says so.

    Most keys have one bucket, so summaries by bucket are hardly larger than
    summaries by key.  ``crowded`` may come from another table with the same
    keys and times, such as the one ``df`` was derived from.  It is small and is
    broadcast.
    """
    # A binary search for the last start that is not after the row.
    steps = F.array(*[F.lit(_MOST_SPLITS >> k) for k in range(1, _MOST_SPLITS.bit_length())])
    reached = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(_STARTS, at + step - 1) <= F.col(_SECOND), at + step).otherwise(at),
    )
    split = F.when(F.col(_STARTS).isNull(), 0).otherwise(bucket_of(ts, width_seconds) * _MOST_SPLITS + reached)
    found = df.withColumn(_SECOND, _second(ts)).join(F.broadcast(crowded), key, "left")
    return found.withColumn(bucket, split).drop(_SECOND, _STARTS)


def _bucket_window(key: str, bucket: str, order: Sequence[str], descending: bool = False):
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(key, bucket).orderBy(*cols)


def neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` (lag/lead by one row within ``key``).

    Also adds boolean ``has_prev`` / ``has_next``.  Equal to
    ``lag(c).over(Window.partitionBy(key).orderBy(*order))`` and the matching
    ``lead``, without putting a whole key in one task.
    """
    w = _bucket_window(key, bucket, order)
    out = df.withColumn(_POS, F.row_number().over(w)).withColumn(
        _LAST, F.lead(F.lit(1)).over(w).isNull()
    )
    for c in prev:
        out = out.withColumn("__lag_" + c, F.lag(c).over(w))
    for c in next:
        out = out.withColumn("__lead_" + c, F.lead(c).over(w))

    aggs = []
    if prev:
        aggs.append(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("v_" + c) for c in prev])).alias("__last"))
    if next:
        aggs.append(F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("v_" + c) for c in next])).alias("__first"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("__n"))
    summary = df.groupBy(key, bucket).agg(*aggs)
    sw = Window.partitionBy(key).orderBy(bucket)
    carried = [F.col(key), F.col(bucket)]
    if prev:
        carried.append(F.lag("__last").over(sw).alias("__prev_last"))
    if next:
        carried.append(F.lead("__first").over(sw).alias("__next_first"))
    summary = summary.select(*carried)

    out = out.join(summary, [key, bucket], "left")
    first_in_bucket = F.col(_POS) == 1
    last_in_bucket = F.col(_LAST)
    for c in prev:
        out = out.withColumn(
            prefix_prev + c,
            F.when(first_in_bucket, F.col("__prev_last.v_" + c)).otherwise(F.col("__lag_" + c)),
        )
    for c in next:
        out = out.withColumn(
            prefix_next + c,
            F.when(last_in_bucket, F.col("__next_first.v_" + c)).otherwise(F.col("__lead_" + c)),
        )
    has_prev = (~first_in_bucket) | F.col("__prev_last").isNotNull() if prev else ~first_in_bucket
    has_next = (~last_in_bucket) | F.col("__next_first").isNotNull() if next else ~last_in_bucket
    out = out.withColumn("has_prev", has_prev).withColumn("has_next", has_next)
    drop = [_POS, _LAST] + ["__lag_" + c for c in prev] + ["__lead_" + c for c in next]
    drop += [c for c in ("__prev_last", "__next_first") if c in out.columns]
    return out.drop(*drop)


def fill_forward(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    value: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value`` at or before each row within ``key``.

    Equal to ``last(value, ignorenulls=True)`` over
    ``Window.partitionBy(key).orderBy(*order).rowsBetween(unboundedPreceding, currentRow)``.
    """
    tmp = "__ff_value"
    base = df.withColumn(tmp, value)
    w = _bucket_window(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = base.withColumn("__ff_in", F.last(tmp, ignorenulls=True).over(w))
    summary = base.groupBy(key, bucket).agg(
        F.max(F.when(F.col(tmp).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(tmp).alias("v")))).alias("__ff_last")
    )
    sw = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, bucket, F.last("__ff_last.v", ignorenulls=True).over(sw).alias("__ff_carry"))
    joined = inside.join(summary, [key, bucket], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__ff_in"), F.col("__ff_carry"))).drop(
        tmp, "__ff_in", "__ff_carry"
    )


def running_total(df: DataFrame, key: str, order: Sequence[str], bucket: str, value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over each key's rows up to and including this one."""
    inside = F.sum(value).over(_bucket_window(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(key, bucket).agg(F.sum(value).alias("__rt_sum"))
    summary = summary.select(key, bucket, F.coalesce(F.sum("__rt_sum").over(earlier), F.lit(0)).alias("__rt_carry"))
    joined = df.withColumn("__rt_in", inside).join(summary, [key, bucket])
    return joined.withColumn(out_col, F.col("__rt_in") + F.col("__rt_carry")).drop("__rt_in", "__rt_carry")


def rank_descending(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    out_col: str = "rn",
) -> DataFrame:
    """Add ``out_col``: 1 for the newest row of each key, then 2, 3, ... without gaps.

    Equal to ``row_number()`` over ``Window.partitionBy(key)`` ordered by
    ``order`` descending.
    """
    w = _bucket_window(key, bucket, order, descending=True)
    inside = df.withColumn("__rk_in", F.row_number().over(w))
    summary = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("__rk_n"))
    sw = Window.partitionBy(key).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    summary = summary.select(key, bucket, F.coalesce(F.sum("__rk_n").over(sw), F.lit(0)).alias("__rk_later"))
    joined = inside.join(summary, [key, bucket], "left")
    return joined.withColumn(out_col, (F.col("__rk_in") + F.col("__rk_later")).cast("int")).drop(
        "__rk_in", "__rk_later"
    )
