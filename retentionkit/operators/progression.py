"""Stage attempts of churners: final attempts, level statistics and gate levels.

A churner's *final attempt* is its newest attempt (``attempt_ts``, then the
larger ``attempt_id``) dated on or before its last active day.  Final attempts,
gate levels and level statistics all come from :func:`churner_levels`, which
sums attempts before any join; only the full per-row ranking needs the
bucketed window of :mod:`retentionkit.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import attempt_bin, calendar_day
from retentionkit.operators import sequence
from retentionkit.operators.joins import join_spread

ATTEMPT_OUT = ["attempt_id", "account_id", "attempt_ts", "chapter_id", "level_id", "attempt_result", "revive_count"]


def is_win(cfg: Settings = DEFAULT):
    """Exact, case-sensitive win test; NULL results are not wins."""
    return F.coalesce(F.col("attempt_result") == F.lit(cfg.win_result), F.lit(False))


def attempts_up_to_last_day(attempts: DataFrame, churners: DataFrame) -> DataFrame:
    """Churners' attempts dated on or before their last active day (equi-join plus a residual bound)."""
    joined = join_spread(attempts, churners.select("account_id", "last_active_day"), "account_id", "attempt_id")
    return joined.where(calendar_day("attempt_ts") <= F.col("last_active_day"))


def attempts_before_drop(attempts: DataFrame, churners: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners' attempts up to their last active day, ranked newest first (``rn`` 1..n).

    The join places an account's rows together; the repartition spreads them
    by their place in the timeline again before they are ranked.
    """
    kept = attempts_up_to_last_day(attempts, churners).select(*ATTEMPT_OUT)
    crowded = sequence.crowded_spans(attempts, "account_id", "attempt_ts", cfg.order_bucket_seconds, cfg.rows_per_split)
    kept = sequence.split_timelines(kept, crowded, "account_id", "attempt_ts", cfg.order_bucket_seconds, "__ts_bucket")
    kept = kept.repartition("account_id", "__ts_bucket")
    ranked = sequence.rank_descending(kept, "account_id", ["attempt_ts", "attempt_id"], "__ts_bucket", "rn")
    return ranked.select(*ATTEMPT_OUT, "rn")


def churner_levels(attempts: DataFrame, churners: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per churner and level it ever tried, with its attempts there.

    ``attempts`` and ``wins`` count up to the last active day and ``newest``
    is the newest of those attempts (NULL if there is none); ``attempts_ever``
    and the revive figures have no date cutoff.

    The cutoff is a calendar day, so attempts are first summed per account,
    day and level.  That combines map-side, and an account with millions of
    attempts meets the churners as a few rows.
    """
    days = attempts.groupBy("account_id", calendar_day("attempt_ts").alias("day"), "chapter_id", "level_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_win(cfg)).alias("won"),
        F.max(F.struct("attempt_ts", "attempt_id", "attempt_result")).alias("last"),
        F.sum("revive_count").alias("revives"),
        F.count("revive_count").alias("known_revives"),
        F.count_if(F.col("revive_count") > 0).alias("revived"),
    )
    before = F.col("day") <= F.col("last_active_day")
    joined = days.join(churners.select("account_id", "last_active_day", "is_paying_user_flag"), "account_id")
    return joined.groupBy("account_id", "is_paying_user_flag", "chapter_id", "level_id").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("attempts"),
        F.coalesce(F.sum(F.when(before, F.col("won"))), F.lit(0)).alias("wins"),
        F.max(F.when(before, F.col("last"))).alias("newest"),
        F.sum("n").alias("attempts_ever"),
        F.sum("revives").alias("revives"),
        F.sum("known_revives").alias("known_revives"),
        F.sum("revived").alias("revived"),
    )


def with_final(levels: DataFrame) -> DataFrame:
    """Levels tried up to the drop, with ``is_final`` where the churner made its last attempt.

    The window holds at most one row per level of an account.
    """
    newest = F.max("newest").over(Window.partitionBy("account_id"))
    return levels.where(F.col("newest").isNotNull()).withColumn("is_final", F.col("newest") == newest)


def won_last(cfg: Settings = DEFAULT):
    """Whether the newest attempt at the level was a win."""
    return F.coalesce(F.col("newest.attempt_result") == F.lit(cfg.win_result), F.lit(False))


def in_chapter(levels: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The rows of the chapter in the settings or, without one, of the chapter where most churners stop."""
    if cfg.chapter is not None:
        return levels.where(F.col("chapter_id") == F.lit(cfg.chapter))
    worst = bottleneck_chapter(chapter_drops(levels)).select("chapter_id")
    return levels.join(F.broadcast(worst), "chapter_id")  # one row


def drop_points(attempts: DataFrame, churners: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Each churner's final attempt: chapter, level and ``is_win_before_drop`` (1/0)."""
    finals = with_final(churner_levels(attempts, churners, cfg)).where("is_final")
    return finals.select("account_id", "chapter_id", "level_id", won_last(cfg).cast("int").alias("is_win_before_drop"))


def level_attempt_stats(attempts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Attempts, wins and the unrounded win rate per (chapter_id, level_id)."""
    stats = attempts.groupBy("chapter_id", "level_id").agg(
        F.count(F.lit(1)).alias("total_attempts"), F.count_if(is_win(cfg)).alias("total_wins")
    )
    return stats.withColumn("win_rate_pct", F.col("total_wins") * F.lit(100.0) / F.col("total_attempts"))


def gate_attempt_counts(attempts: DataFrame, churners: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Each churner's gate level in the chapter and all its tries there.

    The gate is the level of the newest attempt in the chapter dated on or
    before the last active day; the count covers all of the account's tries at
    that level with no date cutoff.  Without a chapter in the settings, the
    one where most churners stop is used.
    """
    return gates(churner_levels(attempts, churners, cfg), cfg)


def gates(levels: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """:func:`gate_attempt_counts` from the result of :func:`churner_levels`."""
    levels = in_chapter(levels, cfg).where(F.col("newest").isNotNull())
    gate = levels.groupBy("account_id").agg(F.max(F.struct("newest", "chapter_id", "level_id", "attempts_ever")).alias("g"))
    return gate.select(
        "account_id",
        F.col("g.chapter_id").alias("chapter_id"),
        F.col("g.level_id").alias("level_id"),
        F.col("g.attempts_ever").cast("long").alias("total_attempts_at_gate"),
    )


def chapter_drops(levels: DataFrame) -> DataFrame:
    """Churners whose final attempt is in each chapter they tried (0 for chapters only passed through)."""
    return with_final(levels).groupBy("chapter_id").agg(F.count_if("is_final").alias("drop_user_count"))


def bin_attempts(gates: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Add ``attempt_bin``: the inclusive bin of ``total_attempts_at_gate``."""
    return gates.withColumn("attempt_bin", attempt_bin(F.col("total_attempts_at_gate"), cfg.attempt_bins, cfg.overflow_bin))


def bottleneck_chapter(drop_off: DataFrame) -> DataFrame:
    """The chapter with most final attempts (smallest chapter on ties); empty if none."""
    return drop_off.orderBy(F.col("drop_user_count").desc(), F.col("chapter_id").asc()).limit(1)
