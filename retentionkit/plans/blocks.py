"""Small queries over the game tables, one per relational building block the analyses use.

Each shows one operator on its own and in the domain: a projection, a
filter, a join shape, an aggregate, a window, a sort, a pivot or a scalar
expression.  They are written with Spark's own API; where an operator would
put a whole account into one task (a window over an account's rows), the
query uses the same skew-safe form as the analyses (an aggregate of a
struct, or the bucketed helpers of :mod:`retentionkit.operators.sequence`).
Each takes the curated tables and the settings, reads whole tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import (
    calendar_day,
    day_diff,
    format_fixed,
    gap_seconds,
    ntz,
    payer_label,
    percent,
    round_half_away,
    safe_divide,
)
from retentionkit.operators import cohorts as co
from retentionkit.operators import progression as pr
from retentionkit.operators import sequence
from retentionkit.operators.sessions import BUCKET, ORDER, split_by_start
from retentionkit.plans import analyses as an
from retentionkit.sources.tables import GameTables

# --- sinks -------------------------------------------------------------------------


def export_results(spark: SparkSession, results: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each result as Parquet under ``folder/<key>`` and return the tables read back."""
    out = {}
    for key, df in results.items():
        path = os.path.join(folder, key)
        df.write.mode("overwrite").parquet(path)
        out[key] = spark.read.parquet(path)
    return out


def exported_row_counts(exported: dict[str, DataFrame]) -> DataFrame:
    """(query_key, row_count) of written results, counted from the files."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(k).alias("query_key"), "row_count") for k, df in exported.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- projections and filters ---------------------------------------------------------


def project_alias(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Every account column, the first login under a second name, and a typed NULL user (accounts reach users only through sessions)."""
    return t.accounts.select("*", F.col("first_login_date").alias("first_login"), F.lit(None).cast("bigint").alias("user_id"))


def filter_time_range(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Session fragments that started in the half-open launch window."""
    start = F.col("session_start_ts")
    return t.sessions.where((start >= ntz(cfg.cohort_start)) & (start < ntz(cfg.cohort_end))).select(
        "session_id", "account_id", "session_start_ts"
    )


def filter_mature_cohorts(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Launch-window accounts whose cohort has had ``horizon`` days by ``as_of``."""
    cohorts = co.launch_cohorts(t.accounts, cfg)
    return cohorts.where(F.col("first_login_day") <= F.date_sub(F.lit(cfg.as_of), cfg.horizon)).select("account_id", "first_login_day")


def filter_equality(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Attempts in the bottleneck chapter by accounts whose paying flag is false (NULL never matches)."""
    free = t.accounts.where(F.col("is_paying_user_flag") == F.lit(False)).select("account_id")
    chapter = t.attempts.where(F.col("chapter_id") == F.lit(an._chapter(t, cfg)))
    return chapter.join(free, "account_id", "left_semi").select("attempt_id", "account_id", "level_id", "attempt_result")


def filter_negated_conjunction(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Fragments that are not crash-free midnight cuts: ``NOT (reason = split AND crashes = 0)``; an unknown test drops the row."""
    cut = (F.col("end_reason") == F.lit(cfg.split_reason)) & (F.col("crash_count") == F.lit(0))
    return t.sessions.where(~cut).select("session_id", "end_reason", "crash_count")


def predicate_between(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level: attempts, and attempts that used one to three revives (inclusive)."""
    return t.attempts.groupBy("chapter_id", "level_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("revive_count").between(1, 3)).alias("attempts_1_to_3_revives")
    )


# --- joins ---------------------------------------------------------------------------


def join_inner(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Fragments with a known device and a known account: sessions, users and accounts chained by inner joins."""
    return (
        t.sessions.join(t.users, "user_id", "inner")
        .join(t.accounts, "account_id", "inner")
        .select("session_id", "account_id", "device_tier", "first_login_date")
    )


def join_left(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Every launch account with its last active day and first-touch channel, when known (chained left joins)."""
    cohorts = co.launch_cohorts(t.accounts, cfg).select("account_id", "first_login_day")
    touch = co.first_touch_attribution(t.sessions, t.users).select("account_id", "channel", "campaign_id")
    return cohorts.join(co.last_activity(t.sessions), "account_id", "left").join(touch, "account_id", "left")


def join_using(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners with their payer segment; the join key appears once."""
    churners = co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    segments = co.payer_segment(t.accounts).select("account_id", "user_type")
    return churners.select("account_id", "last_active_dayidx").join(segments, ["account_id"], "inner")


def join_composite_key(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each churner's final level and how often, in all, it tried that level (a three-key join back to attempts).

    Attempts are counted per (account, chapter, level) before the join, so
    the join meets one row per key.
    """
    churners = co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    drops = pr.drop_points(t.attempts, churners, cfg).select("account_id", "chapter_id", "level_id")
    tries = t.attempts.groupBy("account_id", "chapter_id", "level_id").agg(F.count(F.lit(1)).alias("tries_at_drop_level"))
    return drops.join(tries, ["account_id", "chapter_id", "level_id"], "inner")


def join_date_bounded(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners' attempts dated on or before their last active day: an equi-join with a residual date bound."""
    churners = co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    return pr.attempts_up_to_last_day(t.attempts, churners).select("account_id", "attempt_id", "attempt_ts", "last_active_day")


# --- aggregates ----------------------------------------------------------------------


def agg_count(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per account: fragments, and fragments with a known end."""
    return t.sessions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fragments"), F.count("session_end_ts").alias("ended_fragments")
    )


def agg_count_distinct(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level: distinct accounts that tried it."""
    return t.attempts.groupBy("chapter_id", "level_id").agg(F.count_distinct("account_id").alias("players"))


def agg_conditional_distinct(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level: distinct accounts with at least one win there."""
    won = F.when(F.col("attempt_result") == F.lit(cfg.win_result), F.col("account_id"))
    return t.attempts.groupBy("chapter_id", "level_id").agg(F.count_distinct(won).alias("winners"))


def agg_conditional_count(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per start day: fragments, and fragments with at least one crash."""
    return t.sessions.groupBy(calendar_day("session_start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("fragments"), F.count_if(F.col("crash_count") > 0).alias("crash_fragments")
    )


def agg_sum(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per chapter: revives used (NULL when no attempt has a known count)."""
    return t.attempts.groupBy("chapter_id").agg(F.sum("revive_count").alias("revives"))


def agg_avg(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per end reason (NULL for open versions): mean stored duration, ignoring NULL durations."""
    return t.sessions.groupBy("end_reason").agg(F.avg("session_duration_sec").alias("avg_duration_sec"))


def agg_max(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per account: the latest day with a stage attempt."""
    return t.attempts.groupBy("account_id").agg(F.max(calendar_day("attempt_ts")).alias("last_attempt_day"))


def agg_conditional_rate(t: GameTables, cfg: Settings = DEFAULT, n: int = 3) -> DataFrame:
    """Per cohort day up to ``as_of``: percentage retained at day ``n`` among accounts old enough to tell; NULL when none is."""
    cohorts = co.assign_cohorts(t.accounts, None, cfg.login_upper)
    life = co.account_lifespan(cohorts, co.last_activity(t.sessions), cfg.with_(horizons=(n,)))
    eligible = F.col("first_login_day") <= F.date_sub(F.lit(cfg.as_of), n)
    rate = F.avg(F.when(eligible, F.col(f"retained_d{n}").cast("int"))) * F.lit(100.0)
    return life.groupBy("first_login_day").agg(rate.alias(f"d{n}_pct"))


def agg_two_level(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per day index 0..max_day_idx: launch accounts active that day and their mean fragments (active days only)."""
    cohorts = co.launch_cohorts(t.accounts, cfg).select("account_id", "first_login_day")
    active = t.sessions.groupBy("account_id", calendar_day("session_start_ts").alias("day")).agg(F.count(F.lit(1)).alias("fragments"))
    per_day = active.join(cohorts, "account_id").withColumn("day_idx", day_diff("first_login_day", "day"))
    per_day = per_day.where(F.col("day_idx").between(0, cfg.max_day_idx))
    return per_day.groupBy("day_idx").agg(F.count(F.lit(1)).alias("active_accounts"), F.avg("fragments").alias("avg_fragments"))


# --- windows -------------------------------------------------------------------------


def window_first_row(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each account's earliest fragment (by start, then id) and its user."""
    return co.first_session(t.sessions)


def window_last_row(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each account's latest attempt (by time, then id); a struct maximum, combined map-side."""
    last = t.attempts.groupBy("account_id").agg(
        F.max(F.struct("attempt_ts", "attempt_id", "chapter_id", "level_id", "attempt_result")).alias("a")
    )
    return last.select("account_id", *[F.col("a." + c).alias(c) for c in ("attempt_id", "attempt_ts", "chapter_id", "level_id", "attempt_result")])


def window_lag(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment with the end reason and end time of the account's previous fragment."""
    out = sequence.neighbours(split_by_start(t.sessions, cfg), "account_id", ORDER, BUCKET, prev=["end_reason", "session_end_ts"])
    return out.select("session_id", "account_id", "prev_end_reason", "prev_session_end_ts")


def window_lead(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment with the start and stored duration of the account's next fragment."""
    out = sequence.neighbours(
        split_by_start(t.sessions, cfg), "account_id", ORDER, BUCKET, next=["session_start_ts", "session_duration_sec"]
    )
    return out.select("session_id", "account_id", "next_session_start_ts", "next_session_duration_sec")


def window_share_of_group(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per launch cohort and payer segment: accounts, and their percentage of the cohort."""
    cohorts = co.launch_cohorts(t.accounts, cfg).withColumn("user_type", payer_label("is_paying_user_flag"))
    counts = cohorts.groupBy("first_login_day", "user_type").agg(F.count(F.lit(1)).alias("accounts"))
    share = F.col("accounts").cast("double") * F.lit(100.0) / F.sum("accounts").over(Window.partitionBy("first_login_day"))
    return counts.withColumn("pct_of_cohort", share)


# --- sorts and reshapes ----------------------------------------------------------------


def sort_ascending(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Accounts per first-login day, earliest first, unknown first login last."""
    counts = t.accounts.groupBy(calendar_day("first_login_date").alias("cohort_date")).agg(F.count(F.lit(1)).alias("accounts"))
    return counts.orderBy(F.asc_nulls_last("cohort_date"))


def sort_descending(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Levels by attempts, most tried first (ties by chapter and level)."""
    counts = t.attempts.groupBy("chapter_id", "level_id").agg(F.count(F.lit(1)).alias("total_attempts"))
    return counts.orderBy(F.desc_nulls_last("total_attempts"), "chapter_id", "level_id")


def pivot_attempt_bins(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners per gate level and bin of tries, one column per bin, 0 when empty (a pivot with its labels given)."""
    churners = co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    binned = pr.bin_attempts(pr.gate_attempt_counts(t.attempts, churners, cfg), cfg)
    labels = [label for _, _, label in cfg.attempt_bins] + [cfg.overflow_bin]
    wide = binned.groupBy("chapter_id", "level_id").pivot("attempt_bin", labels).agg(F.count_distinct("account_id"))
    wide = wide.fillna(0, subset=labels)
    return wide.select("chapter_id", "level_id", *[F.col(f"`{lb}`").alias(an.GATE_BIN_COLUMNS.get(lb, lb)) for lb in labels])


# --- scalar expressions ----------------------------------------------------------------


def cast_to_date(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment's start and end calendar days."""
    return t.sessions.select("session_id", calendar_day("session_start_ts").alias("start_day"), calendar_day("session_end_ts").alias("end_day"))


def date_diff_days(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Launch accounts with a session: signed calendar days from first login to last activity."""
    cohorts = co.launch_cohorts(t.accounts, cfg)
    joined = cohorts.join(co.last_activity(t.sessions), "account_id")
    return joined.select("account_id", day_diff("first_login_day", "last_active_day").alias("span_days"))


def date_shift(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Launch accounts: the day their horizon is reached, and whether it is reached by ``as_of``."""
    cohorts = co.launch_cohorts(t.accounts, cfg)
    return cohorts.select(
        "account_id",
        F.date_add("first_login_day", cfg.horizon).alias("horizon_day"),
        (F.col("first_login_day") <= F.date_sub(F.lit(cfg.as_of), cfg.horizon)).alias("mature"),
    )


def epoch_gap_seconds(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Finished fragments: stored duration against the exact seconds between start and end."""
    done = t.sessions.where(F.col("session_end_ts").isNotNull())
    return done.select(
        "session_id", "session_duration_sec", gap_seconds("session_start_ts", "session_end_ts").cast("double").alias("measured_sec")
    )


def case_when(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment's length band; NULL when its duration is unknown (a CASE with no ELSE)."""
    d = F.col("session_duration_sec")
    band = F.when(d < 300, "short").when(d < 1800, "medium").when(d >= 1800, "long")
    return t.sessions.select("session_id", "session_duration_sec", band.alias("length_band"))


def null_handling(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment's crashes with unknown as 0, and whether its end is known."""
    return t.sessions.select(
        "session_id", F.coalesce(F.col("crash_count"), F.lit(0)).alias("crashes"), F.col("session_end_ts").isNotNull().alias("finished")
    )


def safe_divide_rate(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Each fragment's crashes per hour played; NULL for a zero or unknown duration."""
    rate = safe_divide(F.col("crash_count").cast("double") * F.lit(3600.0), F.col("session_duration_sec"))
    return t.sessions.select("session_id", rate.alias("crashes_per_hour"))


def bool_to_int(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Launch accounts: the paying flag and the day-7 retention flag as 1, 0 or NULL."""
    life = co.account_lifespan(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    return life.select(
        "account_id", F.col("is_paying_user_flag").cast("int").alias("payer_int"), F.col("retained_d7").cast("int").alias("retained_d7_int")
    )


def arithmetic(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per account: fragments, minutes played (seconds / 60) and minutes per fragment."""
    per = t.sessions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fragments"), F.sum("session_duration_sec").alias("seconds")
    )
    minutes = F.col("seconds") / F.lit(60.0)
    return per.select("account_id", "fragments", minutes.alias("minutes"), (minutes / F.col("fragments")).alias("minutes_per_fragment"))


def _per_tier_crashes(t: GameTables) -> DataFrame:
    """Per device tier: fragments, fragments with a known crash count, crashes and fragments with a crash.

    Fragments are first reduced to one row per user (combined map-side), so
    the join with the user table meets one row per device however many
    sessions it played.
    """
    per_user = t.sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("crash_count").alias("n_known"),
        F.sum("crash_count").alias("crashes"),
        F.count_if(F.col("crash_count") > 0).alias("n_crashed"),
    )
    return per_user.join(t.users.select("user_id", "device_tier"), "user_id").groupBy("device_tier").agg(
        F.sum("n").alias("n"), F.sum("n_known").alias("n_known"), F.sum("crashes").alias("crashes"), F.sum("n_crashed").alias("n_crashed")
    )


def round_metric(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per device tier: mean crashes per fragment rounded to 1, 2 and 4 digits, half away from zero."""
    mean = safe_divide(F.col("crashes"), F.col("n_known"))
    return _per_tier_crashes(t).select("device_tier", *[round_half_away(mean, d).alias(f"avg_crash_r{d}") for d in (1, 2, 4)])


def cast_for_report(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """The cohort retention table with the cohort day as a timestamp and the size as text, as a chart axis wants them."""
    return an.cohort_retention(t, cfg).select(
        F.col("cohort_date").cast("timestamp_ntz").alias("cohort_ts"),
        F.col("cohort_size").cast("string").alias("cohort_size_label"),
        "d7_retention_pct",
    )


def format_metric_label(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per device tier: the share of fragments with a crash as a label such as ``5.3%``."""
    pct = percent(F.col("n_crashed"), F.col("n"))
    return _per_tier_crashes(t).select("device_tier", format_fixed(round_half_away(pct, 1), 1, "%").alias("crash_label"))
