"""The retention diagnosis: eleven analyses, plus stitched-session variants.

Each analysis takes a :class:`~retentionkit.sources.tables.GameTables` bundle
(curated sessions and attempts) and a :class:`~retentionkit.config.Settings`
object and returns a lazy DataFrame with a fixed schema.  Nothing is
collected; sorting is applied only where the report's order is part of its
meaning (callers that write results may drop it).

The diagnosis runs in five steps: confirm the fall in day-7 retention
(``cohort_retention``), rule out crashes (``crash_rate_by_cohort_tier``) and
acquisition (``retention_by_campaign``), find when and where players leave
(``churn_day_distribution``, ``pre_churn_session_frequency``,
``drop_off_by_chapter``, ``level_win_rates``, ``gate_attempt_distribution``),
and cross-check by segment (``retention_by_payer``, ``revive_usage_by_payer``,
``engagement_by_outcome``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, day_diff, payer_label, percent, round_half_away, safe_divide
from retentionkit.operators import cohorts as co
from retentionkit.operators import progression as pr
from retentionkit.operators import sessions as se
from retentionkit.sources.tables import GameTables


def _churners(t: GameTables, cfg: Settings) -> DataFrame:
    return co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)


def churner_levels(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per churner and level it tried: kept ones if ``t`` has them, see :class:`KeptLevels`."""
    if isinstance(t, KeptLevels):
        return t.churner_levels(cfg)
    return pr.churner_levels(t.attempts, _churners(t, cfg), cfg)


class KeptLevels:
    """Tables for a run of several analyses, which sum up the attempts of churners once between them.

    The sums are written under ``folder``, a new one for each run, when an analysis first needs them.
    """

    def __init__(self, tables: GameTables, folder: str):
        self._tables, self._folder, self._kept = tables, folder, {}

    def __getattr__(self, name: str):
        return getattr(self._tables, name)

    def churner_levels(self, cfg: Settings) -> DataFrame:
        cfg = cfg.with_(chapter=None)  # the sums are of all chapters
        if cfg not in self._kept:
            path = os.path.join(self._folder, f"churner-levels-{len(self._kept)}")
            levels = churner_levels(self._tables, cfg)
            levels.write.parquet(path)
            self._kept[cfg] = levels.sparkSession.read.schema(levels.schema).parquet(path)
        return self._kept[cfg]


def _chapter(t: GameTables, cfg: Settings) -> int:
    if cfg.chapter is not None:
        return cfg.chapter
    raise ValueError("Settings.chapter is None: use chapter_from_bottleneck() to resolve it first")


def cohort_retention(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Day-``horizon`` rolling retention of every mature daily login cohort."""
    acc = co.assign_cohorts(t.accounts, None, cfg.login_upper).where(F.col("first_login_day") <= F.lit(cfg.mature_until))
    life = co.account_lifespan(acc, co.last_activity(t.sessions), cfg.with_(horizons=(cfg.horizon,)))
    retained = F.col(f"retained_d{cfg.horizon}")
    out = life.groupBy(F.col("first_login_day").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if(retained).alias("retained_d7")
    )
    out = out.withColumn("d7_retention_pct", round_half_away(percent(F.col("retained_d7"), F.col("cohort_size")), 2))
    return out.orderBy("cohort_date")


def _crash_report(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    joined = sessions.join(
        accounts.select("account_id", calendar_day("first_login_date").alias("cohort_date")), "account_id", "inner"
    )
    out = joined.groupBy("cohort_date", "device_tier").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.avg("crash_count").alias("avg_crash"),
        F.count_if(F.col("crash_count") > 0).alias("crash_sessions"),
    )
    return out.select(
        "cohort_date",
        "device_tier",
        "total_sessions",
        round_half_away(F.col("avg_crash"), 4).alias("avg_crash_per_session"),
        round_half_away(percent(F.col("crash_sessions"), F.col("total_sessions")), 2).alias("crash_session_rate_pct"),
    ).orderBy(F.col("cohort_date").asc_nulls_last(), F.col("device_tier").asc_nulls_last())


def crash_rate_by_cohort_tier(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Crash diagnostics per cohort and device tier over cleaned session rows (all cohorts).

    Sessions join users *before* cleaning, so a fragment with an unknown user
    also changes its neighbours' predecessors, as the default rule defines it.
    """
    if cfg.session_mode == "stitched":
        return crash_rate_by_cohort_tier_stitched(t, cfg)
    joined = t.sessions.join(t.users.select("user_id", "device_tier"), "user_id", "inner")
    cleaned = se.clean_sessions(joined, cfg, keep_columns=["session_id", "account_id", "crash_count", "device_tier"])
    return _crash_report(cleaned, t.accounts)


def crash_rate_by_cohort_tier_stitched(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Crash diagnostics per cohort and tier over stitched real sessions."""
    stitched = se.stitch_sessions(t.linked_sessions(cfg), cfg)
    joined = stitched.join(t.users.select("user_id", "device_tier"), "user_id", "inner")
    return _crash_report(joined.select("session_id", "account_id", "crash_count", "device_tier"), t.accounts)


def retention_by_campaign(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Day-1/3/7 retention of launch-week accounts by first-touch channel and campaign.

    Day-N needs ``N`` days of data: an account whose first login is fewer
    than N days before ``as_of`` leaves the day-N denominator (day 1 is not
    guarded).
    """
    cohorts = co.launch_cohorts(t.accounts, cfg)
    life = co.account_lifespan(cohorts, co.last_activity(t.sessions), cfg)
    touch = co.first_touch_attribution(t.sessions, t.users).select("account_id", "channel", "campaign_id")
    joined = life.join(touch, "account_id", "left")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for n in cfg.horizons:
        flag = F.col(f"retained_d{n}").cast("int")
        if n > 1:
            eligible = day_diff("first_login_day", F.lit(cfg.as_of)) >= F.lit(n)
            flag = F.when(eligible, flag)
        aggs.append(round_half_away(F.avg(flag) * F.lit(100.0), 1).alias(f"d{n}_pct"))
    out = joined.groupBy("channel", "campaign_id").agg(*aggs)
    return out.orderBy(
        F.col("cohort_size").desc(), F.col("channel").asc_nulls_last(), F.col("campaign_id").asc_nulls_last()
    )


def churn_day_distribution(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners per cohort and last active day index, with their share of the cohort's churners."""
    counts = _churners(t, cfg).groupBy("first_login_day", "last_active_dayidx").agg(
        F.count(F.lit(1)).alias("churned_accounts")
    )
    # One row per (cohort, day index): the window holds a handful of rows per cohort.
    total = F.sum("churned_accounts").over(Window.partitionBy("first_login_day"))
    out = counts.withColumn("pct_of_churned", round_half_away(percent(F.col("churned_accounts"), total), 1))
    return out.orderBy("first_login_day", "last_active_dayidx")


def _session_frequency(daily: DataFrame) -> DataFrame:
    out = daily.groupBy("day_idx").agg(F.count(F.lit(1)).alias("active_accounts"), F.avg("sessions").alias("avg_s"))
    return out.select(
        F.col("day_idx").cast("int").alias("day_idx"),
        "active_accounts",
        round_half_away(F.col("avg_s"), 2).alias("avg_sessions_per_user"),
    ).orderBy("day_idx")


def pre_churn_session_frequency(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners active on each day index 0..6 and their mean cleaned sessions that day."""
    if cfg.session_mode == "stitched":
        return pre_churn_session_frequency_stitched(t, cfg)
    daily = se.daily_activity(se.clean_sessions(t.linked_sessions(cfg), cfg), _churners(t, cfg), cfg, seconds_col="session_duration_sec")
    return _session_frequency(daily)


def pre_churn_session_frequency_stitched(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners active on each day index 0..6 and their mean stitched sessions that day."""
    daily = se.daily_activity(se.stitch_sessions(t.linked_sessions(cfg), cfg), _churners(t, cfg), cfg, seconds_col="session_duration_sec")
    return _session_frequency(daily)


def drop_off_by_chapter(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners whose final attempt before leaving is in each chapter (0 for tried-only chapters)."""
    out = pr.chapter_drops(churner_levels(t, cfg))
    return out.orderBy(F.col("drop_user_count").desc(), F.col("chapter_id").asc())


def chapter_from_bottleneck(t: GameTables, cfg: Settings = DEFAULT) -> Settings:
    """Settings whose ``chapter`` is the bottleneck chapter when it was left as ``None``.

    Runs one small job (the one-row bottleneck result) to fix a parameter of
    later analyses, the way an analyst reads it off the drop-off chart.
    """
    if cfg.chapter is not None:
        return cfg
    row = pr.bottleneck_chapter(drop_off_by_chapter(t, cfg)).first()
    return cfg.with_(chapter=None if row is None else int(row["chapter_id"]))


def level_win_rates(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level of the chapter: churners ending there, churners' win rate, and win share at drop.

    Final attempts are ranked over all chapters before the chapter is chosen.
    """
    levels = pr.with_final(churner_levels(t, cfg))
    per_level = pr.in_chapter(levels, cfg).groupBy("level_id").agg(
        F.sum("attempts").alias("total_attempts"),
        F.sum("wins").alias("total_wins"),
        F.count_if("is_final").alias("drops"),
        F.count_if(F.col("is_final") & pr.won_last(cfg)).alias("drop_wins"),
    )
    return per_level.select(
        "level_id",
        F.col("drops").alias("actual_drop_user_count"),
        percent(F.col("total_wins"), F.col("total_attempts")).alias("attempt_winrate"),
        percent(F.col("drop_wins"), F.col("drops")).alias("user_winrate_at_drop_point"),
    ).orderBy("level_id")


GATE_BIN_COLUMNS = {"1": "1_attempt", "2-3": "2_3_attempts", "4-5": "4_5_attempts", "6-9": "6_9_attempts", "10+": "10+_attempts"}


def gate_attempt_distribution(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per gate level of the chapter: churners, split by how often they tried it.

    The gate is the last level tried *within the chapter*, so churners who went
    on to another chapter are included.  Rows are already one per account, so
    each bin is a conditional count (no distinct aggregate).
    """
    binned = pr.bin_attempts(pr.gates(churner_levels(t, cfg), cfg), cfg)
    labels = [label for _, _, label in cfg.attempt_bins] + [cfg.overflow_bin]
    aggs = [F.count(F.lit(1)).alias("total_drop_users")]
    for label in labels:
        aggs.append(F.count_if(F.col("attempt_bin") == F.lit(label)).alias(GATE_BIN_COLUMNS.get(label, label)))
    return binned.groupBy("chapter_id", "level_id").agg(*aggs).orderBy("chapter_id", "level_id")


def retention_by_payer(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Day-7 retention of launch-week accounts, payers against free-to-play (no maturity filter)."""
    life = co.account_lifespan(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg.with_(horizons=(cfg.horizon,)))
    out = life.groupBy(payer_label("is_paying_user_flag").alias("user_type")).agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(F.col(f"retained_d{cfg.horizon}")).alias("retained_d7"),
    )
    pct = safe_divide(F.col("retained_d7"), F.col("total_accounts")) * F.lit(100.0)
    return out.withColumn("d7_retention_pct", round_half_away(pct, 1)).orderBy("user_type")


def revive_usage_by_payer(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Churners' revive use in the chapter, payers against free-to-play (no date cutoff)."""
    levels = pr.in_chapter(churner_levels(t, cfg), cfg)
    per_account = levels.groupBy("account_id", payer_label("is_paying_user_flag").alias("user_type")).agg(
        *[F.sum(c).alias(c) for c in ("attempts_ever", "revives", "known_revives", "revived")]
    )
    out = per_account.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("attempts_ever").alias("total_attempts"),
        F.sum("revives").alias("sum_rev"),
        F.sum("known_revives").alias("known"),
        F.sum("revived").alias("revived"),
    ).withColumn("avg_rev", safe_divide(F.col("sum_rev"), F.col("known"))).withColumn(
        "share_rev", safe_divide(F.col("revived"), F.col("known"))
    )
    return out.select(
        "user_type",
        "accounts",
        "total_attempts",
        round_half_away(F.col("avg_rev"), 2).alias("avg_revive_per_attempt"),
        round_half_away(safe_divide(F.col("sum_rev"), F.col("accounts")), 2).alias("total_revive_per_user"),
        round_half_away(F.col("share_rev") * F.lit(100.0), 1).alias("attempts_with_revive_pct"),
    ).orderBy("user_type")


def _free_player_outcomes(t: GameTables, cfg: Settings) -> DataFrame:
    free = co.launch_cohorts(t.accounts, cfg).where(F.col("is_paying_user_flag") == F.lit(False))
    return co.label_outcome(free, co.last_activity(t.sessions), cfg).select("account_id", "first_login_day", "outcome")


def _engagement(daily: DataFrame) -> DataFrame:
    out = daily.groupBy("outcome", "day_idx").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.avg("sessions").alias("avg_s"),
        F.avg("seconds").alias("avg_sec"),
    )
    return out.select(
        "outcome",
        F.col("day_idx").cast("int").alias("day_idx"),
        "active_accounts",
        round_half_away(F.col("avg_s"), 2).alias("avg_sessions_per_day"),
        round_half_away(F.col("avg_sec") / F.lit(60.0), 1).alias("avg_total_playtime_min"),
    ).orderBy("outcome", "day_idx")


def engagement_by_outcome(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily engagement (D0..D6) of free players later retained against those who churned.

    Uses the default cleaning rule and its duration merge.  Players whose
    paying flag is unknown are left out.
    """
    if cfg.session_mode == "stitched":
        return engagement_by_outcome_stitched(t, cfg)
    adjusted = se.adjust_session_duration(t.linked_sessions(cfg), cfg)
    return _engagement(se.daily_activity(adjusted, _free_player_outcomes(t, cfg), cfg, seconds_col="adj_duration_sec"))


def engagement_by_outcome_stitched(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily engagement of retained against churned free players on stitched real sessions."""
    stitched = se.stitch_sessions(t.linked_sessions(cfg), cfg)
    return _engagement(se.daily_activity(stitched, _free_player_outcomes(t, cfg), cfg, seconds_col="session_duration_sec"))


ANALYSES = {
    "cohort_retention": cohort_retention,
    "crash_rate_by_cohort_tier": crash_rate_by_cohort_tier,
    "retention_by_campaign": retention_by_campaign,
    "churn_day_distribution": churn_day_distribution,
    "pre_churn_session_frequency": pre_churn_session_frequency,
    "drop_off_by_chapter": drop_off_by_chapter,
    "level_win_rates": level_win_rates,
    "gate_attempt_distribution": gate_attempt_distribution,
    "retention_by_payer": retention_by_payer,
    "revive_usage_by_payer": revive_usage_by_payer,
    "engagement_by_outcome": engagement_by_outcome,
}
