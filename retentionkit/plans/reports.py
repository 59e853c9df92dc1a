"""Further churn and data-quality reports over the same four tables.

They complement the eleven-step diagnosis: retention triangles, daily
activity, per-account profiles, progression funnels, crash and session-length
views on stitched sessions, and audits of late and unresolvable rows.  Like
the analyses, each takes a :class:`GameTables` bundle and ``Settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, day_diff, gap_seconds, payer_label, percent, safe_divide
from retentionkit.operators import cohorts as co
from retentionkit.operators import progression as pr
from retentionkit.operators import sequence
from retentionkit.operators import sessions as se
from retentionkit.sources.schema import ATTEMPT_COLUMNS, SESSION_COLUMNS
from retentionkit.sources.tables import GameTables


def retention_matrix(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Rolling retention triangle: per cohort and day N reached, share active on day N or later.

    Accounts are first reduced to counts per (cohort, span); the triangle is
    then built from those counts, so its size is cohorts x days, independent
    of the number of accounts.
    """
    acc = t.accounts.where(F.col("first_login_date").isNotNull()).select(
        "account_id", calendar_day("first_login_date").alias("cohort_date")
    ).where(F.col("cohort_date") <= F.lit(cfg.as_of))
    life = acc.join(co.last_activity(t.sessions), "account_id", "left").withColumn(
        "span", F.coalesce(day_diff("cohort_date", "last_active_day"), F.lit(0))
    )
    spans = life.groupBy("cohort_date", "span").agg(F.count(F.lit(1)).alias("n"))
    sizes = spans.groupBy("cohort_date").agg(F.sum("n").alias("cohort_size"))
    grid = sizes.select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), day_diff("cohort_date", F.lit(cfg.as_of)))).alias("day_n"),
    )
    s = spans.alias("s")
    g = grid.alias("g")
    joined = g.join(s, (F.col("g.cohort_date") == F.col("s.cohort_date")) & (F.col("s.span") >= F.col("g.day_n")), "left")
    out = joined.groupBy(F.col("g.cohort_date").alias("cohort_date"), F.col("g.day_n").alias("day_n"), F.col("g.cohort_size").alias("cohort_size")).agg(
        F.coalesce(F.sum("s.n"), F.lit(0)).cast("long").alias("retained")
    )
    return out.select(
        "cohort_date",
        F.col("day_n").cast("int").alias("day_n"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        "retained",
        percent(F.col("retained"), F.col("cohort_size")).alias("retained_pct"),
    )


def daily_active_accounts(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily active accounts, split into first-login-day accounts and returning accounts."""
    pairs = t.sessions.select(calendar_day("session_start_ts").alias("activity_date"), "account_id").distinct()
    logins = t.accounts.select("account_id", calendar_day("first_login_date").alias("login_day"))
    joined = pairs.join(logins, "account_id", "left")
    out = joined.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("login_day") == F.col("activity_date")).alias("new_accounts"),
    )
    return out.withColumn("returning_accounts", F.col("active_accounts") - F.col("new_accounts"))


def account_profile(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """One wide row per account: cohort, segment, first touch, lifespan, play and progression.

    Every side is aggregated by ``account_id`` before the joins, so the joins
    line up on one partitioning.
    """
    base = t.accounts.select(
        "account_id",
        calendar_day("first_login_date").alias("cohort_date"),
        payer_label("is_paying_user_flag").alias("user_type"),
    )
    touch = co.first_touch_attribution(t.sessions, t.users).select("account_id", "channel", "campaign_id")
    last = co.last_activity(t.sessions)
    play = se.stitch_sessions(t.linked_sessions(cfg), cfg).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("session_duration_sec").alias("playtime_sec")
    )
    prog = t.attempts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(pr.is_win(cfg)).alias("wins"),
        F.sum("revive_count").alias("revives"),
        F.max("chapter_id").alias("max_chapter"),
    )
    j = base.join(touch, "account_id", "left").join(last, "account_id", "left")
    j = j.join(play, "account_id", "left").join(prog, "account_id", "left")
    active = F.when(F.col("cohort_date").isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(day_diff("cohort_date", "last_active_day"), F.lit(0))
    )
    return j.select(
        "account_id",
        "cohort_date",
        "user_type",
        "channel",
        "campaign_id",
        "last_active_day",
        active.alias("active_days"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("playtime_sec"), F.lit(0)).cast("long").alias("playtime_sec"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins"),
        F.coalesce(F.col("revives"), F.lit(0)).cast("long").alias("revives"),
        "max_chapter",
    )


def _stitched_with_tier(t: GameTables, cfg: Settings) -> DataFrame:
    stitched = se.stitch_sessions(t.linked_sessions(cfg), cfg)
    return stitched.join(t.users.select("user_id", "device_tier"), "user_id", "inner")


def crash_rate_by_day_tier(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily crash rate of stitched real sessions per device tier."""
    s = _stitched_with_tier(t, cfg)
    out = s.groupBy(calendar_day("session_start_ts").alias("session_date"), "device_tier").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("crash_count") > 0).alias("crash_sessions")
    )
    return out.withColumn("crash_rate_pct", percent(F.col("crash_sessions"), F.col("sessions")))


def progression_funnel(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level: accounts that tried it, accounts that ever cleared it, and the clear rate.

    Two plain aggregates (per account and level, then per level) instead of
    two distinct counts, which would multiply rows through an ``Expand``.
    """
    per_account = t.attempts.groupBy("chapter_id", "level_id", "account_id").agg(F.max(pr.is_win(cfg)).alias("cleared"))
    out = per_account.groupBy("chapter_id", "level_id").agg(
        F.count(F.lit(1)).alias("accounts_attempted"), F.count_if("cleared").alias("accounts_cleared")
    )
    return out.withColumn("clear_rate_pct", percent(F.col("accounts_cleared"), F.col("accounts_attempted")))


def session_reference_audit(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per start date: session rows with a NULL or unknown user, an unknown account, or no end."""
    users = t.users.select("user_id", F.lit(True).alias("user_known"))
    accounts = t.accounts.select("account_id", F.lit(True).alias("account_known"))
    s = t.sessions.join(users, "user_id", "left").join(accounts, "account_id", "left")
    return s.groupBy(calendar_day("session_start_ts").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("user_id").isNotNull() & F.col("user_known").isNull()).alias("unknown_user"),
        F.count_if(F.col("account_known").isNull()).alias("unknown_account"),
        F.count_if(F.col("session_end_ts").isNull()).alias("open_sessions"),
    )


def retention_by_tier_and_payer(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Day-7 retention of mature launch-week accounts by first-session device tier and payer segment."""
    cohorts = co.launch_cohorts(t.accounts, cfg).where(F.col("first_login_day") <= F.lit(cfg.mature_until))
    life = co.account_lifespan(cohorts, co.last_activity(t.sessions), cfg.with_(horizons=(cfg.horizon,)))
    first = co.first_session(t.sessions).select("account_id", "user_id")
    tiers = first.join(t.users.select("user_id", "device_tier"), "user_id", "inner").select(
        "account_id", F.col("device_tier").alias("first_tier")
    )
    j = life.join(tiers, "account_id", "left")
    out = j.groupBy("first_tier", payer_label("is_paying_user_flag").alias("user_type")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col(f"retained_d{cfg.horizon}")).alias("retained_d7")
    )
    return out.withColumn("d7_retention_pct", percent(F.col("retained_d7"), F.col("accounts")))


def revive_usage_by_level(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Revives and wins per level for payers and free players over all attempts."""
    per_account = t.attempts.groupBy("chapter_id", "level_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revive_count").alias("rev_sum"),
        F.count("revive_count").alias("rev_n"),
        F.count_if(pr.is_win(cfg)).alias("wins"),
    )
    per_account = per_account.join(co.payer_segment(t.accounts).select("account_id", "user_type"), "account_id")
    out = per_account.groupBy("chapter_id", "level_id", "user_type").agg(
        F.sum("n").alias("attempts"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("rev_sum").alias("rev_sum"),
        F.sum("rev_n").alias("rev_n"),
        F.sum("wins").alias("wins"),
    )
    return out.select(
        "chapter_id",
        "level_id",
        "user_type",
        F.col("attempts").cast("long").alias("attempts"),
        "accounts",
        safe_divide(F.col("rev_sum"), F.col("rev_n")).alias("avg_revive_per_attempt"),
        percent(F.col("wins"), F.col("attempts")).alias("win_rate_pct"),
    )


def attempts_to_first_clear(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level: tries accounts needed for their first clear, and accounts that never cleared.

    Tries are numbered within a day, and each day starts after the tries of
    the days before it.  So an account's tries at a level are spread over its
    days, and the running total sees one row a day.
    """
    keys = ["account_id", "chapter_id", "level_id"]
    in_day = Window.partitionBy(*keys, "day").orderBy("attempt_ts", "attempt_id")
    tries = t.attempts.withColumn("day", calendar_day("attempt_ts")).withColumn("nth", F.row_number().over(in_day))
    days = tries.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(pr.is_win(cfg), F.col("nth"))).alias("first_win")
    )
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("tries", F.col("first_win") + F.coalesce(earlier, F.lit(0)))
    per_account = days.groupBy(*keys).agg(F.min("tries").alias("tries"))
    return per_account.groupBy("chapter_id", "level_id").agg(
        F.count("tries").alias("accounts_cleared"),
        F.count_if(F.col("tries").isNull()).alias("accounts_never_cleared"),
        F.avg("tries").alias("avg_tries_to_clear"),
        F.max("tries").cast("long").alias("max_tries_to_clear"),
    )


def last_session_crash_by_outcome(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Share of retained and churned accounts whose last real session ended in a crash."""
    outcomes = co.label_outcome(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    last = se.stitch_sessions(t.linked_sessions(cfg), cfg).groupBy("account_id").agg(
        F.max(F.struct("session_start_ts", "session_id", "crash_count")).alias("last")
    )
    j = outcomes.select("account_id", "outcome").join(last, "account_id", "inner")
    out = j.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("last.crash_count") > 0).alias("last_session_crashed")
    )
    return out.withColumn("crash_pct", percent(F.col("last_session_crashed"), F.col("accounts")))


def cohort_playtime_by_day(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per launch-week cohort and day index 0..6: active accounts, mean stitched sessions and minutes."""
    cohorts = co.launch_cohorts(t.accounts, cfg)
    daily = se.daily_activity(se.stitch_sessions(t.linked_sessions(cfg), cfg), cohorts, cfg, seconds_col="session_duration_sec")
    out = daily.groupBy(F.col("first_login_day").alias("cohort_date"), "day_idx").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.avg("sessions").alias("avg_sessions"),
        (F.avg("seconds") / F.lit(60.0)).alias("avg_minutes"),
    )
    return out.select("cohort_date", F.col("day_idx").cast("int").alias("day_idx"), "active_accounts", "avg_sessions", "avg_minutes")


LENGTH_BANDS = (("lt_1m", 60), ("1_5m", 300), ("5_15m", 900), ("15_30m", 1800), ("30_60m", 3600))


def session_length_distribution(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Stitched real sessions per device tier in fixed length bands."""
    d = F.col("session_duration_sec")
    band = F.when(d.isNull(), F.lit("unknown"))
    for label, upper in LENGTH_BANDS:
        band = band.when(d < F.lit(upper), F.lit(label))
    band = band.otherwise(F.lit("60m_plus"))
    s = _stitched_with_tier(t, cfg)
    return s.groupBy("device_tier", band.alias("length_band")).agg(F.count(F.lit(1)).alias("sessions"))


def chapter_reach_day(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Per chapter and payer segment: launch-week accounts reaching it and on which day."""
    cohorts = co.launch_cohorts(t.accounts, cfg).select(
        "account_id", "first_login_day", payer_label("is_paying_user_flag").alias("user_type")
    )
    reach = t.attempts.groupBy("account_id", "chapter_id").agg(F.min("attempt_ts").alias("reached_at"))
    j = reach.join(cohorts, "account_id", "inner").withColumn(
        "reach_day", day_diff("first_login_day", calendar_day("reached_at"))
    )
    return j.groupBy("chapter_id", "user_type").agg(
        F.count(F.lit(1)).alias("accounts_reached"),
        F.avg("reach_day").alias("avg_reach_day"),
        F.min("reach_day").cast("int").alias("min_reach_day"),
        F.max("reach_day").cast("int").alias("max_reach_day"),
    )


def _arrival_profile(raw: DataFrame, table: str, columns: list[str], key: str, event_ts, late) -> DataFrame:
    rows = raw.select(*columns).withColumn("event_date", calendar_day(event_ts)).withColumn("is_late", late)
    whole = rows.groupBy("event_date", *columns).agg(F.count(F.lit(1)).alias("n"), F.max("is_late").alias("is_late"))
    per_key = whole.groupBy("event_date", key).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("is_late"), F.col("n")).otherwise(F.lit(0))).alias("late"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    out = per_key.groupBy("event_date").agg(
        F.sum("n").alias("raw_rows"),
        F.sum("late").alias("late_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return out.select(
        F.lit(table).alias("table_name"),
        "event_date",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("late_rows").cast("long").alias("late_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
    )


def late_arrival_report(raw_sessions: DataFrame, raw_attempts: DataFrame) -> DataFrame:
    """Per fact table and event day: raw rows, rows over a day late, repeated deliveries, keys.

    Works on the raw deliveries, before any de-duplication.  A session is late
    when it arrived more than a day after it ended (after its start if the end
    is unknown); an attempt when it arrived more than a day after it was made.
    """
    day = F.lit(86400)
    s_late = F.coalesce(gap_seconds(F.coalesce(F.col("session_end_ts"), F.col("session_start_ts")), "ingested_at") > day, F.lit(False))
    a_late = F.coalesce(gap_seconds("attempt_ts", "ingested_at") > day, F.lit(False))
    s = _arrival_profile(raw_sessions, "fact_user_sessions", SESSION_COLUMNS, "session_id", F.col("session_start_ts"), s_late)
    a = _arrival_profile(raw_attempts, "fact_stage_attempts", ATTEMPT_COLUMNS, "attempt_id", F.col("attempt_ts"), a_late)
    return s.unionByName(a)


def payer_mix_by_cohort(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Share of payers and of unknown paying flags in each daily login cohort."""
    acc = t.accounts.where(F.col("first_login_date").isNotNull())
    out = acc.groupBy(calendar_day("first_login_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_paying_user_flag")).alias("payers"),
        F.count_if(F.col("is_paying_user_flag").isNull()).alias("unknown_flag"),
    )
    return out.withColumn("payer_pct", percent(F.col("payers"), F.col("accounts")))


GAP_BANDS = "no_next unknown negative 0_1s 1_5s 5s_exact 5_60s 60s_plus".split()


def day_change_gap_profile(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Distribution of the gap from a midnight-split fragment to the account's next fragment."""
    n = sequence.neighbours(se.split_by_start(t.sessions, cfg), "account_id", se.ORDER, se.BUCKET, next=["session_start_ts"])
    n = n.where(F.col("end_reason") == F.lit(cfg.split_reason))
    gap = gap_seconds("session_end_ts", "next_session_start_ts")
    band = (
        F.when(~F.col("has_next"), F.lit("no_next"))
        .when(F.col("session_end_ts").isNull(), F.lit("unknown"))
        .when(gap < 0, F.lit("negative"))
        .when(gap < 1, F.lit("0_1s"))
        .when(gap < 5, F.lit("1_5s"))
        .when(gap == 5, F.lit("5s_exact"))
        .when(gap < 60, F.lit("5_60s"))
        .otherwise(F.lit("60s_plus"))
    )
    return n.groupBy(band.alias("gap_band")).agg(F.count(F.lit(1)).alias("fragments"))


def approx_daily_active_accounts(sketches: DataFrame) -> DataFrame:
    """Daily active accounts, read off one stored distinct-count sketch a day."""
    return sketches.select("activity_date", F.hll_sketch_estimate("accounts").alias("approx_active_accounts"))


def trailing_active_accounts(sketches: DataFrame) -> DataFrame:
    """Distinct accounts active in the 7 and in the 30 days up to each day with a session.

    Both come from merged daily sketches.  Each sketch is copied to the 30 days
    whose month it is part of, so work grows with the days, not the sessions.
    """
    days = sketches.select("activity_date")
    spread = sketches.select(F.posexplode(F.sequence("activity_date", F.date_add("activity_date", 29))).alias("back", "activity_date"), "accounts")
    spans = spread.join(days, "activity_date", "left_semi").groupBy("activity_date").agg(
        F.hll_union_agg(F.when(F.col("back") < 7, F.col("accounts"))).alias("week"), F.hll_union_agg("accounts").alias("month")
    )
    return spans.select("activity_date", F.hll_sketch_estimate("week").alias("weekly_accounts"), F.hll_sketch_estimate("month").alias("monthly_accounts"))


def approx_session_duration_quantiles(t: GameTables, cfg: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of stitched session length per device tier.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / ``accuracy``, and every result is a data value.
    """
    s = _stitched_with_tier(t, cfg).where(F.col("session_duration_sec").isNotNull())
    q = F.percentile_approx("session_duration_sec", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("device_tier").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select(
        "device_tier",
        "sessions",
        F.col("q")[0].cast("long").alias("p50_sec"),
        F.col("q")[1].cast("long").alias("p90_sec"),
        F.col("q")[2].cast("long").alias("p99_sec"),
    )
