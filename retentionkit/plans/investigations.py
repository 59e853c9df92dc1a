"""Follow-up questions once the diagnosis has found a fall in retention.

Which level stops players, whether a changed player mix or late data explains
the fall, where sessions end, whether a release changed the crash rate, and
which accounts distort the averages.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, gap_seconds, payer_label, percent, safe_divide
from retentionkit.operators import cohorts as co
from retentionkit.operators import progression as pr
from retentionkit.operators import sequence
from retentionkit.operators import sessions as se
from retentionkit.sources.tables import GameTables

STUCK_ATTEMPTS = 10


def bottleneck_diagnosis(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """The chapter where most churners stop, level by level: drops, wins, players stuck there and revives.

    Every chapter's levels are profiled in one pass; the chapter is then
    picked from that profile, which holds one row per level of the game.
    """
    churners = co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)
    levels = pr.churner_levels(t.attempts, churners, cfg)
    newest = F.max("newest")
    is_final = F.col("newest") == newest.over(Window.partitionBy("account_id"))
    is_stuck = F.col("newest") == newest.over(Window.partitionBy("account_id", "chapter_id"))
    payer = payer_label("is_paying_user_flag") == F.lit("payer")

    def revives_per_attempt(who):
        return safe_divide(F.sum(F.when(who, F.col("revives"))), F.sum(F.when(who, F.col("known_revives"))))

    profile = levels.withColumn("is_final", is_final).withColumn("is_stuck", is_stuck).groupBy("chapter_id", "level_id").agg(
        F.count_if("is_final").alias("drop_users"),
        F.sum("attempts").alias("attempts"),
        percent(F.sum("wins"), F.sum("attempts")).alias("win_rate_pct"),
        F.count_if("is_stuck").alias("stuck_users"),
        F.count_if(F.col("is_stuck") & (F.col("attempts_ever") >= STUCK_ATTEMPTS)).alias("stuck_users_10_plus"),
        revives_per_attempt(~payer).alias("f2p_revives_per_attempt"),
        revives_per_attempt(payer).alias("payer_revives_per_attempt"),
    ).where(F.col("attempts") > 0)
    drops = F.sum("drop_users").over(Window.partitionBy("chapter_id"))
    profile = profile.withColumn("rank", F.struct(drops.alias("drops"), (-F.col("chapter_id")).alias("first")))
    worst = F.max("rank").over(Window.partitionBy(F.lit(1)))
    return profile.withColumn("worst", worst).where(F.col("rank") == F.col("worst")).drop("rank", "worst", "attempts")


def retention_change_decomposition(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """How much of each cohort's change in day-7 retention since the first cohort is player mix, and how much behaviour.

    Per segment, ``mix_effect`` is its change of share at its mean rate and
    ``rate_effect`` its change of rate at its mean share, in percentage
    points.  Per cohort and dimension they add up to the whole change.
    """
    retained = f"retained_d{cfg.horizon}"
    life = co.account_lifespan(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg.with_(horizons=(cfg.horizon,)))
    touch = co.first_touch_attribution(t.sessions, t.users).select("account_id", "device_tier", "channel")
    accounts = life.join(touch, "account_id", "left").withColumn("user_type", payer_label("is_paying_user_flag"))
    dimensions = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("user_type", "device_tier", "channel")]
    )
    cells = accounts.select(F.col("first_login_day").alias("cohort_date"), retained, F.inline(dimensions)).groupBy(
        "cohort_date", "dimension", "segment"
    ).agg(F.count(F.lit(1)).alias("accounts"), F.count_if(retained).alias("retained"))

    first = F.lit(cfg.cohort_start.date())
    later = cells.where(F.col("cohort_date") > first)
    base = cells.where(F.col("cohort_date") == first).select(
        "dimension", "segment", F.col("accounts").alias("base_accounts"), F.col("retained").alias("base_retained")
    )
    zero = F.lit(0).cast("long")
    both = later.withColumns({"base_accounts": zero, "base_retained": zero}).unionByName(
        later.select("cohort_date", "dimension").distinct().join(base, "dimension").withColumns({"accounts": zero, "retained": zero})
    )
    sums = ("accounts", "retained", "base_accounts", "base_retained")
    both = both.groupBy("cohort_date", "dimension", "segment").agg(*[F.sum(c).alias(c) for c in sums])

    whole = Window.partitionBy("cohort_date", "dimension")
    share = safe_divide(F.col("accounts"), F.sum("accounts").over(whole))
    base_share = safe_divide(F.col("base_accounts"), F.sum("base_accounts").over(whole))
    rate = percent(F.col("retained"), F.col("accounts"))
    base_rate = percent(F.col("base_retained"), F.col("base_accounts"))
    rows = both.withColumns(
        {"share": share, "base_share": base_share, "rate": F.coalesce(rate, base_rate), "base_rate": F.coalesce(base_rate, rate)}
    ).where(F.col("base_share").isNotNull())
    return rows.select(
        "cohort_date",
        "dimension",
        "segment",
        "accounts",
        "base_accounts",
        ((F.col("share") - F.col("base_share")) * (F.col("rate") + F.col("base_rate")) / 2).alias("mix_effect"),
        ((F.col("rate") - F.col("base_rate")) * (F.col("share") + F.col("base_share")) / 2).alias("rate_effect"),
    )


def retention_as_reported(
    accounts: DataFrame, raw_sessions: DataFrame, cfg: Settings = DEFAULT, first: date = date(2026, 3, 8), last: date = date(2026, 3, 20)
) -> DataFrame:
    """Day-7 retention of each cohort as the report of each day from ``first`` to ``last`` would have shown it.

    ``retained_reported`` uses the session versions that had arrived by the
    end of the report's day; ``retained_started`` uses the final table up to
    that day.  The gap between them is late data, not player behaviour.

    A version is current from its arrival until the next version arrives.
    Those spans are reduced to distinct days per account before the join.
    """
    versions = Window.partitionBy("session_id").orderBy("ingested_at")
    spans = raw_sessions.select(
        "account_id",
        calendar_day("session_start_ts").alias("start_day"),
        calendar_day("ingested_at").alias("arrived"),
        calendar_day(F.lead("ingested_at").over(versions)).alias("replaced"),
    ).distinct()
    cohorts = co.launch_cohorts(accounts, cfg).select("account_id", F.col("first_login_day").alias("cohort_date"))
    returns = spans.join(cohorts, "account_id").where(F.col("start_day") >= F.date_add("cohort_date", cfg.horizon))

    days = F.array(*[F.lit(first + timedelta(days=i)) for i in range((last - first).days + 1)])
    day = F.col("report_date")
    current = (F.col("arrived") <= day) & (F.col("replaced").isNull() | (F.col("replaced") > day))
    started = F.col("replaced").isNull() & (F.col("start_day") <= day)
    per_account = returns.withColumn("report_date", F.explode(days)).groupBy("report_date", "cohort_date", "account_id").agg(
        F.max(current).alias("reported"), F.max(started).alias("started")
    )
    retained = per_account.groupBy("report_date", "cohort_date").agg(
        F.count_if("reported").alias("reported"), F.count_if("started").alias("started")
    )
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    reports = sizes.withColumn("report_date", F.explode(days)).where(F.date_add("cohort_date", cfg.horizon) <= day)
    out = reports.join(retained, ["report_date", "cohort_date"], "left")
    reported = F.coalesce(F.col("reported"), F.lit(0))
    return out.select(
        "report_date",
        "cohort_date",
        "cohort_size",
        reported.alias("retained_reported"),
        F.coalesce(F.col("started"), F.lit(0)).alias("retained_started"),
        percent(reported, F.col("cohort_size")).alias("reported_pct"),
    )


def session_exit_points(t: GameTables, attempt_sessions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per level and outcome of a session's last attempt: sessions ending so, and whether and when the player returns.

    Attempts are reduced to the last one per fragment before they meet the
    sessions.
    """
    last = F.max(F.struct("attempt_ts", "attempt_id", "chapter_id", "level_id", "attempt_result"))
    exits = t.attempts.join(attempt_sessions, "attempt_id").groupBy("session_id").agg(last.alias("last_attempt"))
    fragments = se.with_origin(t.linked_sessions(cfg), cfg).join(exits, "session_id", "left")
    played = se.fold_fragments(fragments, F.max("last_attempt").alias("exit"))
    played = se.split_by_start(played, cfg, t.sessions)
    played = sequence.neighbours(played, "account_id", se.ORDER, se.BUCKET, next=["session_start_ts"])
    hours_away = gap_seconds("session_end_ts", "next_session_start_ts").cast("double") / 3600
    out = played.where(F.col("exit").isNotNull()).groupBy(
        F.col("exit.chapter_id").alias("chapter_id"),
        F.col("exit.level_id").alias("level_id"),
        F.coalesce(F.col("exit.attempt_result") == F.lit(cfg.win_result), F.lit(False)).alias("exit_won"),
    ).agg(F.count(F.lit(1)).alias("exits"), F.count_if("has_next").alias("returned"), F.avg(hours_away).alias("avg_hours_away"))
    return out.select(
        "chapter_id", "level_id", "exit_won", "exits", "returned", percent(F.col("returned"), F.col("exits")).alias("return_pct"), "avg_hours_away"
    )


def crash_change_by_release(t: GameTables, session_clients: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Crash rate of the same accounts on the client build they left and the one they updated to."""
    builds = session_clients.where(F.col("client_build").isNotNull())
    per_build = se.stitch_sessions(t.linked_sessions(cfg), cfg).join(builds, "session_id").groupBy("account_id", "client_build").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("crash_count") > 0).alias("crashed")
    )
    # One row per build an account has played.
    updates = Window.partitionBy("account_id").orderBy("client_build")
    before = {f"before_{c}": F.lag(c).over(updates) for c in ("client_build", "n", "crashed")}
    changes = per_build.withColumns(before).where(F.col("before_client_build").isNotNull())
    return changes.groupBy(F.col("before_client_build").alias("from_build"), F.col("client_build").alias("to_build")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("before_n").alias("sessions_before"),
        F.sum("n").alias("sessions_after"),
        percent(F.sum("before_crashed"), F.sum("before_n")).alias("crash_pct_before"),
        percent(F.sum("crashed"), F.sum("n")).alias("crash_pct_after"),
    )


def concurrent_play_audit(t: GameTables, cfg: Settings = DEFAULT) -> DataFrame:
    """Accounts that had several real sessions open at once, such as bots and shared test accounts.

    Each session adds one at its start and takes one away at its end; the
    running total over an account's timeline is the number of open sessions.
    Each part of a timeline is first summed up by how far the total lies above
    its start, so the parts meet as a few rows.
    """
    played = se.stitch_sessions(t.linked_sessions(cfg), cfg).where(F.col("session_end_ts") > F.col("session_start_ts"))
    edges = F.array(
        F.struct(F.col("session_start_ts").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("session_end_ts").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    part = ["account_id", se.BUCKET]
    moments = se.split_by_start(played.select("account_id", F.inline(edges)), cfg, t.sessions, "at")
    # Moved by part once; all that follows up to the levels stays in place.
    moments = moments.repartition(*part).groupBy(*part, "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    timeline = Window.partitionBy(*part).orderBy("at")
    moments = moments.withColumns({"rise": F.sum("change").over(timeline), "next_at": F.lead("at").over(timeline)})
    levels = moments.groupBy(*part, "rise").agg(
        F.sum(gap_seconds("at", "next_at")).alias("seconds"),
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    parts = Window.partitionBy("account_id").orderBy(se.BUCKET)
    earlier, own = parts.rangeBetween(Window.unboundedPreceding, -1), parts.rangeBetween(0, 0)
    levels = levels.withColumns(
        {
            "before": F.coalesce(F.sum("change").over(earlier), F.lit(0)),
            # The time between two parts, on the row that has the start of the later one.
            "between": F.when(F.col("first") == F.min("first").over(own), gap_seconds(F.max("last").over(earlier), "first")),
        }
    ).withColumn("open", F.col("before") + F.col("rise"))

    def seconds(least: int) -> Column:
        inside, between = F.when(F.col("open") >= least, F.col("seconds")), F.when(F.col("before") >= least, F.col("between"))
        return F.sum(F.coalesce(inside, F.lit(0)) + F.coalesce(between, F.lit(0))).cast("double")

    out = levels.groupBy("account_id").agg(
        F.sum("started").alias("sessions"),
        F.max("open").alias("peak_sessions"),
        seconds(1).alias("played_sec"),
        seconds(2).alias("overlapped_sec"),
    )
    return out.where(F.col("peak_sessions") >= 2)
