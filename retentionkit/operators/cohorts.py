"""Cohorts, last activity, lifespan, churners, outcome labels, first touch, payer segment.

Every function takes curated frames (one current version per session) and
returns a lazy DataFrame keyed by ``account_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, day_diff, ntz, payer_label


def assign_cohorts(accounts: DataFrame, start=None, end=None) -> DataFrame:
    """Accounts with ``start <= first_login_date < end`` and their cohort day.

    ``start`` may be ``None`` (no lower bound).  The bounds are wall-clock
    literals, so the range reaches the Parquet scan as pushed filters.
    """
    cond = F.col("first_login_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("first_login_date") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("first_login_date") < ntz(end))
    return accounts.where(cond).select(
        "account_id",
        calendar_day("first_login_date").alias("first_login_day"),
        "is_paying_user_flag",
    )


def launch_cohorts(accounts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Accounts of the configured launch window."""
    return assign_cohorts(accounts, cfg.cohort_start, cfg.cohort_end)


def last_activity(sessions: DataFrame) -> DataFrame:
    """Latest calendar date on which each account started a session fragment."""
    return sessions.groupBy("account_id").agg(F.max(calendar_day("session_start_ts")).alias("last_active_day"))


def account_lifespan(cohorts: DataFrame, last: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Days from first login to last activity (0 without sessions) and retained-at-N flags."""
    joined = cohorts.join(last, "account_id", "left")
    active = day_diff("first_login_day", F.coalesce(F.col("last_active_day"), F.col("first_login_day")))
    out = joined.withColumn("active_days", active)
    for n in cfg.horizons:
        out = out.withColumn(f"retained_d{n}", F.col("active_days") >= F.lit(n))
    return out


def _mature(cfg: Settings):
    return F.col("first_login_day") <= F.lit(cfg.mature_until)


def churned_accounts(cohorts: DataFrame, last: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Mature cohort accounts with a session whose last activity precedes day ``horizon``.

    An inner join: accounts without any session are not churners.
    """
    joined = cohorts.where(_mature(cfg)).join(last, "account_id", "inner")
    churners = joined.where(F.col("last_active_day") < F.date_add("first_login_day", cfg.horizon))
    return churners.select(
        "account_id",
        "first_login_day",
        "last_active_day",
        day_diff("first_login_day", "last_active_day").alias("last_active_dayidx"),
        "is_paying_user_flag",
    )


def label_outcome(cohorts: DataFrame, last: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """'retained' or 'churned' for every mature cohort account; no session means churned."""
    life = account_lifespan(cohorts.where(_mature(cfg)), last, cfg)
    outcome = F.when(F.col("active_days") >= F.lit(cfg.horizon), F.lit("retained")).otherwise(F.lit("churned"))
    return life.select("account_id", "first_login_day", outcome.alias("outcome"), "is_paying_user_flag", "last_active_day")


def first_session(sessions: DataFrame) -> DataFrame:
    """Each account's earliest session (by start, then session_id) and its user.

    A ``min`` of a struct: map-side pre-aggregated, so a very active account is
    reduced before the shuffle instead of sorted in one task.
    """
    first = sessions.groupBy("account_id").agg(
        F.min(F.struct("session_start_ts", "session_id", "user_id")).alias("f")
    )
    return first.select(
        "account_id",
        F.col("f.session_id").alias("first_session_id"),
        F.col("f.user_id").alias("user_id"),
        F.col("f.session_start_ts").alias("first_session_start"),
    )


def first_touch_attribution(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Channel and campaign of the device on each account's earliest session.

    Ranks before joining: an account whose first user is NULL or unknown gets
    no row (no fallback to a later session).
    """
    first = first_session(sessions).select("account_id", "user_id")
    return first.join(users.select("user_id", "channel", "campaign_id", "device_tier"), "user_id", "inner").select(
        "account_id", "user_id", "channel", "campaign_id", "device_tier"
    )


def payer_segment(accounts: DataFrame) -> DataFrame:
    """``user_type`` 'payer' when the paying flag is true, otherwise 'f2p' (NULL too)."""
    return accounts.select("account_id", "is_paying_user_flag", payer_label("is_paying_user_flag").alias("user_type"))
