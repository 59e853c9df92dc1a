"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

These are the entry points a scheduler calls.  Each reads the raw tables
(``dim_accounts``, ``dim_users``, ``fact_user_sessions``,
``fact_stage_attempts``) from ``tables_dir``, curates them lazily and returns
the job's result as a DataFrame.  Jobs that maintain tables write them under
the session's work folder (see :func:`retentionkit.spark.work_dir`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT
from retentionkit.models import churn as ch
from retentionkit.models import ratings as ra
from retentionkit.models import win_probability as wp
from retentionkit.operators import cohorts as co
from retentionkit.operators import progression as pr
from retentionkit.operators import reshape as rs
from retentionkit.operators import sessions as se
from retentionkit.plans import analyses as an
from retentionkit.plans import blocks as bl
from retentionkit.plans import catalog
from retentionkit.plans import investigations as iv
from retentionkit.plans import reports as rp
from retentionkit.plans import sql_catalog
from retentionkit.sources import loaders, upsert
from retentionkit.sources.curated import CuratedTables
from retentionkit.sources.tables import scan_table, table_path
from retentionkit.spark import job_dir, source_key
from retentionkit.streaming import jobs as sj


def _tables(spark: SparkSession, tables_dir: str) -> CuratedTables:
    return CuratedTables(spark, tables_dir, os.path.join(job_dir(spark, "curated"), source_key(tables_dir)))


def _run(fn, spark: SparkSession, tables_dir: str, cfg=DEFAULT) -> DataFrame:
    return fn(_tables(spark, tables_dir), cfg)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.cohort_retention, spark, tables_dir)


def crash_rate_by_cohort_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.crash_rate_by_cohort_tier, spark, tables_dir)


def crash_rate_by_cohort_tier_stitched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.crash_rate_by_cohort_tier_stitched, spark, tables_dir)


def retention_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.retention_by_campaign, spark, tables_dir)


def churn_day_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.churn_day_distribution, spark, tables_dir)


def pre_churn_session_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.pre_churn_session_frequency, spark, tables_dir)


def pre_churn_session_frequency_stitched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.pre_churn_session_frequency_stitched, spark, tables_dir)


def drop_off_by_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.drop_off_by_chapter, spark, tables_dir)


def level_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.level_win_rates, spark, tables_dir)


def gate_attempt_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.gate_attempt_distribution, spark, tables_dir)


def retention_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.retention_by_payer, spark, tables_dir)


def revive_usage_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.revive_usage_by_payer, spark, tables_dir)


def engagement_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.engagement_by_outcome, spark, tables_dir)


def engagement_by_outcome_stitched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(an.engagement_by_outcome_stitched, spark, tables_dir)


# Building blocks of the analyses, each runnable on its own.


def _churners(t, cfg=DEFAULT):
    return co.churned_accounts(co.launch_cohorts(t.accounts, cfg), co.last_activity(t.sessions), cfg)


def assign_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.launch_cohorts(_tables(spark, tables_dir).accounts, DEFAULT)


def last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.last_activity(_tables(spark, tables_dir).sessions)


def account_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    life = co.account_lifespan(co.launch_cohorts(t.accounts, DEFAULT), co.last_activity(t.sessions), DEFAULT)
    return life.select("account_id", "first_login_day", "last_active_day", "active_days", "retained_d1", "retained_d3", "retained_d7")


def churned_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _churners(_tables(spark, tables_dir))


def label_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = co.label_outcome(co.launch_cohorts(t.accounts, DEFAULT), co.last_activity(t.sessions), DEFAULT)
    return out.select("account_id", "first_login_day", "outcome")


def first_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return co.first_touch_attribution(t.sessions, t.users).select("account_id", "user_id", "channel", "campaign_id")


def payer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.payer_segment(_tables(spark, tables_dir).accounts)


def clean_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.clean_sessions(_tables(spark, tables_dir).sessions, DEFAULT)


def adjust_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = se.adjust_session_duration(_tables(spark, tables_dir).sessions, DEFAULT)
    return out.select(
        "session_id", "account_id", "session_start_ts", "session_end_ts", "session_duration_sec", "end_reason", "adj_duration_sec"
    )


def stitch_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.stitch_sessions(_tables(spark, tables_dir).sessions, DEFAULT)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cohorts = co.launch_cohorts(t.accounts, DEFAULT)
    daily = se.daily_activity(se.adjust_session_duration(t.sessions, DEFAULT), cohorts, DEFAULT)
    return daily.select("account_id", F.col("day_idx").cast("int").alias("day_idx"), "sessions", "seconds")


def attempts_before_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pr.attempts_before_drop(t.attempts, _churners(t), DEFAULT)


def drop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pr.drop_points(t.attempts, _churners(t), DEFAULT)


def level_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.level_attempt_stats(_tables(spark, tables_dir).attempts, DEFAULT)


def gate_attempt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pr.gate_attempt_counts(t.attempts, _churners(t), DEFAULT)


def bin_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pr.bin_attempts(pr.gate_attempt_counts(t.attempts, _churners(t), DEFAULT), DEFAULT)


def bottleneck_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.bottleneck_chapter(an.drop_off_by_chapter(_tables(spark, tables_dir), DEFAULT))


# Chart-ready reshapes.


def top_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.top_campaigns(an.retention_by_campaign(_tables(spark, tables_dir), DEFAULT), DEFAULT)


def unpivot_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.unpivot_retention(top_campaigns(spark, tables_dir), DEFAULT)


def campaign_retention_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.campaign_retention_means(unpivot_retention(spark, tables_dir))


def churn_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.churn_day_totals(an.churn_day_distribution(_tables(spark, tables_dir), DEFAULT))


def format_metric_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rs.format_metric_labels(an.retention_by_payer(t, DEFAULT), an.revive_usage_by_payer(t, DEFAULT))


def chapter_drop_off_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.chapter_drop_off_report(an.drop_off_by_chapter(_tables(spark, tables_dir), DEFAULT))


def attempt_bin_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    dist = an.gate_attempt_distribution(_tables(spark, tables_dir), DEFAULT)
    return rs.attempt_bin_shares(dist, list(an.GATE_BIN_COLUMNS.values()))


# Further reports.


def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_tables(spark, tables_dir), DEFAULT)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


retention_matrix = _report(rp.retention_matrix)
daily_active_accounts = _report(rp.daily_active_accounts)
account_profile = _report(rp.account_profile)
crash_rate_by_day_tier = _report(rp.crash_rate_by_day_tier)
progression_funnel = _report(rp.progression_funnel)
session_reference_audit = _report(rp.session_reference_audit)
retention_by_tier_and_payer = _report(rp.retention_by_tier_and_payer)
revive_usage_by_level = _report(rp.revive_usage_by_level)
attempts_to_first_clear = _report(rp.attempts_to_first_clear)
last_session_crash_by_outcome = _report(rp.last_session_crash_by_outcome)
cohort_playtime_by_day = _report(rp.cohort_playtime_by_day)
session_length_distribution = _report(rp.session_length_distribution)
chapter_reach_day = _report(rp.chapter_reach_day)
payer_mix_by_cohort = _report(rp.payer_mix_by_cohort)
day_change_gap_profile = _report(rp.day_change_gap_profile)
approx_session_duration_quantiles = _report(rp.approx_session_duration_quantiles)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_arrival_report(
        scan_table(spark, tables_dir, "fact_user_sessions"), scan_table(spark, tables_dir, "fact_stage_attempts")
    )


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_daily_active_accounts(_tables(spark, tables_dir).account_sketches())


def trailing_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.trailing_active_accounts(_tables(spark, tables_dir).account_sketches())


bottleneck_diagnosis = _report(iv.bottleneck_diagnosis)
retention_change_decomposition = _report(iv.retention_change_decomposition)
concurrent_play_audit = _report(iv.concurrent_play_audit)


def retention_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, raw = (scan_table(spark, tables_dir, name) for name in ("dim_accounts", "fact_user_sessions"))
    return iv.retention_as_reported(accounts, raw, DEFAULT)


def session_exit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.session_exit_points(_tables(spark, tables_dir), scan_table(spark, tables_dir, "fact_attempt_sessions"), DEFAULT)


def crash_change_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.crash_change_by_release(_tables(spark, tables_dir), scan_table(spark, tables_dir, "fact_session_clients"), DEFAULT)


# One query per relational building block.


def scan_checked_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table as stored, read through the schema check."""
    return scan_table(spark, tables_dir, "dim_accounts")


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write two analyses to a fresh folder and count the rows read back from the files."""
    t = _tables(spark, tables_dir)
    results = {"cohort_retention": an.cohort_retention(t, DEFAULT), "retention_by_payer": an.retention_by_payer(t, DEFAULT)}
    folder = job_dir(spark, "export_results", fresh=True)
    return bl.exported_row_counts(bl.export_results(spark, results, folder))


project_alias = _report(bl.project_alias)
filter_time_range = _report(bl.filter_time_range)
filter_mature_cohorts = _report(bl.filter_mature_cohorts)
filter_equality = _report(bl.filter_equality)
filter_negated_conjunction = _report(bl.filter_negated_conjunction)
predicate_between = _report(bl.predicate_between)
join_inner = _report(bl.join_inner)
join_left = _report(bl.join_left)
join_using = _report(bl.join_using)
join_composite_key = _report(bl.join_composite_key)
join_date_bounded = _report(bl.join_date_bounded)
agg_count = _report(bl.agg_count)
agg_count_distinct = _report(bl.agg_count_distinct)
agg_conditional_distinct = _report(bl.agg_conditional_distinct)
agg_conditional_count = _report(bl.agg_conditional_count)
agg_sum = _report(bl.agg_sum)
agg_avg = _report(bl.agg_avg)
agg_max = _report(bl.agg_max)
agg_conditional_rate = _report(bl.agg_conditional_rate)
agg_two_level = _report(bl.agg_two_level)
window_first_row = _report(bl.window_first_row)
window_last_row = _report(bl.window_last_row)
window_lag = _report(bl.window_lag)
window_lead = _report(bl.window_lead)
window_share_of_group = _report(bl.window_share_of_group)
sort_ascending = _report(bl.sort_ascending)
sort_descending = _report(bl.sort_descending)
pivot_attempt_bins = _report(bl.pivot_attempt_bins)
cast_to_date = _report(bl.cast_to_date)
date_diff_days = _report(bl.date_diff_days)
date_shift = _report(bl.date_shift)
epoch_gap_seconds = _report(bl.epoch_gap_seconds)
case_when = _report(bl.case_when)
null_handling = _report(bl.null_handling)
safe_divide = _report(bl.safe_divide_rate)
bool_to_int = _report(bl.bool_to_int)
arithmetic = _report(bl.arithmetic)
round_metric = _report(bl.round_metric)
cast_for_report = _report(bl.cast_for_report)
format_metric_label = _report(bl.format_metric_label)


# Models fitted on the tables.


def level_difficulty_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ra.level_difficulty_rating(_tables(spark, tables_dir).attempts, DEFAULT)


def level_difficulty_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    links, clients = (scan_table(spark, tables_dir, name) for name in ("fact_attempt_sessions", "fact_session_clients"))
    return ra.level_difficulty_drift(_tables(spark, tables_dir).attempts, links, clients, DEFAULT)


def account_skill_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ra.account_skill_rating(_tables(spark, tables_dir).attempts, DEFAULT)


def level_win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return wp.level_win_probability_model(t.attempts, t.accounts, DEFAULT)


churn_risk_model = _report(ch.churn_risk_model)
churn_model_coefficients = _report(ch.churn_model_coefficients)


# Jobs that write tables under the session's work folder.


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    return os.path.join(job_dir(spark, job), source_key(tables_dir))


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "dim_accounts"))
    return loaders.load_accounts(spark, raw, _out(spark, "load_accounts", tables_dir))


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "dim_users"))
    return loaders.load_users(spark, raw, _out(spark, "load_users", tables_dir))


def load_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "fact_user_sessions"))
    return loaders.load_sessions(spark, raw, _out(spark, "load_sessions", tables_dir))


def load_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "fact_stage_attempts"))
    return loaders.load_attempts(spark, raw, _out(spark, "load_attempts", tables_dir))


def upsert_session_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = scan_table(spark, tables_dir, "fact_user_sessions")
    return upsert.upsert_by_ingest_date(spark, raw, _out(spark, "upsert_session_versions", tables_dir))


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.churn_risk_scores(_tables(spark, tables_dir), _out(spark, "churn-models", tables_dir), DEFAULT)


def churn_risk_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.churn_risk_evaluation(_tables(spark, tables_dir), _out(spark, "churn_risk_evaluation", tables_dir), DEFAULT)


def run_query_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.run_query_catalog(spark, tables_dir, _out(spark, "run_query_catalog", tables_dir), DEFAULT)


EXAMPLE_STATEMENTS = [
    ("tiers", "SELECT device_tier, count(*) AS users FROM dim_users GROUP BY device_tier"),
    ("payers", "SELECT account_id FROM dim_accounts"),
    ("levels", "SELECT DISTINCT chapter_id, level_id FROM core.fact_stage_attempts"),
    ("payers", "SELECT account_id FROM dim_accounts WHERE is_paying_user_flag"),
]


def run_sql_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the example statements against the raw tables, attached as namespace ``core``."""
    sql_catalog.attach_tables(spark, tables_dir, ("dim_accounts", "dim_users", "fact_stage_attempts"))
    return sql_catalog.run_sql_catalog(spark, EXAMPLE_STATEMENTS, job_dir(spark, "run_sql_catalog", fresh=True))


# Streaming jobs, reading the raw table files as their source.


def _stream_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    return _out(spark, job, tables_dir)


def sessions_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_user_sessions")
    return sj.sessions_stream_ingest(spark, src, _stream_root(spark, "sessions_stream_ingest", tables_dir))


def attempts_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_stage_attempts")
    return sj.attempts_stream_ingest(spark, src, _stream_root(spark, "attempts_stream_ingest", tables_dir))


def stream_level_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_stage_attempts")
    return sj.stream_level_win_counts(spark, src, _stream_root(spark, "stream_level_win_counts", tables_dir))


def stream_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_user_sessions")
    return sj.stream_last_activity(spark, src, _stream_root(spark, "stream_last_activity", tables_dir))


def stream_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_user_sessions")
    return sj.stream_daily_active_accounts(spark, src, _stream_root(spark, "stream_daily_active_accounts", tables_dir))


def stream_hourly_crash_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_user_sessions")
    users = scan_table(spark, tables_dir, "dim_users")
    return sj.stream_hourly_crash_rate(spark, src, users, _stream_root(spark, "stream_hourly_crash_rate", tables_dir))


def stream_session_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(spark, tables_dir, "fact_user_sessions")
    return sj.stream_session_stitching(spark, src, _stream_root(spark, "stream_session_stitching", tables_dir))
