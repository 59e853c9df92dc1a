"""Plan shape: no Python UDFs or Cartesian products, filters reach the scan, windows stay keyed."""

from __future__ import annotations

import os

import pytest

from retentionkit.plans import analyses as an
from retentionkit.plans import reports as rp
from retentionkit.sources.tables import load_game_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_game_tables(spark, os.path.join(data_root, "sf0.001"))


REPORTS = [
    rp.retention_matrix,
    rp.daily_active_accounts,
    rp.account_profile,
    rp.crash_rate_by_day_tier,
    rp.progression_funnel,
    rp.session_reference_audit,
    rp.retention_by_tier_and_payer,
    rp.revive_usage_by_level,
    rp.attempts_to_first_clear,
    rp.last_session_crash_by_outcome,
    rp.cohort_playtime_by_day,
    rp.session_length_distribution,
    rp.chapter_reach_day,
    rp.payer_mix_by_cohort,
    rp.day_change_gap_profile,
    rp.approx_session_duration_quantiles,
]


@pytest.mark.parametrize("fn", list(an.ANALYSES.values()) + REPORTS, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(tables, fn):
    plan = _plan(fn(tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cohort_window_reaches_the_scan(tables):
    plan = _plan(an.retention_by_payer(tables))
    assert "PushedFilters: [IsNotNull(first_login_date), GreaterThanOrEqual(first_login_date," in plan


def test_scans_read_only_needed_columns(tables):
    plan = _plan(an.cohort_retention(tables))
    assert "ReadSchema: struct<account_id:bigint,first_login_date:timestamp_ntz>" in plan


def test_session_windows_are_split_by_time_bucket(tables):
    plan = _plan(an.pre_churn_session_frequency(tables))
    assert "Window [" in plan
    # Every window over sessions is keyed by the account and its time bucket.
    for line in plan.splitlines():
        if "Window [" in line and "lag(" in line:
            assert "__ts_bucket" in line
