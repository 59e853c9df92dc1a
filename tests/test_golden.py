"""The eleven analyses on the hand-checked six-account game."""

from __future__ import annotations

from datetime import date

import pytest

from retentionkit.config import Settings
from retentionkit.operators import sessions as se
from retentionkit.plans import analyses as an
from tests import golden

def D(month: int, day: int) -> date:
    return date(2026, month, day)


@pytest.fixture(scope="module")
def game(spark):
    return golden.tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_sessions_ids(game):
    ids = sorted(r["session_id"] for r in se.clean_sessions(game.sessions).collect())
    assert ids == [102, 104, 202, 203, 402, 403, 502, 602]


def test_cohort_retention(game):
    assert rows(an.cohort_retention(game)) == [(D(3, 1), 3, 1, 33.33), (D(3, 2), 1, 0, 0.0), (D(3, 7), 1, 1, 100.0)]


def test_crash_rate_by_cohort_tier(game):
    assert rows(an.crash_rate_by_cohort_tier(game)) == [
        (D(3, 1), "high", 2, 1.0, 50.0),
        (D(3, 1), "low", 1, 0.0, 0.0),
        (D(3, 2), "mid", 2, 0.0, 0.0),
        (D(3, 7), "mid", 1, 0.0, 0.0),
        (D(3, 8), "low", 1, 1.0, 100.0),
    ]


def test_retention_by_campaign(game):
    got = {(r[0], r[1]): tuple(r[2:]) for r in an.retention_by_campaign(game).collect()}
    assert got == {
        ("ads", "c1"): (2, 100.0, 100.0, 50.0),
        ("organic", None): (2, 100.0, 50.0, 50.0),
        (None, None): (1, 0.0, 0.0, 0.0),
    }


def test_churn_day_distribution(game):
    assert rows(an.churn_day_distribution(game)) == [(D(3, 1), 3, 1, 100.0), (D(3, 2), 2, 1, 100.0)]


def test_pre_churn_session_frequency(game):
    assert rows(an.pre_churn_session_frequency(game)) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 2.0)]


def test_drop_off_by_chapter(game):
    assert rows(an.drop_off_by_chapter(game)) == [(5, 0), (6, 1), (7, 1)]


def test_level_win_rates(game):
    got = rows(an.level_win_rates(game))
    assert got[0][:2] == (1, 0) and got[0][2] == pytest.approx(66.66666666666667) and got[0][3] is None
    assert got[1] == (2, 1, 0.0, 0.0)


def test_gate_attempt_distribution(game):
    assert rows(an.gate_attempt_distribution(game)) == [(6, 1, 1, 0, 1, 0, 0, 0), (6, 2, 1, 0, 1, 0, 0, 0)]


def test_retention_by_payer(game):
    assert rows(an.retention_by_payer(game)) == [("f2p", 4, 2, 50.0), ("payer", 1, 0, 0.0)]


def test_revive_usage_by_payer(game):
    assert rows(an.revive_usage_by_payer(game)) == [("f2p", 1, 3, 1.0, 3.0, 66.7), ("payer", 1, 2, 0.5, 1.0, 50.0)]


def test_engagement_by_outcome(game):
    assert rows(an.engagement_by_outcome(game)) == [
        ("churned", 3, 1, 2.0, 30.0),
        ("retained", 1, 1, 1.0, 10.0),
        ("retained", 6, 1, 1.0, 10.0),
    ]


def test_engagement_by_outcome_stitched(game):
    assert rows(an.engagement_by_outcome_stitched(game)) == [
        ("churned", 0, 1, 1.0, 10.0),
        ("churned", 3, 1, 2.0, 30.0),
        ("retained", 0, 2, 1.0, 10.0),
        ("retained", 1, 1, 1.0, 15.0),
        ("retained", 6, 1, 1.0, 12.0),
    ]


def test_stitched_mode_switches_analyses(game):
    cfg = Settings(session_mode="stitched")
    assert rows(an.engagement_by_outcome(game, cfg)) == rows(an.engagement_by_outcome_stitched(game))


def test_earlier_as_of_guards_maturity(game):
    cfg = Settings(as_of=date(2026, 3, 5))
    assert an.cohort_retention(game, cfg).count() == 0
    assert all(r["d7_pct"] is None for r in an.retention_by_campaign(game, cfg).collect())
    assert rows(an.retention_by_payer(game, cfg)) == rows(an.retention_by_payer(game))


def test_bottleneck_resolves_chapter(game):
    cfg = an.chapter_from_bottleneck(game, Settings(chapter=None))
    assert cfg.chapter == 6
