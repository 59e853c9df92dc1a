"""Boundary cases of the cleaning, stitching, ranking and binning rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from retentionkit.config import Settings
from retentionkit.operators import progression as pr
from retentionkit.operators import sessions as se
from retentionkit.plans import analyses as an
from retentionkit.sources import schema
from retentionkit.sources.tables import latest_session_versions
from tests import golden

T0 = datetime(2026, 3, 2, 23, 50, 0)


def _sessions(spark, rows):
    """rows: (session_id, start offset s, end offset s or None, reason); account 1, user 10."""
    out = []
    for sid, start, end, reason in rows:
        s = T0 + timedelta(seconds=start)
        e = None if end is None else T0 + timedelta(seconds=end)
        dur = None if end is None else int(end - start)
        out.append((sid, 1, 10, s, e, dur, reason, 0 if reason else None, (e or s) + timedelta(hours=1)))
    return latest_session_versions(spark.createDataFrame(out, schema.SESSIONS))


def _clean_ids(df, cfg=Settings()):
    return sorted(r["session_id"] for r in se.clean_sessions(df, cfg).collect())


def _stitched(df):
    return sorted((r["session_id"], r["fragment_count"], r["session_duration_sec"]) for r in se.stitch_sessions(df).collect())


@pytest.mark.parametrize("gap", [4.999, -2.0])
def test_small_or_negative_gap_after_day_change_is_a_continuation(spark, gap):
    df = _sessions(spark, [(1, 0, 100, "QUIT"), (2, 200, 599, "DAY_CHANGE"), (3, 599 + gap, 700, "QUIT")])
    assert _clean_ids(df) == [2]
    assert _stitched(df) == [(1, 1, 100), (2, 2, 399 + int(700 - (599 + gap)))]


def test_exactly_five_seconds_is_a_new_session(spark):
    df = _sessions(spark, [(1, 0, 100, "QUIT"), (2, 200, 599, "DAY_CHANGE"), (3, 604, 700, "QUIT")])
    assert _clean_ids(df) == [2, 3]
    assert [r[1] for r in _stitched(df)] == [1, 1, 1]


def test_one_second_after_quit_is_kept(spark):
    df = _sessions(spark, [(1, 0, 100, "QUIT"), (2, 101, 200, "QUIT")])
    assert _clean_ids(df) == [2]
    assert [r[1] for r in _stitched(df)] == [1, 1]


def test_null_reason_or_null_end_predecessor(spark):
    null_reason = _sessions(spark, [(1, 0, None, None), (2, 10, 20, "QUIT")])
    assert _clean_ids(null_reason) == []
    assert [r[1] for r in _stitched(null_reason)] == [1, 1]
    null_end = _sessions(spark, [(1, 0, 5, "QUIT"), (2, 10, None, "DAY_CHANGE"), (3, 11, 20, "QUIT")])
    assert _clean_ids(null_end) == [2]
    assert [r[1] for r in _stitched(null_end)] == [1, 1, 1]


def test_three_fragment_chain_folds_into_one(spark):
    df = _sessions(
        spark, [(1, 0, 599, "DAY_CHANGE"), (2, 600, 86399, "DAY_CHANGE"), (3, 86400, 86500, "CRASH")]
    )
    out = se.stitch_sessions(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["session_id"], r["fragment_count"], r["session_duration_sec"], r["end_reason"]) == (1, 3, 599 + 85799 + 100, "CRASH")


def test_duration_merge_fires_only_when_next_survivor_is_close(spark):
    # Row 2 ends with DAY_CHANGE, row 3 is its 1 s continuation (removed), row 4 starts 3 s after row 2 ends.
    df = _sessions(
        spark, [(1, 0, 100, "QUIT"), (2, 200, 599, "DAY_CHANGE"), (3, 600, 601, "QUIT"), (4, 602, 700, "QUIT")]
    )
    adj = {r["session_id"]: r["adj_duration_sec"] for r in se.adjust_session_duration(df).collect()}
    assert adj == {2: 399 + 1, 4: 98}


def test_tied_attempt_times_pick_larger_id(spark):
    t = golden.ts("03-03 10:00:00")
    attempts = [(11, 2, t, 6, 1, "FAIL", 0, t), (12, 2, t, 6, 2, "WIN", 0, t)]
    game = golden.tables(spark, attempts=attempts)
    churners = an._churners(game, Settings())
    final = pr.drop_points(game.attempts, churners).collect()
    assert [(r["account_id"], r["level_id"], r["is_win_before_drop"]) for r in final] == [(2, 2, 1)]
    ranked = sorted((r["attempt_id"], r["rn"]) for r in pr.attempts_before_drop(game.attempts, churners).collect())
    assert ranked == [(11, 2), (12, 1)]


def test_bins_are_inclusive_on_both_edges(spark):
    counts = [1, 2, 3, 4, 5, 6, 9, 10, 0, None]
    df = spark.createDataFrame([(i, 6, 1, c) for i, c in enumerate(counts)], "account_id long, chapter_id int, level_id int, total_attempts_at_gate long")
    got = [r["attempt_bin"] for r in pr.bin_attempts(df).orderBy("account_id").collect()]
    assert got == ["1", "2-3", "2-3", "4-5", "4-5", "6-9", "6-9", "10+", "10+", "10+"]


def test_null_counts_follow_their_denominators(spark):
    s = golden.session_rows()
    s = [row if row[0] != 202 else row[:7] + (None,) + row[8:] for row in s]
    a = golden.attempt_rows()
    a = [row if row[0] != 3 else row[:6] + (None,) + row[7:] for row in a]
    game = golden.tables(spark, sessions=s, attempts=a)
    crash = {(r[0], r[1]): r[2:] for r in an.crash_rate_by_cohort_tier(game).collect()}
    # Session 202's crash count is unknown: it leaves the mean but stays in the rate's denominator.
    assert crash[(golden.ts("03-01 00:00:00").date(), "high")] == (2, 0.0, 0.0)
    rev = {r["user_type"]: r for r in an.revive_usage_by_payer(game).collect()}
    assert rev["f2p"]["total_attempts"] == 3
    assert rev["f2p"]["avg_revive_per_attempt"] == 0.5
    assert rev["f2p"]["attempts_with_revive_pct"] == 50.0


def test_null_flag_is_f2p_in_payer_tables_and_absent_from_free_player_engagement(spark):
    s = golden.session_rows() + golden.session_rows(
        [(301, 3, 30, "03-01 10:00:00", "03-01 10:10:00", 600, "QUIT", 0), (302, 3, 30, "03-02 10:00:00", "03-02 10:10:00", 600, "QUIT", 0)]
    )
    game = golden.tables(spark, sessions=s)
    assert dict((r[0], r[1]) for r in an.retention_by_payer(game).collect())["f2p"] == 4
    outcomes = an._free_player_outcomes(game, Settings()).collect()
    assert 3 not in {r["account_id"] for r in outcomes}


def test_empty_tables_give_empty_results_with_schema(spark):
    game = golden.tables(spark, accounts=[], users=[], sessions=[], attempts=[])
    for name, fn in an.ANALYSES.items():
        df = fn(game, Settings())
        assert df.count() == 0, name
        assert len(df.columns) >= 2


def test_results_do_not_depend_on_partitioning(spark):
    game = golden.tables(spark)
    shuffled = type(game)(
        accounts=game.accounts.repartition(5),
        users=game.users.repartition(3),
        sessions=game.sessions.repartition(7).orderBy(F.rand(1)),
        attempts=game.attempts.repartition(4).orderBy(F.rand(2)),
    )
    for name, fn in an.ANALYSES.items():
        assert sorted(map(repr, fn(game).collect())) == sorted(map(repr, fn(shuffled).collect())), name
