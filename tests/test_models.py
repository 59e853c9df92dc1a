"""The fitted models against brute-force fits, exact rebuilds and held-out data."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentionkit.config import Settings
from retentionkit.models import churn as ch
from retentionkit.models import ratings as ra
from retentionkit.models import win_probability as wp
from retentionkit.sources import schema
from retentionkit.sources.tables import distinct_attempts, from_frames, load_game_tables

T0 = datetime(2026, 3, 3, 10, 0, 0)
LEVELS = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]


def _attempt_rows(seed: int = 7, accounts: int = 30):
    rnd = random.Random(seed)
    difficulty = {lv: d for lv, d in zip(LEVELS, [-1.0, -0.5, 0.0, 0.5, 1.0, 1.5])}
    rows, aid = [], 0
    for a in range(accounts):
        skill = rnd.gauss(0.0, 1.0)
        for lv in rnd.sample(LEVELS, rnd.randint(2, 6)):
            for _ in range(rnd.randint(1, 12)):
                p = 1.0 / (1.0 + math.exp(-(skill - difficulty[lv])))
                result = "WIN" if rnd.random() < p else rnd.choice(["FAIL", "QUIT"])
                aid += 1
                rows.append((aid, a, T0 + timedelta(seconds=aid), lv[0], lv[1], result, rnd.choice([0, 0, 1, 2, None])))
    # Odd rows: an account that always wins, a level nobody clears, results in other case or
    # padded, an unknown result, and a repeated delivery.
    for k in range(5):
        aid += 1
        rows.append((aid, 99, T0 + timedelta(seconds=aid), 1, 1 + k % 3, "win" if k % 2 else " WIN", 0))
    for k in range(6):
        aid += 1
        rows.append((aid, k, T0 + timedelta(seconds=aid), 3, 1, "FAIL", 1))
    rows.append((aid + 1, 1, T0, 1, 1, None, 0))
    rows.append(rows[0])
    return [r + (r[2] + timedelta(hours=1),) for r in rows]


def _attempts(spark, seed=7):
    return distinct_attempts(spark.createDataFrame(_attempt_rows(seed), schema.ATTEMPTS))


def _brute_force_ratings(cells, rs: ra.RatingSettings):
    """Damped full Newton on the penalised likelihood, over every score at once."""
    accounts = sorted({c[0] for c in cells})
    levels = sorted({(c[1], c[2]) for c in cells})
    ai = {a: i for i, a in enumerate(accounts)}
    li = {lv: len(accounts) + i for i, lv in enumerate(levels)}
    n_par = len(accounts) + len(levels)
    rows = [(ai[a], li[(ch_, lv)], n, w) for a, ch_, lv, n, w in cells]
    prior = np.array([rs.skill_l2] * len(accounts) + [rs.difficulty_l2] * len(levels))

    def objective(theta):
        total = -0.5 * float(np.sum(prior * theta**2))
        for i, j, n, w in rows:
            x = theta[i] - theta[j]
            total += w * x - n * np.logaddexp(0.0, x)
        return total

    theta = np.zeros(n_par)
    for _ in range(200):
        grad = -prior * theta
        hess = -np.diag(prior)
        for i, j, n, w in rows:
            p = 1.0 / (1.0 + math.exp(-(theta[i] - theta[j])))
            g, h = w - n * p, n * p * (1 - p)
            grad[i] += g
            grad[j] -= g
            hess[i, i] -= h
            hess[j, j] -= h
            hess[i, j] += h
            hess[j, i] += h
        step = np.linalg.solve(hess, -grad)
        t, base = 1.0, objective(theta)
        while objective(theta + t * step) < base - 1e-15 and t > 1e-8:
            t /= 2
        theta = theta + t * step
        if np.max(np.abs(t * step)) < 1e-12:
            break
    return {a: theta[ai[a]] for a in accounts}, {lv: theta[li[lv]] for lv in levels}


def test_ratings_equal_brute_force_fit(spark):
    rs = ra.RatingSettings(iterations=300, tolerance=1e-9)
    fit, cells = ra.rate_levels_and_accounts(_attempts(spark), Settings(), rs)
    cell_rows = [(r.account_id, r.chapter_id, r.level_id, r.tries, r.wins) for r in cells.collect()]
    want_skill, want_diff = _brute_force_ratings(cell_rows, rs)
    got_skill = {r.account_id: r.skill for r in fit.accounts.collect()}
    got_diff = {(r.chapter_id, r.level_id): r.difficulty for r in fit.levels.collect()}
    assert got_skill.keys() == want_skill.keys()
    assert got_diff.keys() == want_diff.keys()
    for a, v in want_skill.items():
        assert got_skill[a] == pytest.approx(v, abs=1e-5), a
    for lv, v in want_diff.items():
        assert got_diff[lv] == pytest.approx(v, abs=1e-5), lv


def test_cells_of_an_account_stay_in_place(spark):
    fit, cells = ra.rate_levels_and_accounts(_attempts(spark), Settings(), ra.RatingSettings(iterations=1))
    plan = cells.groupBy("account_id").agg(F.sum("tries"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert cells.count() == ra.outcome_cells(ra.attempt_outcomes(_attempts(spark)), 4).count()
    assert not [t.name for t in spark.catalog.listTables() if "rating" in t.name]
    none, _ = ra.rate_levels_and_accounts(_attempts(spark).limit(0), Settings())
    assert none.converged and none.levels.count() == none.accounts.count() == 0


def test_ratings_outcome_rules(spark):
    cells = ra.outcome_cells(ra.attempt_outcomes(_attempts(spark)), 4)
    always = {(r.chapter_id, r.level_id): (r.tries, r.wins) for r in cells.where("account_id = 99").collect()}
    # Lower case and padded wins count; the NULL result and the repeated delivery do not.
    assert sum(t for t, _ in always.values()) == 5 and all(t == w for t, w in always.values())
    raw = _attempt_rows()
    known = len({r[0] for r in raw if r[5] is not None})
    assert cells.agg(F.sum("tries")).first()[0] == known


def test_level_difficulty_report_orders_levels(spark):
    out = ra.level_difficulty_rating(_attempts(spark), Settings(), ra.RatingSettings(iterations=100, tolerance=1e-6))
    rows = {(r.chapter_id, r.level_id): r for r in out.collect()}
    assert rows[(3, 1)].wins == 0 and rows[(3, 1)].difficulty > rows[(2, 3)].difficulty
    assert rows[(1, 1)].difficulty < rows[(2, 3)].difficulty
    assert all(0.0 < r.avg_player_win_prob < 1.0 and r.difficulty_se > 0 for r in rows.values())
    accounts = ra.account_skill_rating(_attempts(spark), Settings(), ra.RatingSettings(iterations=100, tolerance=1e-6))
    got = {r.account_id: r for r in accounts.collect()}
    mean_skill = sum(r.skill for r in got.values()) / len(got)
    # Five easy wins lift the account above the mean, but the prior keeps it finite.
    assert got[99].win_rate == 1.0 and mean_skill < got[99].skill < 3.0


def _accounts(spark):
    flags = [True, False, None]
    rows = [(a, T0 - timedelta(days=2), flags[a % 3]) for a in range(0, 30, 1) if a != 4]
    rows.append((99, T0 - timedelta(days=2), False))
    return spark.createDataFrame(rows, schema.ACCOUNTS)


def test_win_model_on_cells_equals_model_on_attempts(spark):
    attempts, accounts = _attempts(spark), _accounts(spark)
    ws = wp.WinModelSettings(reg_param=1e-3)
    on_cells = wp.fit_win_model(wp.win_cells(attempts, accounts), ws).stages[-1]

    result = F.upper(F.trim("attempt_result"))
    per_attempt = (
        attempts.where(result.isin("WIN", "FAIL", "QUIT"))
        .join(accounts, "account_id", "left")
        .select(
            "chapter_id",
            "level_id",
            F.when(F.col("is_paying_user_flag"), "payer").otherwise("f2p").alias("user_type"),
            F.coalesce("revive_count", F.lit(0)).alias("revives"),
            F.col("revive_count").isNull().cast("int").alias("revive_unknown"),
            (result == "WIN").cast("double").alias("label"),
            F.lit(1.0).alias("weight"),
        )
    )
    on_rows = wp.win_pipeline(ws).fit(wp._with_level_key(per_attempt)).stages[-1]
    assert on_cells.intercept == pytest.approx(on_rows.intercept, abs=1e-3)
    assert np.allclose(on_cells.coefficients.toArray(), on_rows.coefficients.toArray(), atol=1e-3)


def test_win_model_reduces_attempts_once(spark, tmp_path):
    _attempts(spark).write.parquet(str(tmp_path / "attempts"))
    attempts = spark.read.parquet(str(tmp_path / "attempts"))
    assert attempts.inputFiles()
    # Whoever reads the cells again must not read the attempts again.
    assert not wp.win_cells(attempts, _accounts(spark)).inputFiles()


def test_win_model_covers_every_level_and_beats_base_rate(spark, data_root):
    t = load_game_tables(spark, os.path.join(data_root, "sf0.01"))
    model_loss, base_loss = wp.held_out_log_loss(t.attempts, t.accounts)
    assert model_loss < base_loss
    out = wp.level_win_probability_model(t.attempts, t.accounts).collect()
    assert len(out) == t.attempts.select("chapter_id", "level_id").distinct().count()
    assert all(0.0 < r.p_win_f2p < 1.0 for r in out)
    assert sum(r.tries for r in out) == t.attempts.where(
        F.upper(F.trim("attempt_result")).isin("WIN", "FAIL", "QUIT")
    ).count()


def _churn_tables(spark):
    login = datetime(2026, 3, 2, 9, 0, 0)
    accounts = [(1, login, False), (2, login, True), (3, login, None), (4, login + timedelta(days=10), False)]
    users = [(10, "low", "organic", None)]

    def s(sid, acc, day, hour, dur, crashes, ingest_delay=1):
        start = login + timedelta(days=day, hours=hour)
        return (sid, acc, 10, start, start + timedelta(seconds=dur), dur, "QUIT", crashes, start + timedelta(hours=ingest_delay))

    sessions = [
        s(1, 1, 0, 1, 600, 0),
        s(2, 1, 0, 3, 1200, 1),
        s(3, 1, 2, 1, 300, 0),
        s(4, 1, 3, 1, 900, 0),  # day 3: outside the early window
        s(5, 2, 1, 0, 60, 2),
        s(6, 2, 8, 0, 60, 0),
        s(7, 4, 0, 1, 120, 0),
    ]
    sessions.append(sessions[0])  # a repeated delivery
    attempts = []
    for aid, (acc, day, chap, res, rev) in enumerate(
        [(1, 0, 1, "WIN", 0), (1, 0, 2, "FAIL", 2), (1, 2, 3, "win", None), (1, 4, 5, "WIN", 0), (3, 1, 1, "FAIL", 1)]
    ):
        ts = login + timedelta(days=day, hours=2)
        attempts.append((aid, acc, ts, chap, 1, res, rev, ts))
    return from_frames(
        spark.createDataFrame(accounts, schema.ACCOUNTS),
        spark.createDataFrame(users, schema.USERS),
        spark.createDataFrame(sessions, schema.SESSIONS),
        spark.createDataFrame(attempts, schema.ATTEMPTS),
    )


def test_churn_features_by_hand(spark):
    cfg = Settings()
    got = {r.account_id: r for r in ch.early_features(_churn_tables(spark), cfg).collect()}
    a1, a2, a3, a4 = got[1], got[2], got[3], got[4]
    assert (a1.sessions_3d, a1.active_days_3d, a1.minutes_3d, a1.crashes_3d) == (3.0, 2.0, 35.0, 1.0)
    assert (a1.attempts_3d, a1.wins_3d, a1.revives_3d, a1.max_chapter_3d) == (3.0, 2.0, 2.0, 3.0)
    assert (a1.is_payer, a1.payer_unknown, a1.churned, a1.mature) == (0.0, 0.0, 1.0, True)
    assert (a2.sessions_3d, a2.crashes_3d, a2.is_payer, a2.churned) == (1.0, 2.0, 1.0, 0.0)
    # No session at all: zero features, churned, like the retention reports.
    assert (a3.sessions_3d, a3.attempts_3d, a3.payer_unknown, a3.churned) == (0.0, 1.0, 1.0, 1.0)
    assert a4.mature is False


def test_churn_model_held_out_and_scores(spark, data_root, tmp_path):
    t = load_game_tables(spark, os.path.join(data_root, "sf0.01"))
    cfg = Settings()
    summary = {r.split: r for r in ch.churn_risk_model(t, cfg).collect()}
    assert summary["test"].auc > 0.55
    mature = t.accounts.where(
        F.col("first_login_date").isNotNull() & (F.to_date("first_login_date") <= F.lit(cfg.mature_until))
    ).count()
    assert summary["train"].accounts + summary["test"].accounts == mature

    scores = ch.churn_risk_scores(t, str(tmp_path), cfg)
    recent_free = t.accounts.where(
        (F.to_date("first_login_date") > F.lit(cfg.mature_until))
        & (F.to_date("first_login_date") <= F.lit(cfg.as_of))
        & ~F.coalesce(F.col("is_paying_user_flag"), F.lit(False))
    )
    assert scores.count() == recent_free.count()
    probs = [r.churn_probability for r in scores.collect()]
    assert probs == sorted(probs, reverse=True)

    # Saved models score the next day's players too; a day before their training needs others.
    saved = sorted(tmp_path.glob("*/*.txt"))
    assert len(saved) == ch.DEFAULT_CHURN_MODEL.early_days
    again = ch.churn_risk_scores(t, str(tmp_path), cfg)
    assert [r.churn_probability for r in again.collect()] == probs
    ch.churn_risk_scores(t, str(tmp_path), cfg.with_(as_of=cfg.as_of + timedelta(days=1)))
    assert sorted(tmp_path.glob("*/*.txt")) == saved
    ch.trained_model(t, str(tmp_path), cfg.with_(as_of=cfg.as_of - timedelta(days=1)))
    assert len(list(tmp_path.glob("*/*.txt"))) == len(saved) + 1

    terms = [r.term for r in ch.churn_model_coefficients(t, cfg).collect()]
    assert terms == ["intercept", *ch.FEATURES]


def test_difficulty_drift_reaches_the_unique_optimum(spark):
    # Made-up attempts: 12 accounts, 2 levels, 2 builds; build 2 makes level 1 harder.
    rng = np.random.default_rng(3)
    rows, links, clients = [], [], [(1, 100), (2, 200), (3, None)]
    for i in range(900):
        account, level, build = int(rng.integers(12)), int(rng.integers(1, 3)), int(rng.integers(1, 4))
        chance = 1 / (1 + np.exp(level - 1 + (build == 2 and level == 1) - account / 6))
        rows.append((i, account, datetime(2026, 3, 1), 1, level, "WIN" if rng.random() < chance else [None, "win", "FAIL"][i % 3], 0, datetime(2026, 3, 1)))
        links.append((i, build))
    out = ra.level_difficulty_drift(
        spark.createDataFrame(rows, schema.ATTEMPTS),
        spark.createDataFrame(links, "attempt_id long, session_id long"),
        spark.createDataFrame(clients, "session_id long, client_build long"),
    ).collect()

    used = [(r[1], 12 + 2 * (b - 1) + r[4] - 1, r[5] == "WIN") for r, (_, b) in zip(rows, links) if b != 3]
    x = np.zeros((len(used), 16))
    for i, (account, item, _) in enumerate(used):
        x[i, account], x[i, item] = 1, -1
    won, w = np.array([u[2] for u in used], float), np.zeros(16)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(16), x.T @ (won - p) - w)
    want = {(level, build): np.exp(w[12 + 2 * (build // 100 - 1) + level - 1]) for level in (1, 2) for build in (100, 200)}
    assert {(r.level_id, r.client_build) for r in out} == set(want)
    for r in out:
        assert r.difficulty_odds == pytest.approx(want[r.level_id, r.client_build], rel=0.005)
        assert r.previous_build == (100 if r.client_build == 200 else None)
        assert r.attempts == sum(item == 12 + 2 * (r.client_build // 100 - 1) + r.level_id - 1 for _, item, _ in used)
        if r.previous_build:
            assert r.drift == pytest.approx(want[r.level_id, 200] / want[r.level_id, 100], rel=0.01)


def test_evaluation_equals_pair_counts(spark):
    # Made-up scores with ties; the second day has no retained account.
    day = [(0.2, 0.0), (0.2, 1.0), (0.5, 0.0), (0.9, 1.0), (0.9, 0.0), (0.95, 1.0)]
    rows = [(date(2026, 3, 1), c, p) for p, c in day] + [(date(2026, 3, 2), 1.0, 0.5)]
    first, second = ch.evaluate_scores(spark.createDataFrame(rows, "first_login_day date, churned double, churn_probability double")).orderBy("cohort_date").collect()
    pairs = [(p > q) + (p == q) / 2 for p, c in day if c for q, d in day if not d]
    assert first.auc == pytest.approx(sum(pairs) / len(pairs))
    assert (first.accounts, first.churned) == (6, 3) and first.calibration_ratio == pytest.approx(3 / 3.65)
    assert second.auc is None and second.calibration_ratio == 2


def test_churn_evaluation_keeps_earlier_figures(spark, data_root, tmp_path):
    tables, history = load_game_tables(spark, os.path.join(data_root, "sf0.01")), str(tmp_path / "history")
    first = ch.churn_risk_evaluation(tables, history).collect()
    assert len(first) == 7 and sum(r.accounts * r.auc for r in first) / sum(r.accounts for r in first) > 0.55
    assert sum(r.churned for r in first) == pytest.approx(sum(r.expected_churned for r in first), rel=0.1)
    again = ch.churn_risk_evaluation(tables, history).collect()
    assert sorted(r.cohort_date for r in again) == sorted(r.cohort_date for r in first)
    saved = spark.read.parquet(history)
    assert saved.count() == 14 and saved.select("model_id").distinct().count() == 1
