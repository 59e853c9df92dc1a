"""Level difficulty and player skill from win and loss outcomes (a Rasch model).

The chance that account ``a`` wins a try at level ``l`` is modelled as
``sigmoid(skill[a] - difficulty[l])``.  A level that few players clear can be
hard, or be played mostly by weak players; fitting both scores together
separates the two.  Gaussian priors on both scores (an L2 penalty) keep
accounts and levels that never lose, or never win, at finite values and make
the optimum unique.

The fit runs on sufficient statistics.  Attempts are first reduced to one
cell per (account, level) holding tries and wins, which is map-side
combined, so an account with millions of tries becomes at most one row per
level.  The cells are stored once in buckets of accounts, which Spark's joins
and aggregates by account read in place.  Each iteration then takes one Newton step for every account (a grouped
aggregate over the cells, which stay in place; only one score per account
moves to meet them) and one
for every level (a grouped aggregate whose shuffle moves one partial sum per
level and partition).  The small level table is broadcast only after its row
count is checked.  The cells and the scores of every step are written as
Parquet to the shared work folder, so losing an executor recomputes one step,
not the whole history.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.spark import job_dir

LEVEL = ["chapter_id", "level_id"]
ATTEMPTS_PER_TASK = 500_000
"""Attempts that one task joins to their client builds. They fit into its memory, however many there are in all."""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingSettings:
    """Parameters of the rating fit.

    loss_results: normalised ``attempt_result`` values counted as a loss (a
    quit is a try the player did not clear); other values, NULL included,
    are left out.
    skill_l2 / difficulty_l2: precision of the Gaussian priors on the scores.
    max_step: largest change of one score in one Newton step.
    iterations / tolerance: stop after ``iterations`` steps or once no score
    moves by more than ``tolerance``.
    broadcast_rows: the level table is broadcast only up to this many rows.
    """

    loss_results: tuple[str, ...] = ("FAIL", "QUIT")
    skill_l2: float = 1.0
    difficulty_l2: float = 0.01
    max_step: float = 2.0
    iterations: int = 50
    tolerance: float = 1e-4
    broadcast_rows: int = 1_000_000


DEFAULT_RATING = RatingSettings()
DRIFT_RATING = RatingSettings(difficulty_l2=1.0, iterations=200)


@dataclass(frozen=True)
class RatingFit:
    """Fitted scores: one row per level and one per account, the stored cells, the steps taken,
    and whether the last step moved no score by more than the tolerance."""

    levels: DataFrame
    accounts: DataFrame
    cells: DataFrame
    iterations: int
    converged: bool


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def attempt_outcomes(attempts: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DEFAULT_RATING) -> DataFrame:
    """Attempts with a known outcome and ``won`` 1 or 0; results are compared trimmed and upper-cased."""
    result = F.upper(F.trim(F.col("attempt_result")))
    known = result.isin(cfg.win_result.upper(), *[r.upper() for r in rs.loss_results])
    return attempts.where(known).select(
        "account_id", *LEVEL, (result == F.lit(cfg.win_result.upper())).cast("long").alias("won")
    )


def outcome_cells(outcomes: DataFrame, partitions: int, item: list[str] = LEVEL) -> DataFrame:
    """Tries and wins per (account, level), hash-partitioned by account.

    The grouped aggregate combines map-side; the repartition then moves at
    most one row per level and account, so no account is larger than the
    number of levels.
    """
    cells = outcomes.groupBy("account_id", *item).agg(
        F.count(F.lit(1)).alias("tries"), F.sum("won").alias("wins")
    )
    return cells.repartition(partitions, "account_id")


def _in_buckets(cells: DataFrame, path: str) -> DataFrame:
    """``cells`` written under ``path`` in buckets of accounts.

    Spark knows where the rows of an account are, so joins and aggregates by
    account do not move them.  It forgets that for a checkpoint and for plain
    Parquet files.  Only a table can have buckets; its name is needed just to read it.
    """
    spark = cells.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "spark_catalog.default.rating_cells_" + uuid.uuid4().hex
    try:
        cells.repartition(buckets, "account_id").write.bucketBy(buckets, "account_id").saveAsTable(name, format="parquet", path=path)
        return spark.table(name)
    finally:
        # The table is external: its files stay.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _step(grad: Column, hess: Column, value: Column, l2: float, max_step: float) -> Column:
    raw = (grad - F.lit(l2) * value) / (hess + F.lit(l2))
    return F.least(F.greatest(raw, F.lit(-max_step)), F.lit(max_step))


def fit_ratings(
    cells: DataFrame, rs: RatingSettings = DEFAULT_RATING, run_dir: str | None = None, item: list[str] = LEVEL
) -> RatingFit:
    """Fit skills and difficulties by alternating Newton steps over ``cells``.

    ``cells`` holds ``account_id``, the columns of ``item`` (what is rated: a
    level, or a level in one client build), ``tries`` and ``wins`` (see :func:`outcome_cells`).
    The scores of each step are written as Parquet under ``run_dir`` (a fresh
    folder under the session's work folder by default), alternating between
    two folders so only the last two generations are kept.  Returns levels
    with ``difficulty`` and ``difficulty_se`` and accounts with ``skill`` and
    ``skill_se`` (posterior standard errors).
    """
    spark = cells.sparkSession
    run_dir = run_dir or job_dir(spark, "ratings", fresh=True)
    cells = _in_buckets(cells, os.path.join(run_dir, "cells"))

    def save(df: DataFrame, name: str, step: int) -> DataFrame:
        path = os.path.join(run_dir, f"{name}-{step % 2}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    levels = save(cells.groupBy(*item).agg(*_start("difficulty", "d")), "levels", 0)
    small_levels = levels.count() <= rs.broadcast_rows
    skills = save(cells.groupBy("account_id").agg(*_start("skill", "s")), "skills", 0)

    def level_side(df: DataFrame) -> DataFrame:
        side = df.select(*item, "difficulty")
        return F.broadcast(side) if small_levels else side

    shift = 0.0
    done = 0
    converged = False
    for done in range(1, rs.iterations + 1):
        skills_now = skills.select("account_id", (F.col("skill") - F.lit(shift)).alias("skill"))
        levels_now = levels.select(*item, (F.col("difficulty") - F.lit(shift)).alias("difficulty"))

        joined = cells.join(skills_now, "account_id").join(level_side(levels_now), item)
        p = sigmoid(F.col("skill") - F.col("difficulty"))
        per_account = joined.groupBy("account_id").agg(
            F.first("skill").alias("skill"),
            F.sum(F.col("wins") - F.col("tries") * p).alias("g"),
            F.sum(F.col("tries") * p * (F.lit(1.0) - p)).alias("h"),
        )
        move = _step(F.col("g"), F.col("h"), F.col("skill"), rs.skill_l2, rs.max_step)
        skills = save(
            per_account.select(
                "account_id", (F.col("skill") + move).alias("skill"), F.col("h").alias("s_hess"), F.abs(move).alias("s_move")
            ),
            "skills",
            done,
        )

        joined = cells.join(skills.select("account_id", "skill"), "account_id").join(level_side(levels_now), item)
        p = sigmoid(F.col("skill") - F.col("difficulty"))
        per_level = joined.groupBy(*item).agg(
            F.first("difficulty").alias("difficulty"),
            F.sum(F.col("tries") * p - F.col("wins")).alias("g"),
            F.sum(F.col("tries") * p * (F.lit(1.0) - p)).alias("h"),
        )
        move = _step(F.col("g"), F.col("h"), F.col("difficulty"), rs.difficulty_l2, rs.max_step)
        levels = save(
            per_level.select(
                *item, (F.col("difficulty") + move).alias("difficulty"), F.col("h").alias("d_hess"), F.abs(move).alias("d_move")
            ),
            "levels",
            done,
        )

        s_sum, s_n, s_move = skills.agg(F.sum("skill"), F.count(F.lit(1)), F.max("s_move")).first()
        d_sum, d_n, d_move = levels.agg(F.sum("difficulty"), F.count(F.lit(1)), F.max("d_move")).first()
        shift = _best_shift(s_sum or 0.0, s_n, d_sum or 0.0, d_n, rs)
        converged = max(s_move or 0.0, d_move or 0.0, abs(shift)) <= rs.tolerance
        if converged:
            break
    log.log(
        logging.INFO if converged else logging.WARNING, "ratings %s after %d steps", "converged" if converged else "did not converge", done
    )

    skills = skills.withColumn("skill", F.col("skill") - F.lit(shift))
    levels = levels.withColumn("difficulty", F.col("difficulty") - F.lit(shift))
    levels_out = levels.select(
        *item, "difficulty", (F.lit(1.0) / F.sqrt(F.col("d_hess") + F.lit(rs.difficulty_l2))).alias("difficulty_se")
    )
    accounts_out = skills.select(
        "account_id", "skill", (F.lit(1.0) / F.sqrt(F.col("s_hess") + F.lit(rs.skill_l2))).alias("skill_se")
    )
    return RatingFit(levels=levels_out, accounts=accounts_out, cells=cells, iterations=done, converged=converged)


def _best_shift(s_sum: float, s_n: int, d_sum: float, d_n: int, rs: RatingSettings) -> float:
    """The common shift of all scores that lowers the prior penalty most.

    Win chances depend only on ``skill - difficulty``, so moving every score
    by the same amount leaves the likelihood unchanged; the priors alone fix
    that direction, and alternating steps move along it slowly.  Applying the
    penalty's exact minimiser after each sweep removes the slow mode.
    """
    weight = rs.skill_l2 * s_n + rs.difficulty_l2 * d_n
    return (rs.skill_l2 * s_sum + rs.difficulty_l2 * d_sum) / weight if weight else 0.0


def _start(score: str, prefix: str) -> list[Column]:
    return [F.lit(0.0).alias(score), F.lit(0.0).alias(prefix + "_hess"), F.lit(0.0).alias(prefix + "_move")]


def rate_levels_and_accounts(
    attempts: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DEFAULT_RATING
) -> tuple[RatingFit, DataFrame]:
    """Fit ratings from curated attempts; also returns the (stored) cells."""
    partitions = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fit = fit_ratings(outcome_cells(attempt_outcomes(attempts, cfg, rs), partitions), rs)
    return fit, fit.cells


def level_difficulty_rating(attempts: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DEFAULT_RATING) -> DataFrame:
    """Per level: tries with a known outcome, wins, win rate, players, fitted difficulty.

    ``avg_player_win_prob`` is the modelled chance that a player of skill 0
    (the prior mean) clears the level in one try; ``mean_player_skill`` is
    the mean skill of the accounts that tried it.  A low win rate with a
    high difficulty marks a hard level; a low win rate with a low mean
    player skill marks a level played by weak players.
    """
    fit, cells = rate_levels_and_accounts(attempts, cfg, rs)
    players = cells.join(fit.accounts.select("account_id", "skill"), "account_id").groupBy(*LEVEL).agg(
        F.sum("tries").alias("tries"),
        F.sum("wins").alias("wins"),
        F.count(F.lit(1)).alias("players"),
        F.avg("skill").alias("mean_player_skill"),
    )
    out = players.join(fit.levels, LEVEL)
    return out.select(
        "chapter_id",
        "level_id",
        "tries",
        "wins",
        (F.col("wins") / F.col("tries")).alias("win_rate"),
        "players",
        "difficulty",
        "difficulty_se",
        sigmoid(-F.col("difficulty")).alias("avg_player_win_prob"),
        "mean_player_skill",
    ).orderBy(*LEVEL)


def level_difficulty_drift(
    attempts: DataFrame, attempt_sessions: DataFrame, session_clients: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DRIFT_RATING
) -> DataFrame:
    """Difficulty of each level in each client build, apart from player skill, and its change since the last build.

    An account keeps one skill over all builds, so better players moving to a
    new build do not make its levels look easier.  ``difficulty_odds`` is the
    odds that a player of skill 0 fails; ``drift`` is its ratio to the level's
    previous build (NULL for the first).  Anything but a win counts as a loss.
    Attempts whose client build is unknown are left out.
    """
    item = [*LEVEL, "client_build"]
    builds = attempt_sessions.join(session_clients.where(F.col("client_build").isNotNull()), "session_id").select("attempt_id", "client_build")
    won = F.coalesce(F.col("attempt_result") == F.lit(cfg.win_result), F.lit(False)).cast("long")
    partitions = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(partitions, -(-attempts.count() // ATTEMPTS_PER_TASK))
    outcomes = (
        attempts.select("attempt_id", "account_id", *LEVEL, won.alias("won"))
        .repartition(tasks, "attempt_id")
        .join(builds.repartition(tasks, "attempt_id"), "attempt_id")
    )
    fit = fit_ratings(outcome_cells(outcomes, partitions, item), rs, item=item)
    counts = fit.cells.groupBy(*item).agg(F.sum("tries").alias("attempts"), F.count(F.lit(1)).alias("accounts"))
    rated = counts.join(fit.levels, item).withColumn("difficulty_odds", F.exp("difficulty"))
    by_build = Window.partitionBy(*LEVEL).orderBy("client_build")
    return rated.select(
        *item,
        "attempts",
        "accounts",
        "difficulty_odds",
        F.lag("client_build").over(by_build).alias("previous_build"),
        (F.col("difficulty_odds") / F.lag("difficulty_odds").over(by_build)).alias("drift"),
    )


def account_skill_rating(attempts: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DEFAULT_RATING) -> DataFrame:
    """Per account: tries with a known outcome, wins, levels tried and fitted skill."""
    fit, cells = rate_levels_and_accounts(attempts, cfg, rs)
    per_account = cells.groupBy("account_id").agg(
        F.sum("tries").alias("tries"), F.sum("wins").alias("wins"), F.count(F.lit(1)).alias("levels_tried")
    )
    return per_account.join(fit.accounts, "account_id").select(
        "account_id",
        "tries",
        "wins",
        (F.col("wins") / F.col("tries")).alias("win_rate"),
        "levels_tried",
        "skill",
        "skill_se",
    )
