"""Churn risk from an account's first three days.

Features come from the days with index 0 to ``early_days - 1`` after first
login: session fragments started, days active, minutes played, crashes,
stage attempts, wins, revives, the furthest chapter tried, and the payer
flag (payer, and unknown).  The label is churn before day ``horizon``, with
span below ``horizon`` as in the retention reports, where an account with no
session counts as churned.  Mature accounts (whose horizon has passed by
``as_of``) train the model; recent accounts are scored.

Sessions and attempts are first reduced to one row per (account, calendar
day) with grouped aggregates, which combine map-side. An account with
millions of rows becomes a few rows before it meets the account table. The
feature table is checkpointed once and feeds training, evaluation and
scoring. The held-out split is a hash of ``account_id``, so it is the same
on every run and every recomputation.  The regression runs on standardised
features, so each coefficient is the change in log-odds for one standard
deviation of its feature.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, day_diff, safe_divide
from retentionkit.operators import cohorts as co
from retentionkit.operators import sequence
from retentionkit.sources.tables import GameTables
from retentionkit.spark import ensure_checkpoint_dir, file_names, publish_text, read_text

FEATURES = [
    "sessions_3d",
    "active_days_3d",
    "minutes_3d",
    "crashes_3d",
    "attempts_3d",
    "wins_3d",
    "revives_3d",
    "max_chapter_3d",
    "is_payer",
    "payer_unknown",
]


@dataclass(frozen=True)
class ChurnModelSettings:
    """early_days: days of behaviour used; test_share: one account in this many is held out;
    threshold: churn probability from which a scored account is listed as likely to churn;
    max_model_age: days for which a saved model goes on scoring new accounts."""

    early_days: int = 3
    reg_param: float = 1e-3
    max_iter: int = 100
    test_share: int = 5
    threshold: float = 0.5
    max_model_age: int = 28


DEFAULT_CHURN_MODEL = ChurnModelSettings()


def early_features(t: GameTables, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> DataFrame:
    """One row per account with a known first login: its early-behaviour features and churn label.

    Nothing after ``as_of`` enters a feature.  ``churned`` is 1.0 when the span from first login to last activity is
    below ``horizon`` days; ``mature`` tells whether the label is final at
    ``as_of``; ``test`` marks the held-out accounts.
    """
    accounts = t.accounts.where(F.col("first_login_date").isNotNull()).select(
        "account_id", calendar_day("first_login_date").alias("first_login_day"), "is_paying_user_flag"
    )
    in_window = (F.col("day_idx") >= 0) & (F.col("day_idx") < F.lit(cm.early_days)) & (F.col("day") <= F.lit(cfg.as_of))

    session_days = t.sessions.groupBy("account_id", calendar_day("session_start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("session_duration_sec").alias("sec"),
        F.sum("crash_count").alias("crashes"),
    )
    session_feats = (
        session_days.join(accounts.select("account_id", "first_login_day"), "account_id")
        .withColumn("day_idx", day_diff("first_login_day", "day"))
        .where(in_window)
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("sessions_3d"),
            F.count(F.lit(1)).alias("active_days_3d"),
            (F.coalesce(F.sum("sec"), F.lit(0)) / F.lit(60.0)).alias("minutes_3d"),
            F.sum("crashes").alias("crashes_3d"),
        )
    )

    won = (F.upper(F.trim(F.col("attempt_result"))) == F.lit(cfg.win_result.upper())).cast("long")
    attempt_days = t.attempts.groupBy("account_id", calendar_day("attempt_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(won).alias("wins"),
        F.sum("revive_count").alias("revives"),
        F.max("chapter_id").alias("max_chapter"),
    )
    attempt_feats = (
        attempt_days.join(accounts.select("account_id", "first_login_day"), "account_id")
        .withColumn("day_idx", day_diff("first_login_day", "day"))
        .where(in_window)
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("attempts_3d"),
            F.sum("wins").alias("wins_3d"),
            F.sum("revives").alias("revives_3d"),
            F.max("max_chapter").alias("max_chapter_3d"),
        )
    )

    last = co.last_activity(t.sessions)
    span = day_diff("first_login_day", F.coalesce(F.col("last_active_day"), F.col("first_login_day")))
    out = (
        accounts.join(session_feats, "account_id", "left")
        .join(attempt_feats, "account_id", "left")
        .join(last, "account_id", "left")
    )
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES[:8]}
    return out.select(
        "account_id",
        "first_login_day",
        "is_paying_user_flag",
        *counts.values(),
        F.coalesce(F.col("is_paying_user_flag").cast("double"), F.lit(0.0)).alias("is_payer"),
        F.col("is_paying_user_flag").isNull().cast("double").alias("payer_unknown"),
        (span < F.lit(cfg.horizon)).cast("double").alias("churned"),
        (F.col("first_login_day") <= F.lit(cfg.mature_until)).alias("mature"),
        (F.pmod(F.xxhash64("account_id"), F.lit(cm.test_share)) == 0).alias("test"),
    )


def churn_pipeline(cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="churned", regParam=cm.reg_param, maxIter=cm.max_iter, standardization=False
            ),
        ]
    )


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("churn_probability", vector_to_array(F.col("probability"))[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction"
    )


@dataclass(frozen=True)
class ChurnFit:
    model: PipelineModel
    features: DataFrame


def fit_churn_model(
    t: GameTables, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL, held_out: bool = True
) -> ChurnFit:
    """Train on mature accounts (outside the held-out share when ``held_out``); features are checkpointed."""
    ensure_checkpoint_dir(t.accounts.sparkSession)
    features = early_features(t, cfg, cm).checkpoint()
    train = features.where(F.col("mature"))
    if held_out:
        train = train.where(~F.col("test"))
    return ChurnFit(model=churn_pipeline(cm).fit(train), features=features)


def churn_risk_model(t: GameTables, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> DataFrame:
    """Fit quality of the churn model on its training accounts and on the held-out mature accounts.

    One row per split: accounts, churners, churn rate, area under the ROC
    curve and mean log loss.
    """
    fit = fit_churn_model(t, cfg, cm)
    scored = churn_probability(fit.model, fit.features.where(F.col("mature")))
    evaluator = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="churn_probability")
    spark = t.accounts.sparkSession
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = -(F.col("churned") * F.log(p) + (F.lit(1.0) - F.col("churned")) * F.log(F.lit(1.0) - p))
    summaries = []
    for name, part in (("train", scored.where(~F.col("test"))), ("test", scored.where(F.col("test")))):
        stats = part.agg(F.count(F.lit(1)), F.sum("churned"), F.avg(loss)).first()
        auc = evaluator.evaluate(part) if stats[1] and stats[1] < stats[0] else None
        summaries.append((name, int(stats[0]), int(stats[1] or 0), auc, stats[2]))
    out = spark.createDataFrame(summaries, "split string, accounts long, churners long, auc double, log_loss double")
    return out.withColumn("churn_rate", F.col("churners") / F.col("accounts")).select(
        "split", "accounts", "churners", "churn_rate", "auc", "log_loss"
    )


def churn_model_coefficients(t: GameTables, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> DataFrame:
    """Coefficient per standardised feature (and the intercept) of the model trained on all mature accounts."""
    fit = fit_churn_model(t, cfg, cm, held_out=False)
    lr = fit.model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())]
    df = t.accounts.sparkSession.createDataFrame(rows, "term string, coefficient double")
    return df.withColumn("odds_ratio", F.exp("coefficient"))


def trained_model(t: GameTables, models: str, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> PipelineModel:
    """The newest model saved under ``models`` with these settings, or a new one, saved there, if none is recent enough.

    A model trained after ``as_of`` is not used, as it has seen the days to come.
    """
    spark = t.accounts.sparkSession
    rules = hashlib.sha1(repr((cfg.horizon, cfg.win_result, replace(cm, threshold=0.0, max_model_age=0))).encode()).hexdigest()[:12]
    folder = os.path.join(models, rules)
    oldest, newest = (cfg.as_of - timedelta(days=cm.max_model_age)).isoformat(), cfg.as_of.isoformat()
    usable = [name for name in file_names(spark, folder) if name.endswith(".txt") and oldest <= name.removesuffix(".txt") <= newest]
    if usable:
        return PipelineModel.load(os.path.join(folder, read_text(spark, os.path.join(folder, max(usable)))))
    model, name = fit_churn_model(t, cfg, cm, held_out=False).model, f"model-{uuid.uuid4().hex[:12]}"
    model.save(os.path.join(folder, name))
    # The name appears once the model is complete, so no job loads half of one.
    publish_text(spark, os.path.join(folder, f"{newest}.txt"), name)
    return model


def churn_risk_scores(
    t: GameTables, models: str, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL
) -> DataFrame:
    """Every recent free player (first login after the maturity limit, up to ``as_of``) with its churn probability.

    ``observed_days`` counts the early days already seen at ``as_of``.  A
    player seen for one day is scored by a model of first days, not as a
    player who was idle on the next two.  Models are kept under ``models`` and
    trained only when needed, see :func:`trained_model`.  Ordered from the
    highest risk.
    """
    observed = F.least(F.lit(cm.early_days), day_diff("first_login_day", F.lit(cfg.as_of)) + 1)
    scores = []
    for days in range(1, cm.early_days + 1):
        seen = replace(cm, early_days=days)
        recent = early_features(t, cfg, seen).withColumn("observed_days", observed).where(
            (F.col("first_login_day") > F.lit(cfg.mature_until))
            & (F.col("observed_days") == F.lit(days))
            & ~F.coalesce(F.col("is_paying_user_flag"), F.lit(False))
        )
        scores.append(churn_probability(trained_model(t, models, cfg, seen), recent))
    return reduce(DataFrame.unionByName, scores).select(
        "account_id",
        "first_login_day",
        "observed_days",
        "sessions_3d",
        "minutes_3d",
        "attempts_3d",
        "max_chapter_3d",
        "churn_probability",
        (F.col("churn_probability") >= F.lit(cm.threshold)).alias("likely_to_churn"),
    ).orderBy(F.desc("churn_probability"), "account_id")


def cross_scored(t: GameTables, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL) -> tuple[DataFrame, str]:
    """Mature launch accounts, each scored by a model fitted without it, and an id of these models.

    Accounts fall into ``test_share`` parts by a hash of their id; each part
    is scored by the model of the others.  Too few accounts to fit any model
    score 0.5.
    """
    ensure_checkpoint_dir(t.accounts.sparkSession)
    launch = co.launch_cohorts(t.accounts, cfg).select("account_id")
    features = early_features(t, cfg, cm).where("mature").join(launch, "account_id", "left_semi")
    features = features.withColumn("part", F.pmod(F.xxhash64("account_id"), F.lit(cm.test_share))).checkpoint()
    scored, fitted = [], hashlib.sha1(repr(cm).encode())
    for part in range(cm.test_share):
        rest, held_out = features.where(F.col("part") != part), features.where(F.col("part") == part)
        if rest.isEmpty():
            scored.append(held_out.withColumn("churn_probability", F.lit(0.5)))
            continue
        model = churn_pipeline(cm).fit(rest)
        fitted.update(repr((model.stages[-1].intercept, model.stages[-1].coefficients.toArray().tolist())).encode())
        scored.append(churn_probability(model, held_out))
    return reduce(DataFrame.unionByName, scored), fitted.hexdigest()[:12]


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Per first-login day: accounts, churners, area under the ROC curve, and expected against actual churners.

    Needs ``first_login_day``, ``churned`` (1.0 or 0.0) and ``churn_probability``.
    Equal probabilities count half in the area.  Accounts are first counted
    per probability, and the running count is split into ranges of it.
    """
    p = F.col("churn_probability")
    points = scored.groupBy("first_login_day", "churn_probability").agg(
        F.count_if(F.col("churned") == 1).alias("churned"), F.count_if(F.col("churned") == 0).alias("retained")
    ).withColumn("range", F.floor(p * 1000))
    points = sequence.running_total(points, "first_login_day", ["churn_probability"], "range", "retained", "up_to")
    days = points.groupBy(F.col("first_login_day").alias("cohort_date")).agg(
        F.sum(F.col("churned") + F.col("retained")).alias("accounts"),
        F.sum("churned").alias("churned"),
        F.sum("retained").alias("retained"),
        F.sum(F.col("churned") * (F.col("up_to") - F.col("retained") / 2)).alias("won"),
        F.sum(p * (F.col("churned") + F.col("retained"))).alias("expected_churned"),
    )
    return days.select(
        "cohort_date",
        "accounts",
        "churned",
        safe_divide(F.col("won"), F.col("churned") * F.col("retained")).alias("auc"),
        "expected_churned",
        safe_divide(F.col("churned"), F.col("expected_churned")).alias("calibration_ratio"),
    )


def churn_risk_evaluation(
    t: GameTables, history: str, cfg: Settings = DEFAULT, cm: ChurnModelSettings = DEFAULT_CHURN_MODEL
) -> DataFrame:
    """Held-out quality of the churn model per cohort day, added to the table of earlier evaluations at ``history``.

    The table keeps each evaluation with ``model_id`` and ``run_id``, so a
    retrained model can be compared with the ones before it.
    """
    scored, model_id = cross_scored(t, cfg, cm)
    run_id = uuid.uuid4().hex
    figures = evaluate_scores(scored)
    figures.withColumns({"model_id": F.lit(model_id), "run_id": F.lit(run_id)}).coalesce(1).write.mode("append").parquet(history)
    saved = t.accounts.sparkSession.read.parquet(history)
    return saved.where(F.col("run_id") == run_id).select(*figures.columns)
