"""The chance that an attempt wins, from its level, revives used and the payer segment.

A logistic regression with one indicator per level, the payer segment, the
number of revives used and an indicator for an unknown revive count.  Every
feature is a function of the cell key (chapter, level, segment, revives), so
the likelihood over all attempts equals the likelihood over cells, with each
cell counted once as a win (weight = wins) and once as a loss (weight =
losses).  The job therefore reduces attempts to cells with one grouped
aggregate (map-side combined) and trains MLlib's logistic regression on a
table whose size is set by the number of distinct cells, not by the number
of attempts.  The cells are checkpointed, as indexing the levels, fitting and
scoring all read them, and would otherwise each reduce the attempts again.

The account's payer flag is attached after a first reduction to
(account, level, revives), so a very active account meets the account table
as a handful of rows.  The fitted model scores a standard profile (no
revives) for free players and payers on every level; a level whose free
players' chance lies below ``hard_below`` is flagged as tuned too hard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import payer_label
from retentionkit.models.ratings import DEFAULT_RATING, LEVEL, RatingSettings, attempt_outcomes
from retentionkit.spark import ensure_checkpoint_dir

CELL = [*LEVEL, "user_type", "revives", "revive_unknown"]


@dataclass(frozen=True)
class WinModelSettings:
    """reg_param: L2 strength of the regression; hard_below: flag threshold on the free players' chance."""

    reg_param: float = 1e-4
    max_iter: int = 100
    hard_below: float = 0.3


DEFAULT_WIN_MODEL = WinModelSettings()


def win_cells(
    attempts: DataFrame, accounts: DataFrame, cfg: Settings = DEFAULT, rs: RatingSettings = DEFAULT_RATING, split=None
) -> DataFrame:
    """Tries and wins per (chapter, level, user_type, revives, revive_unknown).

    ``split`` is an optional column expression over the attempt row (for
    example a hash of ``attempt_id``) kept as an extra ``split`` key, for
    held-out evaluation.  Accounts missing from ``accounts`` count as free
    players, as do accounts with an unknown flag.  The result is checkpointed.
    """
    ensure_checkpoint_dir(attempts.sparkSession)
    result = F.upper(F.trim(F.col("attempt_result")))
    known = result.isin(cfg.win_result.upper(), *[r.upper() for r in rs.loss_results])
    rows = attempts.where(known).select(
        "account_id",
        *LEVEL,
        F.coalesce(F.col("revive_count"), F.lit(0)).cast("int").alias("revives"),
        F.col("revive_count").isNull().cast("int").alias("revive_unknown"),
        (result == F.lit(cfg.win_result.upper())).cast("long").alias("won"),
        (split if split is not None else F.lit(0)).alias("split"),
    )
    per_account = rows.groupBy("account_id", *LEVEL, "revives", "revive_unknown", "split").agg(
        F.count(F.lit(1)).alias("tries"), F.sum("won").alias("wins")
    )
    segments = accounts.select("account_id", payer_label("is_paying_user_flag").alias("user_type"))
    labelled = per_account.join(segments, "account_id", "left").withColumn(
        "user_type", F.coalesce(F.col("user_type"), F.lit("f2p"))
    )
    return labelled.groupBy(*CELL, "split").agg(F.sum("tries").alias("tries"), F.sum("wins").alias("wins")).checkpoint()


def weighted_rows(cells: DataFrame) -> DataFrame:
    """Each cell as a win row (weight = wins) and a loss row (weight = losses); empty rows dropped."""
    outcome = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("wins").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("tries") - F.col("wins")).cast("double").alias("weight")),
        )
    )
    rows = cells.select(*CELL, outcome.alias("o")).select(*CELL, "o.label", "o.weight")
    return rows.where(F.col("weight") > 0)


def _with_level_key(df: DataFrame) -> DataFrame:
    return df.withColumn("level_key", F.format_string("%d-%d", F.col("chapter_id"), F.col("level_id"))).withColumn(
        "is_payer", (F.col("user_type") == F.lit("payer")).cast("double")
    )


def win_pipeline(ws: WinModelSettings = DEFAULT_WIN_MODEL) -> Pipeline:
    """Level indicators, payer indicator, revives and unknown-revive indicator, then a weighted logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="level_key", outputCol="level_index", stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=["level_index"], outputCols=["level_vec"], dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["level_vec", "is_payer", "revives", "revive_unknown"], outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                regParam=ws.reg_param,
                maxIter=ws.max_iter,
                standardization=False,
            ),
        ]
    )


def fit_win_model(cells: DataFrame, ws: WinModelSettings = DEFAULT_WIN_MODEL) -> PipelineModel:
    return win_pipeline(ws).fit(_with_level_key(weighted_rows(cells)))


def win_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` (chapter, level, user_type, revives, revive_unknown) with the modelled ``p_win``."""
    scored = model.transform(_with_level_key(df))
    return scored.withColumn("p_win", vector_to_array(F.col("probability"))[1]).drop(
        "level_key", "is_payer", "level_index", "level_vec", "features", "rawPrediction", "probability", "prediction"
    )


def level_win_probability_model(
    attempts: DataFrame,
    accounts: DataFrame,
    cfg: Settings = DEFAULT,
    ws: WinModelSettings = DEFAULT_WIN_MODEL,
) -> DataFrame:
    """Per level: tries, observed win rate, the modelled chance with no revive for free players and payers, and the flag."""
    cells = win_cells(attempts, accounts, cfg)
    model = fit_win_model(cells, ws)
    per_level = cells.groupBy(*LEVEL).agg(F.sum("tries").alias("tries"), F.sum("wins").alias("wins"))
    profiles = per_level.select(
        *LEVEL,
        "tries",
        "wins",
        F.explode(F.array(F.lit("f2p"), F.lit("payer"))).alias("user_type"),
        F.lit(0).alias("revives"),
        F.lit(0).alias("revive_unknown"),
    )
    scored = win_probability(model, profiles)
    wide = scored.groupBy(*LEVEL, "tries", "wins").agg(
        F.max(F.when(F.col("user_type") == "f2p", F.col("p_win"))).alias("p_win_f2p"),
        F.max(F.when(F.col("user_type") == "payer", F.col("p_win"))).alias("p_win_payer"),
    )
    return wide.select(
        *LEVEL,
        "tries",
        (F.col("wins") / F.col("tries")).alias("observed_win_rate"),
        "p_win_f2p",
        "p_win_payer",
        (F.col("p_win_f2p") < F.lit(ws.hard_below)).alias("too_hard"),
    ).orderBy(*LEVEL)


def held_out_log_loss(
    attempts: DataFrame, accounts: DataFrame, cfg: Settings = DEFAULT, ws: WinModelSettings = DEFAULT_WIN_MODEL, test_share: int = 5
) -> tuple[float, float]:
    """Mean log loss on held-out attempts: the model's, and that of the training win rate alone.

    Attempts are split by a hash of ``attempt_id``: one in ``test_share``
    is held out, the same way on every run and every recomputation.
    """
    split = (F.pmod(F.xxhash64("attempt_id"), F.lit(test_share)) == 0).cast("int")
    cells = win_cells(attempts, accounts, cfg, split=split)
    train, test = cells.where(F.col("split") == 0), cells.where(F.col("split") == 1)
    model = fit_win_model(train, ws)
    base = train.agg(F.sum("wins") / F.sum("tries")).first()[0]
    scored = win_probability(model, test)
    eps = F.lit(1e-12)

    def loss(p):
        return -(F.col("wins") * F.log(F.greatest(p, eps)) + (F.col("tries") - F.col("wins")) * F.log(F.greatest(1 - p, eps)))

    row = scored.agg(
        F.sum(loss(F.col("p_win"))) / F.sum("tries"), F.sum(loss(F.lit(base))) / F.sum("tries")
    ).first()
    return float(row[0]), float(row[1])
