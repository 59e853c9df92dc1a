"""Chart-ready reshapes of analysis results: top-k, unpivot, means, totals, labels.

These run on small aggregated results, but stay distributed DataFrame
transforms so they compose with the analyses in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import format_fixed, safe_divide

def _top_order():
    return [F.col("cohort_size").desc(), F.col("channel").asc_nulls_last(), F.col("campaign_id").asc_nulls_last()]


def top_campaigns(campaigns: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The ``top_k`` largest (channel, campaign) groups with their rank.

    ``orderBy(...).limit(k)`` plans as a ``TakeOrderedAndProject``: each task
    keeps its own top k, so nothing but k rows per task moves.
    """
    top = campaigns.orderBy(*_top_order()).limit(cfg.top_k)
    # At most k rows, so one window partition is bounded by k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_top_order())))
    return ranked.select("rank", "channel", "campaign_id", "cohort_size", *[f"d{n}_pct" for n in cfg.horizons])


def unpivot_retention(top: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per campaign and horizon: ``Retention_Day`` and its ``Percentage`` (NULLs kept)."""
    values = [f"d{n}_pct" for n in cfg.horizons]
    return top.unpivot(["channel", "campaign_id"], values, "Retention_Day", "Percentage").select(
        "channel", "campaign_id", "Retention_Day", F.col("Percentage").cast("double").alias("Percentage")
    )


def campaign_retention_means(unpivoted: DataFrame) -> DataFrame:
    """Unweighted mean per campaign and horizon across channels; NULL campaigns dropped."""
    return (
        unpivoted.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "Retention_Day")
        .agg(F.avg("Percentage").alias("Percentage"))
    )


def churn_day_totals(distribution: DataFrame) -> DataFrame:
    """Churners per last active day index, summed over cohorts."""
    return distribution.groupBy("last_active_dayidx").agg(F.sum("churned_accounts").cast("long").alias("churned_accounts"))


def attempt_bin_shares(distribution: DataFrame, bin_columns: list[str]) -> DataFrame:
    """Scale each level's bins to sum to 100 (unrounded); NULL for a level with no churner."""
    total = sum((F.col(f"`{c}`") for c in bin_columns), F.lit(0))
    cols = [safe_divide(F.col(f"`{c}`"), total) * F.lit(100.0) for c in bin_columns]
    return distribution.select("chapter_id", "level_id", *[c.alias(n) for c, n in zip(cols, bin_columns)])


def format_metric_labels(retention: DataFrame, revives: DataFrame) -> DataFrame:
    """Text labels per user type: '27.4%' retention and '1.50 x' revives per attempt."""
    joined = retention.select("user_type", "d7_retention_pct").join(
        revives.select("user_type", "avg_revive_per_attempt"), "user_type", "full_outer"
    )
    return joined.select(
        "user_type",
        format_fixed(F.col("d7_retention_pct"), 1, "%").alias("retention_label"),
        format_fixed(F.col("avg_revive_per_attempt"), 2, " x").alias("revive_label"),
    )


def chapter_drop_off_report(drop_off: DataFrame) -> DataFrame:
    """Drop-off by chapter with a text label, fewest churners first."""
    return drop_off.select(
        "chapter_id", F.col("chapter_id").cast("string").alias("chapter_label"), "drop_user_count"
    ).orderBy(F.col("drop_user_count").asc(), F.col("chapter_id").asc())
