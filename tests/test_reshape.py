"""Chart-ready reshapes and sorts on rows worked out by hand, order included."""

from __future__ import annotations

from retentionkit.config import DEFAULT
from retentionkit.operators import reshape as rs
from retentionkit.plans import analyses as an
from retentionkit.plans import blocks as bl
from tests import golden

CAMPAIGNS = [
    ("ads", "c1", 50, 60.0, 40.0, 20.0),
    ("video", "c1", 70, 80.0, 50.0, 30.0),
    ("organic", None, 90, 70.0, None, 10.0),
    ("ads", "c2", 50, 10.0, 10.0, 10.0),
    ("ads", "c3", 20, 1.0, 1.0, 1.0),
    ("ads", "c4", 20, 2.0, 2.0, 2.0),
    (None, "c0", 20, 3.0, 3.0, 3.0),
]


def listed(df):
    return [tuple(r) for r in df.collect()]


def campaigns(spark):
    return spark.createDataFrame(CAMPAIGNS, "channel string, campaign_id string, cohort_size long, d1_pct double, d3_pct double, d7_pct double")


def test_top_campaigns_by_size_then_name(spark):
    top = listed(rs.top_campaigns(campaigns(spark)).orderBy("rank"))
    assert [r[:4] for r in top] == [(1, "organic", None, 90), (2, "video", "c1", 70), (3, "ads", "c1", 50), (4, "ads", "c2", 50), (5, "ads", "c3", 20)]


def test_one_row_per_campaign_and_horizon_and_their_means(spark):
    long = rs.unpivot_retention(rs.top_campaigns(campaigns(spark)))
    rows = set(listed(long))
    assert len(rows) == 15 and {("organic", None, "d3_pct", None), ("video", "c1", "d7_pct", 30.0), ("ads", "c1", "d1_pct", 60.0)} <= rows
    means = {(r[0], r[1]): r[2] for r in listed(rs.campaign_retention_means(long))}
    assert means == {("c1", "d1_pct"): 70.0, ("c1", "d3_pct"): 45.0, ("c1", "d7_pct"): 25.0, **{("c2", f"d{n}_pct"): 10.0 for n in (1, 3, 7)}, **{("c3", f"d{n}_pct"): 1.0 for n in (1, 3, 7)}}


def test_bins_as_shares(spark):
    counts = spark.createDataFrame([(6, 1, 1, 3), (6, 2, 0, 0), (6, 3, 5, 0)], "chapter_id int, level_id int, few long, `10+` long")
    assert listed(rs.attempt_bin_shares(counts, ["few", "10+"])) == [(6, 1, 25.0, 75.0), (6, 2, None, None), (6, 3, 100.0, 0.0)]


def test_drop_off_report_starts_with_the_fewest(spark):
    drops = spark.createDataFrame([(6, 9), (2, 1), (10, 1), (1, 4)], "chapter_id int, drop_user_count long")
    assert listed(rs.chapter_drop_off_report(drops)) == [(2, "2", 1), (10, "10", 1), (1, "1", 4), (6, "6", 9)]


def test_sorts_keep_their_order_and_bins_agree(spark):
    game = golden.tables(spark)
    days = [r[0] for r in listed(bl.sort_ascending(game))]
    known = [d for d in days if d is not None]
    assert len(known) > 2 and known == sorted(known) and days[: len(known)] == known
    levels = listed(bl.sort_descending(game))
    assert len(levels) > 2 and levels == sorted(levels, key=lambda r: (-r[2], r[0], r[1]))
    wide, counted = bl.pivot_attempt_bins(game, DEFAULT), an.gate_attempt_distribution(game, DEFAULT)
    assert sorted(listed(wide)) == sorted(listed(counted.select(*wide.columns))) != []
