"""Curated tables: what a new file changes, and sessions stored with their neighbours."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT
from retentionkit.operators import sessions as se
from retentionkit.plans import analyses as an
from retentionkit.plans.reports import trailing_active_accounts
from retentionkit.sources import versioned
from retentionkit.sources.curated import CuratedTables
from retentionkit.sources.tables import latest_session_versions, load_game_tables, scan_table
from retentionkit.spark import publish_text, read_text


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture()
def landing(spark, data_root, tmp_path):
    """Sessions in one file for each week of arrivals, added to the landing folder one by one."""
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "fact_user_sessions.parquet"))
    folder = tmp_path / "tables" / "fact_user_sessions"

    def add(condition):
        raw.where(condition).coalesce(1).write.mode("append").parquet(str(folder))
        return raw

    return str(tmp_path / "tables"), add


def current(spark, folder):
    return latest_session_versions(scan_table(spark, folder, "fact_user_sessions"))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_new_file_changes_only_its_days(spark, landing, tmp_path):
    folder, add = landing
    add("ingested_at < '2026-03-10'")
    first = CuratedTables(spark, folder, str(tmp_path / "work"))
    before = first.sessions
    table, version = first._sessions
    kept = before.count()
    assert CuratedTables(spark, folder, str(tmp_path / "work"))._sessions[1] == version
    raw = add("ingested_at >= '2026-03-10'")
    second = CuratedTables(spark, folder, str(tmp_path / "work"))
    assert same(second.sessions, current(spark, folder)) and second.sessions.count() == raw.select("session_id").distinct().count()
    old, new = (table.parts(v) for v in (version, version + 1))
    late = {str(r.d) for r in raw.where("ingested_at >= '2026-03-10'").selectExpr("cast(session_start_ts as date) as d").distinct().collect()}
    assert {day for day in new if new[day] != old.get(day)} == late and set(old) - late
    spans = trailing_active_accounts(second.account_sketches()).collect()
    played = {(r.account_id, r.d) for r in raw.selectExpr("account_id", "cast(session_start_ts as date) as d").distinct().collect()}
    assert {r.activity_date for r in spans} == {d for _, d in played}
    for r in spans:
        for days, got in ((7, r.weekly_accounts), (30, r.monthly_accounts)):
            exact = len({a for a, d in played if 0 <= (r.activity_date - d).days < days})
            assert abs(got - exact) <= max(1, exact / 20)
    # A job that started before still reads what it began with.
    assert before.count() == kept and table.superseded() == []


def test_a_changed_file_rebuilds_the_table(spark, landing, tmp_path):
    folder, add = landing
    raw = add("session_id % 2 = 0")
    assert not CuratedTables(spark, folder, str(tmp_path / "work")).sessions.isEmpty()
    raw.where("session_id % 3 = 0").write.mode("overwrite").parquet(os.path.join(folder, "fact_user_sessions"))
    tables = CuratedTables(spark, folder, str(tmp_path / "work"))
    assert same(tables.sessions, current(spark, folder))
    assert len(tables._sessions[0].superseded()) == 1


def test_only_one_job_publishes_a_version(spark, tmp_path):
    path = str(tmp_path / "log" / "1.json")
    assert publish_text(spark, path, "first") and not publish_text(spark, path, "second")
    assert read_text(spark, path) == "first" and sorted(f for f in os.listdir(tmp_path / "log") if f[0] not in "._") == ["1.json"]


def test_stored_neighbours_give_the_same_results(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    curated, plain = CuratedTables(spark, folder, str(tmp_path)), load_game_tables(spark, folder)
    linked = curated.linked_sessions(DEFAULT)
    for fn in (se.clean_sessions, se.adjust_session_duration, se.stitch_sessions):
        assert same(fn(linked, DEFAULT), fn(plain.sessions, DEFAULT)), fn.__name__
    found = an.engagement_by_outcome(curated, DEFAULT)
    assert 2 * exchanges(found) <= exchanges(an.engagement_by_outcome(plain, DEFAULT))


def test_rows_with_a_key_move_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_TASK", 100)
    # Two of three rows are of one day, some days are unknown, and every other row came twice.
    day = F.expr("case when id % 3 > 0 then date '2026-03-01' when id % 30 > 0 then date_add(date '2026-03-02', cast(id % 7 as int)) end")
    once = spark.range(3_000).select("id", day.alias("day"))
    rows = once.union(once.where("id % 2 = 0"))
    table = versioned.VersionedTable(spark, str(tmp_path / "t"), once.schema, F.col("day"), key="id")
    merged = table._dealt(rows).distinct()
    assert merged._jdf.queryExecution().executedPlan().toString().count(" Exchange ") == 1
    sizes = [r["count"] for r in table._dealt(rows).groupBy("task").count().collect()]
    assert len(sizes) == 45 and max(sizes) < 200
    table.apply_increment(rows.where("id < 2000"), DataFrame.distinct, "a")
    table.apply_increment(rows.where("id >= 1500"), DataFrame.distinct, "b")
    assert same(table.read(), once) and len(table.parts(2)) == 9
    table.apply_increment(rows.limit(0), DataFrame.distinct, "c")
    assert same(table.read(), once)
