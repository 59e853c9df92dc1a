"""Loaders check schemas before writing and rerun cleanly; the catalogue resumes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retentionkit.plans import analyses as an
from retentionkit.plans import catalog
from retentionkit.sources import loaders
from retentionkit.sources.schema import SchemaMismatch
from retentionkit.sources.tables import load_game_tables
from tests import golden


def test_wrong_type_fails_before_anything_is_written(spark, tmp_path):
    accounts, _, _, _ = golden.frames(spark)
    bad = accounts.withColumn("first_login_date", F.col("first_login_date").cast("string"))
    with pytest.raises(SchemaMismatch):
        loaders.load_accounts(spark, bad, str(tmp_path))
    with pytest.raises(SchemaMismatch):
        loaders.load_accounts(spark, accounts.drop("is_paying_user_flag"), str(tmp_path))
    assert os.listdir(tmp_path) == []


def test_accounts_quarantine_and_rerun(spark, tmp_path):
    rows = golden.ACCOUNTS + [(6, golden.ts("03-09 00:00:00"), False), (7, None, True)]
    raw = spark.createDataFrame(rows, "account_id long, first_login_date timestamp_ntz, is_paying_user_flag boolean")
    first = sorted(r["account_id"] for r in loaders.load_accounts(spark, raw, str(tmp_path)).collect())
    again = loaders.load_accounts(spark, raw, str(tmp_path))
    assert first == [1, 2, 3, 4, 5]
    assert sorted(r["account_id"] for r in again.collect()) == first
    q = spark.read.parquet(str(tmp_path / "accounts_quarantine")).collect()
    assert sorted((r["account_id"], r["reason"]) for r in q) == [
        (6, "repeated_account_id"),
        (6, "repeated_account_id"),
        (7, "null_first_login_date"),
    ]
    user_types = {r["account_id"]: r["user_type"] for r in again.collect()}
    assert user_types[3] == "f2p" and user_types[4] == "payer"


def test_users_keep_text_byte_for_byte(spark, tmp_path):
    # Made-up device rows: case, leading space and composed/decomposed spellings must survive.
    rows = [(1, " MID", "Organic", "chiến"), (2, "mid", "organic", "chiến"), (3, None, None, None), (3, "low", "x", "y")]
    raw = spark.createDataFrame(rows, "user_id long, device_tier string, channel string, campaign_id string")
    out = {r["user_id"]: tuple(r)[1:] for r in loaders.load_users(spark, raw, str(tmp_path)).collect()}
    assert out == {1: (" MID", "Organic", "chiến"), 2: ("mid", "organic", "chiến")}


def test_catalog_writes_resumes_and_keeps_the_later_key(spark, tmp_path, data_root):
    tables, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "catalog")
    entries = dict(catalog.DEFAULT_CATALOG + [("query_confirmed", "retention_by_payer")])

    def folder(key):
        return catalog.result_path(spark, tables, out, key, entries[key])

    counts = {r["query_key"]: r["row_count"] for r in catalog.run_query_catalog(spark, tables, out, catalog=entries.items()).collect()}
    assert set(counts) == {k for k, _ in catalog.DEFAULT_CATALOG}
    assert counts["query_confirmed"] == spark.read.parquet(folder("query_confirmed")).count()
    assert "user_type" in spark.read.parquet(folder("query_confirmed")).columns
    # An interrupted write (no completion marker) is redone; completed ones are kept.
    os.remove(os.path.join(folder("query_q1"), "_SUCCESS"))
    before = os.path.getmtime(os.path.join(folder("query_q2"), "_SUCCESS"))
    again = {r["query_key"]: r["row_count"] for r in catalog.run_query_catalog(spark, tables, out, catalog=entries.items()).collect()}
    assert again == counts
    assert os.path.exists(os.path.join(folder("query_q1"), "_SUCCESS"))
    assert os.path.getmtime(os.path.join(folder("query_q2"), "_SUCCESS")) == before


def test_analyses_of_one_run_share_the_levels_of_churners(spark, tmp_path, data_root):
    tables = load_game_tables(spark, os.path.join(data_root, "sf0.001"))
    kept = an.KeptLevels(tables, str(tmp_path))
    for name in ("drop_off_by_chapter", "level_win_rates", "gate_attempt_distribution", "revive_usage_by_payer"):
        shared = an.ANALYSES[name](kept, catalog.DEFAULT)
        assert shared.collect() == an.ANALYSES[name](tables, catalog.DEFAULT).collect(), name
        assert all("churner-levels-0" in file for file in shared.inputFiles())
    assert os.listdir(tmp_path) == ["churner-levels-0"]


def test_catalog_notices_changed_input_settings_and_analysis(spark, tmp_path, data_root):
    import shutil
    from dataclasses import replace
    from datetime import date

    import pyarrow.parquet as pq

    tables, out = tmp_path / "tables", str(tmp_path / "catalog")
    tables.mkdir()
    for name in ("dim_accounts", "dim_users", "fact_user_sessions", "fact_stage_attempts"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", name + ".parquet"), tables / (name + ".parquet"))

    def run(analysis="cohort_retention", **settings):
        cfg = replace(catalog.DEFAULT, **settings)
        return catalog.run_query_catalog(spark, str(tables), out, cfg, [("key", analysis)]).collect()[0].row_count

    first = run()
    assert run(as_of=date(2026, 3, 9)) < first
    assert run("retention_by_payer") == 2
    accounts = pq.read_table(tables / "dim_accounts.parquet")
    pq.write_table(accounts.slice(0, 3), tables / "dim_accounts.parquet")
    assert run() <= 3 < first


def test_jobs_recurate_when_the_input_changes(spark, data_root):
    import shutil
    import tempfile
    from datetime import datetime

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from retentionkit.plans import jobs

    folder = tempfile.mkdtemp(prefix="changing-input-")
    src = os.path.join(data_root, "sf0.001")
    for name in ("dim_accounts", "dim_users", "fact_user_sessions", "fact_stage_attempts"):
        shutil.copyfile(os.path.join(src, name + ".parquet"), os.path.join(folder, name + ".parquet"))
    before = {r.account_id: r.last_active_day for r in jobs.last_activity(spark, folder).collect()}
    # The same folder rewritten with only the sessions that started before 5 March.
    sessions = pq.read_table(os.path.join(folder, "fact_user_sessions.parquet"))
    kept = sessions.filter(pc.less(sessions["session_start_ts"], pa.scalar(datetime(2026, 3, 5), sessions.schema.field("session_start_ts").type)))
    pq.write_table(kept, os.path.join(folder, "fact_user_sessions.parquet"))
    after = {r.account_id: r.last_active_day for r in jobs.last_activity(spark, folder).collect()}
    want = {}
    for acc, ts in zip(kept["account_id"].to_pylist(), kept["session_start_ts"].to_pylist()):
        want[acc] = max(want.get(acc, ts.date()), ts.date())
    assert after == want
    assert after != before
