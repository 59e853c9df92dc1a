"""Tables are found by name or folder on any file system, and named statements only read them."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import ParseException

from retentionkit.plans import jobs
from retentionkit.plans.sql_catalog import attach_tables, result_folder, run_sql_catalog
from retentionkit.sources.tables import scan_table
from tests import golden


@pytest.fixture
def folder(spark, tmp_path):
    names = ("dim_accounts", "dim_users", "fact_user_sessions", "fact_stage_attempts")
    for name, frame in zip(names, golden.frames(spark)):
        frame.write.parquet(str(tmp_path / name))
    return tmp_path.as_uri()


def test_folder_tables_load_from_a_uri(spark, folder):
    assert scan_table(spark, folder, "dim_accounts").count() == len(golden.ACCOUNTS)


def test_statements_run_by_key_against_the_namespace(spark, folder, tmp_path):
    spark.range(1).createOrReplaceTempView("dim_users")  # a caller's view must not hide the table
    attach_tables(spark, folder, ["dim_users"], "game")
    statements = [("a/b", "SELECT 1"), ("A/b", "SELECT channel FROM game.dim_users;"), ("a/b", "SELECT user_id FROM dim_users -- all")]
    out = str(tmp_path / "out")
    assert {tuple(r) for r in run_sql_catalog(spark, statements, out, "game").collect()} == {("a/b", 3), ("A/b", 3)}
    assert sorted(r.user_id for r in spark.read.parquet(result_folder(out, "a/b")).collect()) == [10, 20, 30]
    spark.catalog.dropTempView("dim_users")


def test_statements_cannot_change_tables(spark, folder, tmp_path):
    attach_tables(spark, folder, ["dim_users"], "game")
    with pytest.raises(ParseException):
        run_sql_catalog(spark, [("ok", "SELECT 1 AS one"), ("bad", "DROP TABLE dim_users")], str(tmp_path / "out"), "game")
    assert not (tmp_path / "out").exists() and spark.table("game.dim_users").count() == 3


def test_tables_from_elsewhere_are_not_replaced(spark, folder):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS other")
    spark.sql("CREATE TABLE other.dim_users (mine INT) USING parquet")
    with pytest.raises(ValueError):
        attach_tables(spark, folder, ["dim_users"], "other")


def test_example_statements(spark, data_root):
    for size in ("odd", "sf0.001"):
        tables = os.path.join(data_root, size)
        got = dict(map(tuple, jobs.run_sql_catalog(spark, tables).collect()))
        accounts = scan_table(spark, tables, "dim_accounts")
        assert set(got) == {"tiers", "payers", "levels"} and got["payers"] == accounts.where("is_paying_user_flag").count()


def test_account_jobs_write_nothing(spark, folder):
    from retentionkit.plans.jobs import _tables

    tables = _tables(spark, folder)
    assert tables.accounts.count() == len(golden.ACCOUNTS)
    from retentionkit.spark import path_exists

    assert not path_exists(spark, tables._root)
