"""Curated loads of the raw tables.

Each loader checks the raw schema first (a wrong table fails before anything
is written), writes its table with ``overwrite`` so a rerun on the same input
replaces rather than duplicates, and returns the written table read back.
Fact tables are range-partitioned on (date, time) before the write: every
task writes a contiguous slice of one or two dates, so files are few, sorted
by time within a date, and no date lands in a single task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.functions.expr import calendar_day, payer_label
from retentionkit.sources.schema import ACCOUNTS, ATTEMPT_COLUMNS, ATTEMPTS, SESSION_COLUMNS, SESSIONS, USERS, check_schema
from retentionkit.sources.tables import distinct_attempts, latest_session_versions


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def _split_repeated(raw: DataFrame, key: str) -> DataFrame:
    """Tag each row with how often its key occurs (an aggregate joined back, skew-safe)."""
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias("__key_rows"))
    return raw.join(counts, key, "inner")


def load_accounts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write usable accounts (with cohort date and payer segment) and a quarantine table.

    Unusable: a NULL first login, or an ``account_id`` that occurs more than
    once (then every row of that id).  Accounts are partitioned by cohort date.
    """
    raw = check_schema(raw, ACCOUNTS, "dim_accounts")
    tagged = _split_repeated(raw, "account_id")
    reason = F.when(F.col("__key_rows") > 1, F.lit("repeated_account_id")).when(
        F.col("first_login_date").isNull(), F.lit("null_first_login_date")
    )
    tagged = tagged.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        "account_id",
        "first_login_date",
        "is_paying_user_flag",
        calendar_day("first_login_date").alias("cohort_date"),
        payer_label("is_paying_user_flag").alias("user_type"),
    )
    bad = tagged.where(F.col("reason").isNotNull()).select("account_id", "first_login_date", "is_paying_user_flag", "reason")
    _write(good, os.path.join(out_dir, "accounts"), "cohort_date")
    _write(bad, os.path.join(out_dir, "accounts_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "accounts")).select(
        "account_id", "first_login_date", "is_paying_user_flag", "cohort_date", "user_type"
    )


def load_users(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write users whose id occurs once, text copied byte for byte; quarantine repeated ids."""
    raw = check_schema(raw, USERS, "dim_users")
    tagged = _split_repeated(raw, "user_id")
    cols = ["user_id", "device_tier", "channel", "campaign_id"]
    _write(tagged.where(F.col("__key_rows") == 1).select(*cols), os.path.join(out_dir, "users"))
    _write(
        tagged.where(F.col("__key_rows") > 1).select(*cols, F.lit("repeated_user_id").alias("reason")),
        os.path.join(out_dir, "users_quarantine"),
    )
    return spark.read.parquet(os.path.join(out_dir, "users")).select(*cols)


def curated_sessions(raw: DataFrame) -> DataFrame:
    """Current version per session_id plus its start date."""
    raw = check_schema(raw, SESSIONS, "fact_user_sessions")
    return latest_session_versions(raw).withColumn("session_date", calendar_day("session_start_ts"))


def curated_attempts(raw: DataFrame) -> DataFrame:
    """One row per attempt_id plus its date; values unchanged (no case repair)."""
    raw = check_schema(raw, ATTEMPTS, "fact_stage_attempts")
    return distinct_attempts(raw).withColumn("attempt_date", calendar_day("attempt_ts"))


def load_sessions(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the current session table, partitioned by start date."""
    cur = curated_sessions(raw)
    laid_out = cur.repartitionByRange("session_date", "session_start_ts").sortWithinPartitions("session_date", "session_start_ts")
    path = os.path.join(out_dir, "sessions")
    _write(laid_out, path, "session_date")
    return spark.read.parquet(path).select(*SESSION_COLUMNS, "session_date")


def load_attempts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the attempt table, one row per attempt, partitioned by attempt date."""
    cur = curated_attempts(raw)
    laid_out = cur.repartitionByRange("attempt_date", "attempt_ts").sortWithinPartitions("attempt_date", "attempt_ts")
    path = os.path.join(out_dir, "attempts")
    _write(laid_out, path, "attempt_date")
    return spark.read.parquet(path).select(*ATTEMPT_COLUMNS, "attempt_date")
