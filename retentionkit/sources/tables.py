"""Table access: scan a named table, curate raw versions, bundle the four inputs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.config import Settings
from retentionkit.sources.schema import ATTEMPT_COLUMNS, RAW_SCHEMAS, SESSION_COLUMNS, check_schema
from retentionkit.spark import input_fingerprint, path_exists


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Path of table ``name`` under ``location``, on any file system: ``name.parquet`` if present, else a folder ``name``."""
    file_style, folder = os.path.join(location, name + ".parquet"), os.path.join(location, name)
    return folder if not path_exists(spark, file_style) and path_exists(spark, folder) else file_style


_INFERRED: dict[tuple[str, str], object] = {}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, inferring the schema only for files not seen before.

    Schema inference reads Parquet footers in a small Spark job.  The
    inferred schema is kept per path and fingerprint of its files (names,
    sizes, modification times), so a repeated read of unchanged files passes
    the schema and starts no job, while changed files are inferred again.
    """
    key = (path, input_fingerprint(spark, [path]))
    known = _INFERRED.get(key)
    if known is not None:
        return spark.read.schema(known).parquet(path)
    df = spark.read.parquet(path)
    _INFERRED[key] = df.schema
    return df


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read-only scan of a named Parquet table, with its schema checked when it is known."""
    df = read_parquet(spark, table_path(spark, location, name))
    if name in RAW_SCHEMAS:
        df = check_schema(df, RAW_SCHEMAS[name], name)
    return df


def latest_session_versions(raw_sessions: DataFrame) -> DataFrame:
    """One row per ``session_id``: the delivered version with the greatest ``ingested_at``.

    Written as a first row per ``session_id`` by ``ingested_at`` descending.
    Spark plans the ``rn = 1`` filter as a per-group top-1 before the shuffle
    as well as after it, so copies and older versions drop out map-side, and
    Catalyst prunes columns through the window: a consumer that needs only
    the account and start reads only those columns and the two keys.  Rows
    equal in ``(session_id, ingested_at)`` are identical, so ties are harmless.
    """
    w = Window.partitionBy("session_id").orderBy(F.col("ingested_at").desc())
    ranked = raw_sessions.select(*SESSION_COLUMNS).withColumn("__version_rank", F.row_number().over(w))
    return ranked.where(F.col("__version_rank") == 1).drop("__version_rank")


def distinct_attempts(raw_attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``; repeated deliveries are identical copies.

    Because copies are identical, a distinct over all columns keeps exactly
    one row per attempt.  It runs as a hash aggregate, combined map-side,
    where a distinct on the key alone would sort every row to pick a first
    value per attempt.
    """
    return raw_attempts.select(*ATTEMPT_COLUMNS).distinct()


@dataclass(frozen=True)
class GameTables:
    """The four inputs of the analyses.

    ``sessions`` holds one current version per ``session_id`` and ``attempts``
    one row per ``attempt_id``; ``accounts`` and ``users`` are the dimension
    tables as stored.
    """

    accounts: DataFrame
    users: DataFrame
    sessions: DataFrame
    attempts: DataFrame

    def linked_sessions(self, cfg: Settings) -> DataFrame:
        """Sessions as they are; operators that need their neighbours find them as they go."""
        return self.sessions


def load_game_tables(spark: SparkSession, location: str) -> GameTables:
    """Scan the raw tables under ``location`` and curate the two fact tables lazily."""
    return GameTables(
        accounts=scan_table(spark, location, "dim_accounts"),
        users=scan_table(spark, location, "dim_users"),
        sessions=latest_session_versions(scan_table(spark, location, "fact_user_sessions")),
        attempts=distinct_attempts(scan_table(spark, location, "fact_stage_attempts")),
    )


def from_frames(accounts: DataFrame, users: DataFrame, sessions: DataFrame, attempts: DataFrame) -> GameTables:
    """Bundle raw frames (for example built in memory), curating the fact tables."""
    return GameTables(
        accounts=check_schema(accounts, RAW_SCHEMAS["dim_accounts"], "dim_accounts"),
        users=check_schema(users, RAW_SCHEMAS["dim_users"], "dim_users"),
        sessions=latest_session_versions(check_schema(sessions, RAW_SCHEMAS["fact_user_sessions"], "fact_user_sessions")),
        attempts=distinct_attempts(check_schema(attempts, RAW_SCHEMAS["fact_stage_attempts"], "fact_stage_attempts")),
    )
