"""Curated fact tables, kept up to date with their input files."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentionkit.config import Settings
from retentionkit.functions.expr import calendar_day
from retentionkit.operators.sessions import link_sessions
from retentionkit.sources.schema import ATTEMPTS, SESSIONS, check_schema
from retentionkit.sources.tables import latest_session_versions, read_parquet, scan_table, table_path
from retentionkit.sources.versioned import VersionedTable
from retentionkit.spark import first_complete

SKETCH_BITS = 14
"""Sketches have 2**14 registers, for a standard error under 1%."""


class CuratedTables:
    """The four inputs of the analyses, like ``GameTables``, each made when a query first uses it.

    Sessions and attempts are de-duplicated and kept under ``root``, by day of
    their start.  A new input file is merged into the days it has rows of; see
    :mod:`retentionkit.sources.versioned`.  A query over accounts alone writes
    nothing.  All versions of a session must name one start.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self._spark, self._tables_dir, self._root = spark, tables_dir, root

    @cached_property
    def accounts(self) -> DataFrame:
        return scan_table(self._spark, self._tables_dir, "dim_accounts")

    @cached_property
    def users(self) -> DataFrame:
        return scan_table(self._spark, self._tables_dir, "dim_users")

    @cached_property
    def sessions(self) -> DataFrame:
        return self._sessions[0].read(self._sessions[1])

    @cached_property
    def _sessions(self) -> tuple[VersionedTable, int]:
        return self._curated("fact_user_sessions", SESSIONS, "session_start_ts", latest_session_versions)

    def account_sketches(self) -> DataFrame:
        """``activity_date`` and ``accounts``, a distinct-count sketch of the accounts with a session that day.

        A day is summed up once, when it has changed.  Sketches of several days
        can be merged, so longer spans need no sessions.
        """
        table, version = self._sessions
        days, folders = table.parts(version), []
        for commit in sorted(set(days.values())):
            folder = os.path.join(self._root, "account-sketches", commit)
            done = first_complete(self._spark, folder)
            if done is None:
                done = os.path.join(folder, "run-" + uuid.uuid4().hex[:12])
                rows = table.rows({day: c for day, c in days.items() if c == commit})
                sketch = F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts")
                rows.groupBy(calendar_day("session_start_ts").alias("activity_date")).agg(sketch, F.lit(commit).alias("commit")).coalesce(1).write.parquet(done)
            folders.append(done)
        schema = "activity_date date, accounts binary, commit string"
        if not folders:
            return self._spark.createDataFrame([], schema).drop("commit")
        current = self._spark.createDataFrame(sorted(days.items()), "day string, commit string").select(F.to_date("day").alias("activity_date"), "commit")
        return self._spark.read.schema(schema).parquet(*folders).join(F.broadcast(current), ["activity_date", "commit"]).drop("commit")

    @cached_property
    def attempts(self) -> DataFrame:
        # Copies of an attempt are equal in all columns.
        table, version = self._curated("fact_stage_attempts", ATTEMPTS, "attempt_ts", DataFrame.distinct, key="attempt_id")
        return table.read(version)

    def linked_sessions(self, cfg: Settings) -> DataFrame:
        """Sessions with what :func:`retentionkit.operators.sessions.link_sessions` finds, worked out once for each state of the table."""
        rule = hashlib.sha1(repr((cfg.split_reason, cfg.max_gap_sec)).encode()).hexdigest()[:8]
        folder = os.path.join(self._root, "session-links", f"{self._sessions[1]:010d}-{rule}")
        done = first_complete(self._spark, folder)
        if done is None:
            done = os.path.join(folder, "run-" + uuid.uuid4().hex[:12])
            link_sessions(self.sessions, cfg).write.parquet(done)
        return read_parquet(self._spark, done)

    def _curated(self, name: str, schema: T.StructType, start: str, merge: Callable[[DataFrame], DataFrame], key: str | None = None) -> tuple[VersionedTable, int]:
        def scan(*files: str) -> DataFrame:
            return check_schema(self._spark.read.parquet(*files), schema, name)

        table = VersionedTable(self._spark, os.path.join(self._root, name), schema, calendar_day(start), key)
        return table, table.take_in(table_path(self._spark, self._tables_dir, name), scan, merge)
