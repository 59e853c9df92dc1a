"""Active accounts per day from a stream, with each day's figures published when it closes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentionkit.functions.expr import calendar_day
from retentionkit.sources.versioned import NO_VALUE, VersionedTable

DAYS_OPEN = 3
"""A day closes so many days after it begins."""
FIGURES = "activity_date date, active_accounts long, late_rows long"


class ActiveDays:
    """Two tables under ``root``.

    ``accounts`` has a row for each account and day.  A batch is merged into
    the days it has rows of, so no day stays in memory, open or closed.
    ``closed`` gets a day's figures once a row has arrived after its close, and
    again only if more of its rows come in: late ones, or rows that arrived in
    time but reach the stream out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        seen = T._parse_datatype_string("activity_date date, account_id long, on_time boolean, late_rows long")
        self.accounts = VersionedTable(spark, os.path.join(root, "accounts"), seen, F.col("activity_date"))
        closed = T._parse_datatype_string(f"{FIGURES}, commit string, clock timestamp_ntz")
        self.closed = VersionedTable(spark, os.path.join(root, "closed"), closed, F.trunc("activity_date", "month"))

    def take_in(self, sessions: DataFrame, batch_id: int) -> None:
        """Adds one micro-batch of sessions and publishes the days that are closed by then."""
        day = calendar_day("session_start_ts")
        on_time = F.col("ingested_at") < F.date_add(day, DAYS_OPEN).cast("timestamp_ntz")
        rows = sessions.select(day.alias("activity_date"), "account_id", on_time.alias("on_time"), (~on_time).cast("long").alias("late_rows"))
        self.accounts.apply_batch(rows, _per_account, batch_id)
        self._close(sessions.agg(F.max("ingested_at")).first()[0], batch_id)

    def _close(self, newest: dt.datetime | None, batch_id: int) -> None:
        # One row a day.
        published = {str(r.activity_date): r for r in self.closed.read().collect()}
        clock = max([r.clock for r in published.values()] + [newest or dt.datetime.min])
        due = {
            day: commit
            for day, commit in self.accounts.parts(self.accounts.version()).items()
            if day != NO_VALUE
            and dt.datetime.fromisoformat(day) + dt.timedelta(days=DAYS_OPEN) <= clock
            and (day not in published or published[day].commit != commit)
        }
        if due:
            commits = self.spark.createDataFrame(sorted(due.items()), "day string, commit string").select(F.to_date("day").alias("activity_date"), "commit")
            figures = _figures(self.accounts.rows(due)).join(F.broadcast(commits), "activity_date").withColumn("clock", F.lit(clock).cast("timestamp_ntz"))
            self.closed.apply_batch(figures, lambda rows: _latest(rows, list(due.values())), batch_id)

    def read(self) -> DataFrame:
        """Figures of every day seen: as published for closed days, as they stand for the others."""
        parts = self.accounts.parts(self.accounts.version())
        closed = self.closed.read()
        held = {str(r.activity_date): r.commit for r in closed.select("activity_date", "commit").collect()}
        changing = {day: commit for day, commit in parts.items() if held.get(day) != commit}
        current = closed.where(~F.col("activity_date").cast("string").isin(sorted(changing)))
        names = [f.name for f in T._parse_datatype_string(FIGURES)]
        return current.select(*names).unionByName(_figures(self.accounts.rows(changing)))


def _per_account(rows: DataFrame) -> DataFrame:
    return rows.groupBy("activity_date", "account_id").agg(F.max("on_time").alias("on_time"), F.sum("late_rows").alias("late_rows"))


def _figures(rows: DataFrame) -> DataFrame:
    return rows.groupBy("activity_date").agg(F.count_if("on_time").alias("active_accounts"), F.sum("late_rows").alias("late_rows"))


def _latest(rows: DataFrame, commits: list[str]) -> DataFrame:
    """One row a day: the one just worked out, if there is one."""
    columns = [c for c in rows.columns if c != "activity_date"]
    newest = rows.groupBy("activity_date").agg(F.max_by(F.struct(*columns), F.struct(F.col("commit").isin(commits), "clock")).alias("row"))
    return newest.select("activity_date", "row.*").select(*rows.columns)
