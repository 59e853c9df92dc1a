"""Session fragments: the default cleaning rule, its duration adjustment, and stitching.

The client cuts a session at midnight: the fragment before midnight ends with
``DAY_CHANGE`` and a continuation fragment starts a few seconds later.  Three
treatments are provided:

* ``clean_sessions`` drops a fragment whose predecessor ended with
  ``DAY_CHANGE`` (or NULL) less than ``max_gap_sec`` before it (or at an
  unknown time).  Under SQL's three-valued logic this also drops every
  account's first fragment; the rule is kept as it is for comparability.
* ``adjust_session_duration`` adds the next fragment's duration to a
  ``DAY_CHANGE`` fragment only when the next *surviving* fragment is close,
  which rarely happens because the continuation itself was removed.
* ``stitch_sessions`` folds continuations into the fragment they continue and
  keeps first sessions: one row per real play session.

All ordered steps go through :mod:`retentionkit.operators.sequence`, which
splits each account's timeline by time and row count, so a very active account
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT, Settings
from retentionkit.functions.expr import calendar_day, day_diff, gap_seconds
from retentionkit.operators import sequence

ORDER = ("session_start_ts", "session_id")
BUCKET = "__ts_bucket"
ORIGIN = "__origin"
CLEAN_COLUMNS = [
    "session_id",
    "account_id",
    "user_id",
    "session_start_ts",
    "session_end_ts",
    "session_duration_sec",
    "end_reason",
    "crash_count",
]


def split_by_start(sessions: DataFrame, cfg: Settings, counted: DataFrame | None = None, ts: str = "session_start_ts") -> DataFrame:
    """Add ``BUCKET``, the part of its account's timeline that each row is in, for ordered steps.

    Rows derived from sessions take the parts of those sessions, ``counted``.
    """
    counted = sessions if counted is None else counted
    crowded = sequence.crowded_spans(counted, "account_id", "session_start_ts", cfg.order_bucket_seconds, cfg.rows_per_split)
    return sequence.split_timelines(sessions, crowded, "account_id", ts, cfg.order_bucket_seconds, BUCKET)


def _split_rule(reason_col: str, gap, cfg: Settings):
    """``reason = split_reason AND gap < max_gap_sec`` under three-valued logic."""
    return (F.col(reason_col) == F.lit(cfg.split_reason)) & (gap < F.lit(cfg.max_gap_sec))


def _with_predecessor(sessions: DataFrame, cfg: Settings, next_cols=()) -> DataFrame:
    if ORIGIN in sessions.columns:
        return sessions
    b = split_by_start(sessions, cfg)
    return sequence.neighbours(
        b, "account_id", ORDER, BUCKET, prev=["end_reason", "session_end_ts"], next=list(next_cols)
    )


def _kept_by_reference_rule(cfg: Settings):
    removed = _split_rule("prev_end_reason", gap_seconds("prev_session_end_ts", "session_start_ts"), cfg)
    return F.coalesce(~removed, F.lit(False))


def clean_sessions(sessions: DataFrame, cfg: Settings = DEFAULT, keep_columns=None) -> DataFrame:
    """Sessions that survive the default cleaning rule, columns unchanged.

    ``sessions`` may carry extra columns (for example a joined device tier);
    ``keep_columns`` selects the output (default: the eight session columns).
    """
    cols = list(keep_columns) if keep_columns is not None else CLEAN_COLUMNS
    marked = _with_predecessor(sessions, cfg)
    return marked.where(_kept_by_reference_rule(cfg)).select(*cols)


def adjust_session_duration(sessions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Cleaned sessions plus ``adj_duration_sec`` (the default duration merge).

    ``next_raw`` is the following fragment before cleaning; ``next_kept`` the
    following fragment after cleaning.  A ``DAY_CHANGE`` survivor whose
    ``next_kept`` starts under ``max_gap_sec`` after its end gets
    ``next_raw``'s duration added (NULL as 0).
    """
    if ORIGIN in sessions.columns:
        return _with_merged_duration(sessions.where(_kept_by_reference_rule(cfg)).withColumnRenamed("next_session_duration_sec", "next_raw_duration"), cfg)
    marked = _with_predecessor(sessions, cfg, next_cols=["session_duration_sec"])
    kept = marked.where(_kept_by_reference_rule(cfg)).select(
        *CLEAN_COLUMNS, F.col("next_session_duration_sec").alias("next_raw_duration"), BUCKET
    )
    return _with_merged_duration(_next_kept(kept), cfg)


def _next_kept(kept: DataFrame) -> DataFrame:
    return sequence.neighbours(kept, "account_id", ORDER, BUCKET, next=["session_start_ts"], prefix_next="kept_next_")


def _with_merged_duration(kept: DataFrame, cfg: Settings) -> DataFrame:
    merge = (F.col("end_reason") == F.lit(cfg.split_reason)) & (
        gap_seconds("session_end_ts", "kept_next_session_start_ts") < F.lit(cfg.max_gap_sec)
    )
    adj = F.when(
        F.coalesce(merge, F.lit(False)),
        F.col("session_duration_sec") + F.coalesce(F.col("next_raw_duration"), F.lit(0)),
    ).otherwise(F.col("session_duration_sec"))
    return kept.select(*CLEAN_COLUMNS, adj.cast("long").alias("adj_duration_sec"))


def with_origin(sessions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Session fragments with ``__origin``: the ``session_id`` of the real session each belongs to.

    A fragment continues its predecessor when the predecessor ended with
    ``split_reason`` and the gap is under ``max_gap_sec`` (negative gaps
    included; a NULL end or reason means no continuation).
    """
    if ORIGIN in sessions.columns:
        return sessions
    return _mark_origin(_with_predecessor(sessions, cfg), cfg)


def _mark_origin(marked: DataFrame, cfg: Settings) -> DataFrame:
    is_cont = F.coalesce(
        _split_rule("prev_end_reason", gap_seconds("prev_session_end_ts", "session_start_ts"), cfg), F.lit(False)
    )
    marked = marked.withColumn("__is_cont", is_cont)
    return sequence.fill_forward(
        marked,
        "account_id",
        ORDER,
        BUCKET,
        F.when(~F.col("__is_cont"), F.col("session_id")),
        ORIGIN,
    )


def link_sessions(sessions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Session fragments with all that the functions of this module look up in their neighbours.

    Adds the predecessor's end, the successor's duration, the start of the next
    fragment that cleaning keeps (for fragments kept themselves), and the real
    session each belongs to.  The other functions take such rows as they take
    plain ones, and then need no window of their own.
    """
    marked = _with_predecessor(sessions, cfg, next_cols=["session_duration_sec"])
    kept = _next_kept(marked.where(_kept_by_reference_rule(cfg)).select("account_id", *ORDER, BUCKET))
    added = ["prev_end_reason", "prev_session_end_ts", "next_session_duration_sec", ORIGIN, "kept_next_session_start_ts"]
    found = _mark_origin(marked, cfg).join(kept.select("session_id", "kept_next_session_start_ts"), "session_id", "left")
    return found.select(*sessions.columns, *added)


def stitch_sessions(sessions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per real play session, midnight continuations folded into their origin."""
    return fold_fragments(with_origin(sessions, cfg))


def fold_fragments(fragments: DataFrame, *extra: Column) -> DataFrame:
    """One row per real session from the rows of :func:`with_origin`, with any ``extra`` aggregates.

    The origin gives ``session_id``, ``user_id`` and start; the last fragment
    gives the end and reason; durations and crashes are summed (NULL when all
    are NULL).
    """
    stitched = fragments.groupBy("account_id", "__origin").agg(
        F.min(F.struct("session_start_ts", "session_id", "user_id")).alias("first"),
        F.max(F.struct("session_start_ts", "session_id", "session_end_ts", "end_reason")).alias("last"),
        F.sum("session_duration_sec").alias("session_duration_sec"),
        F.sum(F.col("crash_count").cast("long")).alias("crash_count"),
        F.count(F.lit(1)).cast("int").alias("fragment_count"),
        *extra,
    )
    added = stitched.columns[7:]
    return stitched.select(
        F.col("first.session_id").alias("session_id"),
        "account_id",
        F.col("first.user_id").alias("user_id"),
        F.col("first.session_start_ts").alias("session_start_ts"),
        F.col("last.session_end_ts").alias("session_end_ts"),
        F.col("last.end_reason").alias("end_reason"),
        F.col("session_duration_sec").cast("long").alias("session_duration_sec"),
        F.col("crash_count").cast("long").alias("crash_count"),
        "fragment_count",
        *added,
    )


def daily_activity(
    sessions: DataFrame,
    cohorts: DataFrame,
    cfg: Settings = DEFAULT,
    seconds_col: str = "adj_duration_sec",
) -> DataFrame:
    """Per cohort account and day index 0..max_day_idx: session count and summed seconds.

    ``sessions`` are already cleaned or stitched; ``cohorts`` has
    ``account_id``, ``first_login_day`` and any further columns to keep.
    Idle days are absent.  Sessions are summed per account and day before the
    join, so a very active account meets its cohort row as one row a day.
    """
    days = sessions.groupBy("account_id", calendar_day("session_start_ts").alias("__day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(seconds_col).cast("long").alias("seconds")
    )
    joined = days.join(cohorts, "account_id").withColumn("day_idx", day_diff("first_login_day", "__day"))
    return joined.where(F.col("day_idx").between(0, cfg.max_day_idx)).drop("__day")
