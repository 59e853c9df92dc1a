"""A six-account game, small enough to check every analysis by hand.

All rows are made up for the tests.  Account 1 is active on day 9 but not
day 7 and has a midnight split that hides a crash; account 2 is a churner with
a session on an unknown device and an attempt after its last active day;
account 3 has no session and no paying flag; account 4 is a paying churner
with a gap of exactly 5 s that passes chapter 6 and leaves in chapter 7;
account 5 is in the last mature cohort and retained only through a
continuation row; account 6 logs in on the exclusive upper bound.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from retentionkit.sources import schema
from retentionkit.sources.tables import from_frames


def ts(text: str) -> datetime:
    return datetime.strptime("2026-" + text, "%Y-%m-%d %H:%M:%S")


ACCOUNTS = [
    (1, ts("03-01 08:00:00"), False),
    (2, ts("03-01 09:00:00"), False),
    (3, ts("03-01 10:00:00"), None),
    (4, ts("03-02 08:00:00"), True),
    (5, ts("03-07 12:00:00"), False),
    (6, ts("03-08 00:00:00"), True),
]

USERS = [(10, "low", "ads", "c1"), (20, "high", "ads", "c1"), (30, "mid", "organic", None)]

_S = [
    (101, 1, 10, "03-01 08:00:00", "03-01 08:10:00", 600, "QUIT", 0),
    (102, 1, 10, "03-02 23:49:59", "03-02 23:59:59", 600, "DAY_CHANGE", 0),
    (103, 1, 10, "03-03 00:00:00", "03-03 00:05:00", 300, "CRASH", 1),
    (104, 1, 20, "03-10 08:00:00", "03-10 08:10:00", 600, "QUIT", 0),
    (201, 2, 20, "03-01 09:00:00", "03-01 09:10:00", 600, "QUIT", 0),
    (202, 2, 20, "03-04 09:00:00", "03-04 09:20:00", 1200, "CRASH", 2),
    (203, 2, 99, "03-04 12:00:00", "03-04 12:10:00", 600, "QUIT", 0),
    (401, 4, 30, "03-02 08:00:00", "03-02 08:10:00", 600, "QUIT", 0),
    (402, 4, 30, "03-03 23:49:59", "03-03 23:59:59", 600, "DAY_CHANGE", 0),
    (403, 4, 30, "03-04 00:00:04", "03-04 00:10:04", 600, "QUIT", 0),
    (501, 5, 30, "03-07 12:00:00", "03-07 12:10:00", 600, "QUIT", 0),
    (502, 5, 30, "03-13 23:49:59", "03-13 23:59:59", 600, "DAY_CHANGE", 0),
    (503, 5, 30, "03-14 00:00:00", "03-14 00:02:00", 120, "QUIT", 0),
    (601, 6, 10, "03-08 00:00:00", "03-08 00:10:00", 600, "QUIT", 0),
    (602, 6, 10, "03-09 08:00:00", "03-09 08:10:00", 600, "CRASH", 1),
]

_A = [
    (1, 2, "03-01 09:01:00", 5, 1, "WIN", 0),
    (2, 2, "03-04 09:01:00", 6, 1, "WIN", 0),
    (3, 2, "03-04 09:05:00", 6, 2, "FAIL", 2),
    (4, 2, "03-05 09:00:00", 6, 2, "QUIT", 1),
    (5, 4, "03-03 23:50:00", 6, 1, "FAIL", 1),
    (6, 4, "03-03 23:55:00", 6, 1, "WIN", 0),
    (7, 4, "03-04 00:05:00", 7, 1, "FAIL", 0),
    (8, 1, "03-10 08:01:00", 6, 2, "WIN", 0),
]


def session_rows(rows=_S, ingest_delay=timedelta(hours=1)):
    out = []
    for sid, acc, user, start, end, dur, reason, crash in rows:
        s = ts(start)
        e = ts(end) if end else None
        out.append((sid, acc, user, s, e, dur, reason, crash, (e or s) + ingest_delay))
    return out


def attempt_rows(rows=_A):
    return [(aid, acc, ts(t), ch, lv, res, rev, ts(t) + timedelta(hours=1)) for aid, acc, t, ch, lv, res, rev in rows]


def frames(spark, accounts=ACCOUNTS, users=USERS, sessions=None, attempts=None):
    """Raw DataFrames of the game (sessions and attempts as row tuples, or the defaults)."""
    return (
        spark.createDataFrame(accounts, schema.ACCOUNTS),
        spark.createDataFrame(users, schema.USERS),
        spark.createDataFrame(session_rows() if sessions is None else sessions, schema.SESSIONS),
        spark.createDataFrame(attempt_rows() if attempts is None else attempts, schema.ATTEMPTS),
    )


def tables(spark, **kwargs):
    return from_frames(*frames(spark, **kwargs))
