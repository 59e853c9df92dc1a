"""Play sessions stitched from fragments as they arrive, with state kept for each account.

An account's state holds the newest version of its fragments, one entry a week.
New fragments change their own weeks; only chains that these weeks or their
neighbours hold a part of are followed again.  So a small batch costs what its
own accounts have in a few weeks, and a late fragment still finds its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from retentionkit.config import Settings
from retentionkit.functions.expr import epoch_seconds

STITCHED = (
    "session_id long, account_id long, user_id long, session_start_ts timestamp_ntz, session_end_ts timestamp_ntz, "
    "end_reason string, session_duration_sec long, crash_count long, fragment_count int"
)
FRAGMENT = "struct<start: long, session_id: long, ingested: long, end: long, reason: string, seconds: long, crashes: long, user_id: long>"
Session = Row(*(column.split()[0] for column in STITCHED.split(", ")))
START, ID, INGESTED, END, REASON, SECONDS, CRASHES, USER = range(8)
WEEK = 7 * 86_400_000_000
WEEKS_HELD = 50
"""Weeks of one account kept at hand while its rows are handled; others are read from the state again."""
ROWS_AT_ONCE = 10_000
"""Arrivals of one account merged at once; more follow in further steps."""


def _micros(ts: str) -> Column:
    return (epoch_seconds(ts) * 1_000_000).cast("long")


def _wall_clock(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _total(values: Iterator[int | None]) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


class AccountChains(StatefulProcessor):
    """Gives a row for each fragment whose chain may have changed: its whole session, or no fragments if it continues one."""

    def __init__(self, split_reason: str, max_gap_micros: int):
        self.split_reason, self.max_gap = split_reason, max_gap_micros

    def init(self, handle) -> None:
        self.weeks = handle.getMapState("weeks", "week long", f"fragments array<{FRAGMENT}>")

    def _hold(self, week: int, fragments: list[tuple]) -> list[tuple]:
        if len(self.held) >= WEEKS_HELD:
            self.held.clear()
        self.held[week] = fragments
        return fragments

    def _week(self, week: int) -> list[tuple]:
        return self.held[week] if week in self.held else self._hold(week, [tuple(f) for f in self.weeks.getValue((week,))[0]])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self.held: dict[int, list[tuple]] = {}
        known, changed = {k[0] for k in self.weeks.keys()}, set()
        while some := sorted((tuple(r)[1:] for r in islice(rows, ROWS_AT_ONCE)), key=lambda f: f[START]):
            for week, arrived in groupby(some, key=lambda f: f[START] // WEEK):
                newest: dict[int, tuple] = {}
                for f in [*(self._week(week) if week in known else ()), *arrived]:
                    if f[ID] not in newest or f[INGESTED] > newest[f[ID]][INGESTED]:
                        newest[f[ID]] = f
                self.weeks.updateValue((week,), (self._hold(week, sorted(newest.values(), key=lambda f: f[:INGESTED])),))
                known.add(week)
                changed.add(week)
        for chain in self._chains(sorted(known), changed):
            first, last = chain[0], chain[-1]
            seconds, crashes = _total(f[SECONDS] for f in chain), _total(f[CRASHES] for f in chain)
            yield Session(first[ID], key[0], first[USER], first[START], last[END], last[REASON], seconds, crashes, len(chain))
            for f in chain[1:]:
                yield Session(f[ID], key[0], f[USER], f[START], None, None, None, None, 0)

    def _continues(self, last: tuple, first: tuple) -> bool:
        return last[REASON] == self.split_reason and last[END] is not None and first[START] - last[END] < self.max_gap

    def _chains(self, weeks: list[int], changed: set[int]) -> Iterator[list[tuple]]:
        """All chains with a fragment in a changed week or in the active week before or after one, each once."""
        done = 0
        for i in (i for i, week in enumerate(weeks) if week in changed):
            if i + 2 <= done:
                continue
            at = max(i - 1, done)
            while at > done and self._continues(self._week(weeks[at - 1])[-1], self._week(weeks[at])[0]):
                at -= 1
            chain: list[tuple] = []
            while at < len(weeks):
                fragments = self._week(weeks[at])
                if at > i + 1 and not self._continues(chain[-1], fragments[0]):
                    break
                for f in fragments:
                    if chain and not self._continues(chain[-1], f):
                        yield chain
                        chain = []
                    chain.append(f)
                at += 1
            if chain:
                yield chain
            done = at


def follow_chains(sessions: DataFrame, cfg: Settings) -> DataFrame:
    """From a stream of session versions, the sessions that each batch changes, with the columns of ``STITCHED``.

    ``fragment_count`` 0 marks a fragment that is no session of its own (any more).
    """
    fragments = sessions.select(
        "account_id", _micros("session_start_ts").alias("start"), "session_id", _micros("ingested_at").alias("ingested"), _micros("session_end_ts").alias("end"),
        F.col("end_reason").alias("reason"), F.col("session_duration_sec").cast("long").alias("seconds"), F.col("crash_count").cast("long").alias("crashes"), "user_id",
    )
    raw = STITCHED.replace("timestamp_ntz", "long")
    chains = AccountChains(cfg.split_reason, int(cfg.max_gap_sec * 1_000_000))
    found = fragments.groupBy("account_id").transformWithState(chains, raw, "Update", "None")
    return found.withColumns({c: _wall_clock(c) for c in ("session_start_ts", "session_end_ts")})


def newest_change(rows: DataFrame) -> DataFrame:
    """The rows of each session's newest ``change``, without fragments that continue another session."""
    columns = [c for c in rows.columns if c != "session_id"]
    newest = rows.groupBy("session_id").agg(F.max_by(F.struct(*columns), "change").alias("row"))
    return newest.select("session_id", "row.*").where("fragment_count > 0").select(*rows.columns)
