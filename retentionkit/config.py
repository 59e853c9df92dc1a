"""One frozen settings object for every analysis."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """Parameters of the retention diagnosis.

    cohort_start / cohort_end: half-open window on ``first_login_date`` that
    selects the launch-week accounts.
    as_of: last calendar day of data taken into account for maturity.
    horizon: retention horizon in days (day 7 by default); ``horizons`` are the
    horizons of the campaign table.
    max_day_idx: last day index (inclusive) of the early-life daily metrics.
    split_reason / max_gap_sec: a session fragment that starts less than
    ``max_gap_sec`` seconds after a predecessor that ended with ``split_reason``
    is a continuation of it (the client cuts sessions at midnight).
    chapter: chapter of the progression analyses; ``None`` picks the chapter
    with most drop-offs.
    win_result: the exact ``attempt_result`` value of a win.
    attempt_bins: inclusive (low, high, label) bins for tries at a gate level;
    anything else is ``overflow_bin``.
    top_k: rows kept by the top-campaign report.
    session_mode: ``'reference'`` keeps the original cleaning rule (which drops
    each account's first session); ``'stitched'`` folds midnight continuations
    into their origin and is the better choice for real data.
    order_bucket_seconds / rows_per_split: ordered (lag/lead/rank) computations
    split the timeline of an account with over ``rows_per_split`` rows into spans
    of ``order_bucket_seconds``, and crowded spans further by the second, so a
    very active account never lands in a single task.
    """

    cohort_start: datetime = datetime(2026, 3, 1)
    cohort_end: datetime = datetime(2026, 3, 8)
    as_of: date = date(2026, 3, 14)
    horizon: int = 7
    horizons: tuple[int, ...] = (1, 3, 7)
    max_day_idx: int = 6
    split_reason: str = "DAY_CHANGE"
    max_gap_sec: float = 5.0
    chapter: int | None = 6
    win_result: str = "WIN"
    attempt_bins: tuple[tuple[int, int, str], ...] = field(
        default=((1, 1, "1"), (2, 3, "2-3"), (4, 5, "4-5"), (6, 9, "6-9"))
    )
    overflow_bin: str = "10+"
    top_k: int = 5
    session_mode: str = "reference"
    order_bucket_seconds: int = 86400
    rows_per_split: int = 1_000_000

    @property
    def mature_until(self) -> date:
        """Latest first-login day whose cohort has had ``horizon`` days."""
        return self.as_of - timedelta(days=self.horizon)

    @property
    def login_upper(self) -> datetime:
        """Exclusive upper bound on first login for the all-cohort reports."""
        return datetime.combine(self.as_of + timedelta(days=1), datetime.min.time())

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
