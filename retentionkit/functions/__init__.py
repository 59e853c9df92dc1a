"""Column-level helpers that hide SQL dialect traps."""

from retentionkit.functions.expr import (
    attempt_bin,
    bucket_of,
    calendar_day,
    day_diff,
    epoch_seconds,
    format_fixed,
    gap_seconds,
    ntz,
    payer_label,
    percent,
    round_half_away,
    safe_divide,
)

__all__ = [
    "attempt_bin",
    "bucket_of",
    "calendar_day",
    "day_diff",
    "epoch_seconds",
    "format_fixed",
    "gap_seconds",
    "ntz",
    "payer_label",
    "percent",
    "round_half_away",
    "safe_divide",
]
