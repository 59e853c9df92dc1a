"""Scalar expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Timestamps are ``TIMESTAMP_NTZ`` (wall-clock, no zone); the
helpers never convert through the session time zone, so a calendar day or a
gap in seconds is the same in every session.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; folded to a constant, so filters push down."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end`` (``end - start``)."""
    return F.datediff(end, start)


def gap_seconds(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in exact fractional seconds (decimal); NULL if either is NULL."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l = F.col(later) if isinstance(later, str) else later
    return (l - e).cast("decimal(20,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 wall-clock time, as an exact decimal."""
    return gap_seconds(ntz(_EPOCH), ts)


def bucket_of(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` time bucket a timestamp falls in."""
    return F.floor(epoch_seconds(ts) / F.lit(int(width_seconds))).cast("long")


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Scales first and rounds to an integer, which gives the same digits as
    DuckDB's ``ROUND`` on doubles (plain ``round(x, d)`` on the exact binary
    value differs on ties such as 201/200).
    """
    scale = float(10**digits)
    return F.round(x.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division as double that gives NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` (multiply first), NULL for an empty whole."""
    return safe_divide(part.cast("double") * F.lit(100.0), whole)


def payer_label(flag: Column | str) -> Column:
    """'payer' when the paying flag is true, 'f2p' when false or NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("payer")).otherwise(F.lit("f2p"))


def attempt_bin(n: Column, bins: Sequence[tuple[int, int, str]], overflow: str) -> Column:
    """Label of the inclusive bin holding ``n``; anything unmatched is ``overflow``."""
    expr = None
    for low, high, label in bins:
        cond = n.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(overflow) if expr is None else expr.otherwise(F.lit(overflow))


def format_fixed(x: Column, decimals: int, suffix: str = "") -> Column:
    """Fixed-point text with a dot decimal mark and no grouping, plus a suffix."""
    fmt = "%." + str(int(decimals)) + "f" + suffix.replace("%", "%%")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(fmt, x.cast("double")))


def date_lit(d: date) -> Column:
    return F.lit(d)
