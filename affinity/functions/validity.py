"""Row checks shared by the split jobs and everything downstream of them.

A rating is usable when it is present, lies on the star scale and has a time;
a play row is usable when its count is a positive integer. Rejected rows are
never dropped silently: the quarantine jobs list them with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 0.5
MAX_STARS = 5.0


def rating_reject_reason(rating: str = "rating", ts: str = "ts") -> Column:
    """First reason a ratings row is rejected, or null for a valid row."""
    r, t = F.col(rating), F.col(ts)
    return (
        F.when(r.isNull(), F.lit("null_rating"))
        .when((r < MIN_STARS) | (r > MAX_STARS), F.lit("rating_out_of_range"))
        .when(t.isNull(), F.lit("null_ts"))
    )


def valid_rating(rating: str = "rating", ts: str = "ts") -> Column:
    r, t = F.col(rating), F.col(ts)
    return r.isNotNull() & (r >= MIN_STARS) & (r <= MAX_STARS) & t.isNotNull()


def play_reject_reason(plays: str = "plays") -> Column:
    p = F.col(plays)
    return F.when(p.isNull(), F.lit("null_plays")).when(p < 1, F.lit("non_positive_plays"))


def valid_play(plays: str = "plays") -> Column:
    p = F.col(plays)
    return p.isNotNull() & (p >= 1)


def log2_bucket(value: Column) -> Column:
    """floor(log2(v)) for v >= 1, computed exactly on integers (no floating log)."""
    v = value.cast("long")
    # Position of the highest set bit: 63 - number of leading zeros.
    return (F.lit(63) - _leading_zeros(v)).cast("int")


def _leading_zeros(v: Column) -> Column:
    # bin() renders the two's-complement bits without leading zeros.
    return F.lit(64) - F.length(F.bin(v))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(86400)).cast("int"))
