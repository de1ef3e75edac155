"""Calendar parts of epoch-second timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(seconds: str | Column) -> Column:
    """Whole days since 1970-01-01 (UTC), rounding toward minus infinity."""
    return F.floor(_col(seconds) / SECONDS_PER_DAY)


def utc_date(seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-second timestamp."""
    return F.date_from_unix_date(epoch_day(seconds).cast("int"))


def utc_year(seconds: str | Column) -> Column:
    return F.year(utc_date(seconds))


def utc_month(seconds: str | Column) -> Column:
    """'YYYY-MM' of an epoch-second timestamp in UTC."""
    return F.date_format(utc_date(seconds), "yyyy-MM")


def month_index(seconds: str | Column) -> Column:
    """Months since 1970-01 (UTC), for month arithmetic."""
    d = utc_date(seconds)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock (zone-less) UTC timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
