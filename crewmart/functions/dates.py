"""Date key and calendar period helpers, all independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(value: datetime.datetime) -> datetime.datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if value.tzinfo
        else value
    )


def moment(value: datetime.datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def interval(duration: datetime.timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def month_key(day_key: Column) -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return F.call_function("div", day_key, F.lit(100))


def month_start(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour."""
    date_parts = (
        F.year(timestamp_col),
        F.month(timestamp_col),
        F.dayofmonth(timestamp_col),
    )
    return F.make_timestamp_ntz(*date_parts, F.hour(timestamp_col), F.lit(0), F.lit(0))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if either is null."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def is_quarter(period_col: str) -> Column:
    """Check whether a review period is a quarter label such as ``Q1-2025``."""
    return F.col(period_col).rlike(r"\AQ[1-4]-[1-9][0-9]{3}\z")


def quarter_start(period_col: str) -> Column:
    """Return the first day of a review period, or null if the period is not a quarter label."""
    year = F.substring(period_col, 4, 4).try_cast("int")
    quarter = F.substring(period_col, 2, 1).try_cast("int")
    return F.when(is_quarter(period_col), F.make_date(year, quarter * 3 - 2, F.lit(1)))
