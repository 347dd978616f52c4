"""Calendar parts and durations that do not depend on the session time zone.

``year()`` and ``month()`` render a timestamp in the session time zone. The
forum's calendar is UTC, so these helpers go through the epoch day instead,
which gives the UTC date whatever the session says.
"""

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole epoch seconds, as fractional hours."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 3600.0
