"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
