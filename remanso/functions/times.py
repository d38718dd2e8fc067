"""Date and time arithmetic in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def to_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period that contains `timestamp`."""
    return F.timestamp_seconds(
        to_period_index(timestamp, period_seconds) * period_seconds
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        to_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def to_utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing `timestamp`."""
    return F.trunc(to_utc_date(timestamp), "week")


def to_date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
