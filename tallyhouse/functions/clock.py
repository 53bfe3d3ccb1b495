"""Date and timestamp helpers that are independent of the session time zone.

Sale times are ``timestamp_ntz`` values in UTC. A job's reference time, ``as_of``, is a
``datetime``; naive values are treated as UTC.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, truncated to the second."""
    return to_naive_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal, comparable with sale times."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal, for audit columns."""
    return F.lit(f"{to_naive_utc(dt).isoformat()}Z").cast("timestamp")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def as_of_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` as a ``timestamp_ntz``, defaulting to the query or micro-batch time."""
    return timestamp_ntz_literal(as_of) if as_of else to_utc_ntz(F.current_timestamp())


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def slot_start(timestamp: Column, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to an interval of ``minutes``, which must be a divisor of 60."""
    minute_of_day = (
        F.hour(timestamp) * 60 + F.minute(timestamp) - F.minute(timestamp) % minutes
    )
    return F.timestamp_add(
        "MINUTE", minute_of_day, timestamp.cast("date").cast("timestamp_ntz")
    )
