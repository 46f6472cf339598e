"""SQL expressions for timezone-naive timestamps, independent of the session time zone."""

import re
from datetime import datetime, timedelta

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_END_OF_DAY = re.compile(r"(\d{4}-\d{2}-\d{2})[ T]24:00(:00(\.0+)?)?")


def parse_timestamp(timestamp: str | datetime) -> datetime:
    """Parse an ISO 8601 string as a naive datetime, treating hour 24 as midnight of the next day.

    Spark's cast rejects hour 24, and ``try_cast`` converts it to a null that matches no rows.
    """
    if isinstance(timestamp, str):
        if end_of_day := _END_OF_DAY.fullmatch(timestamp):
            return datetime.fromisoformat(end_of_day[1]) + timedelta(days=1)
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {timestamp}")
    return timestamp


def timestamp_literal(timestamp: str | datetime) -> str:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown to Parquet scans."""
    return f"TIMESTAMP_NTZ '{parse_timestamp(timestamp).isoformat(sep=' ')}'"


def hour_number(timestamp: str) -> str:
    """Return the number of hours since the epoch. As a join key, this is twice as fast as a timestamp."""
    return f"(24L * unix_date(CAST({timestamp} AS DATE)) + hour({timestamp}))"


def start_of_hour(epoch_hour: str) -> str:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return f"({EPOCH} + INTERVAL 1 HOUR * {epoch_hour})"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour.

    Avoids ``date_trunc``, which uses the session time zone and shifts timestamps during DST transitions.
    """
    return start_of_hour(hour_number(timestamp))


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a naive UTC timestamp."""
    return f"({EPOCH} + INTERVAL 1 SECOND * {seconds})"


def from_utc(timestamp: str, time_zone: str) -> str:
    """Convert a naive UTC timestamp to local time in ``time_zone``."""
    return f"convert_timezone('UTC', '{time_zone}', {timestamp})"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, rounded down.

    Avoids ``timestampdiff``, which uses the session time zone.
    """
    return f"CAST(floor(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6))) AS BIGINT)"
