"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format`` and ``unix_seconds`` convert these timestamps through the session time
zone, which shifts times that fall in a daylight-saving gap. The functions here use epoch offsets
instead, so their results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 15 * SECONDS_PER_MINUTE
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

# The first millisecond of year 1 and the last of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# Patterns for yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm. Year 0000 is rejected because the calendar has no year 0.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_SECONDS_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d\z"
TIMESTAMP_MINUTES_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to seconds since the epoch."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> Column:
    """Convert seconds since the epoch to a timestamp."""
    return F.expr(f"{_EPOCH} + CAST({seconds} AS INTERVAL SECOND)")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds."""
    return F.expr(f"CAST(({end}) - ({start}) AS bigint)")


def to_time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the epoch."""
    return F.expr(f"floor(CAST(({timestamp}) - {_EPOCH} AS bigint) / {bucket_seconds})")


def to_epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return to_time_bucket(timestamp, SECONDS_PER_HOUR)


def from_epoch_hour(hour: str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return from_epoch_seconds(f"({hour}) * {SECONDS_PER_HOUR}")


def to_epoch_day(timestamp: str) -> Column:
    """Convert a timestamp or date to days since the epoch."""
    return F.expr(f"unix_date(CAST({timestamp} AS date))")


def epoch_hour_to_day(hour: str) -> Column:
    """Return the epoch day containing an epoch hour."""
    return F.expr(f"floor(({hour}) / {HOURS_PER_DAY})")


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp floored to the second; null outside the years 1 to 9999."""
    is_in_range = f"{millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}"
    return from_epoch_seconds(f"IF({is_in_range}, floor({millis} / 1000), NULL)")


def parse_timestamp(text: str, pattern: str = TIMESTAMP_SECONDS_PATTERN) -> Column:
    """Parse a valid timestamp that exactly matches ``pattern``; return null for anything else, such as ``NaT``."""
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(f"CAST({timestamp} AS string)")
