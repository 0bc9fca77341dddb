"""UTC calendar arithmetic on epoch milliseconds.

Everything is integer arithmetic, so results do not depend on the session time zone and stay correct
for the implausible timestamps the feed sometimes sends: zero, negative or far in the future.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_YEAR_10000_MS = 253_402_300_800_000


def to_ms(timestamp: datetime | str) -> int:
    """Convert a datetime or ISO 8601 string to epoch milliseconds, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the whole 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def hour_number(ms: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(ms, HOUR_MS)


def hour_start(ms: Column) -> Column:
    """Truncate ``ms`` to the start of its hour."""
    return ms - F.pmod(ms, F.lit(HOUR_MS))


def hour_of_day(ms: Column) -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.floor(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def hour_label(hour: Column) -> Column:
    """Format an hour number as a report label such as ``4:00``, wrapping at midnight."""
    return F.concat(F.pmod(hour, F.lit(24)).cast("string"), F.lit(":00"))


def is_valid_epoch_ms(ms: Column) -> Column:
    """Check whether ``ms`` falls in the years 1970 to 9999."""
    return (ms >= 0) & (ms < _YEAR_10000_MS)


def utc_date(ms: Column) -> Column:
    """Return the UTC date, or null if it overflows the date type."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def utc_text(ms: Column) -> Column:
    """Format ``ms`` like ``2024-01-15 22:03:09.050``; null outside the years 1970 to 9999."""
    formatted = F.format_string(
        "%s %02d:%02d:%02d.%03d",
        utc_date(ms).cast("string"),
        hour_of_day(ms),
        F.floor(ms % HOUR_MS / MINUTE_MS),
        F.floor(ms % MINUTE_MS / 1000),
        ms % 1000,
    )
    return F.when(is_valid_epoch_ms(ms), formatted)
