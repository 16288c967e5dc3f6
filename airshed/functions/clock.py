"""UTC date and time helpers based on epoch seconds, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    floor,
    pmod,
    regexp_replace,
    timestamp_seconds,
    trim,
    unix_seconds,
    weekday,
    when,
)

from airshed.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
# Largest absolute value in epoch seconds that fits in a Spark timestamp.
MAX_SECONDS = (2**63 - 1) // 1_000_000

# A date or an epoch day (days since 1970-01-01). Days read from data are always integers, because
# a bad timestamp can fall outside the range of Python's date type.
Day = date | int

_EPOCH = date(1970, 1, 1)
# The Gregorian calendar repeats every 400 years.
_GREGORIAN_CYCLE_DAYS = 146_097

# Components of an ISO 8601 timestamp. Seconds and the UTC offset are optional.
_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r"(?::\d\d(?:\.\d+)?)"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def day_number(day: Day) -> int:
    """Return the number of days since 1970-01-01."""
    return day if isinstance(day, int) else day.toordinal() - _EPOCH.toordinal()


def calendar_day(day: Day) -> tuple[int, int, int]:
    """Return (year, month, day of month), supporting years outside 1 to 9999."""
    cycles, day_offset = divmod(day_number(day), _GREGORIAN_CYCLE_DAYS)
    equivalent_date = _EPOCH + timedelta(day_offset)
    return (
        equivalent_date.year + 400 * cycles,
        equivalent_date.month,
        equivalent_date.day,
    )


def day_text(day: Day) -> str:
    """Format a day as ISO 8601. As in Spark, years outside 0 to 9999 include a sign."""
    year, month, day_of_month = calendar_day(day)
    return f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{month:02}-{day_of_month:02}"


def parse_day(text: str) -> int:
    """Parse a string produced by :func:`day_text` into an epoch day."""
    year, month, day_of_month = map(int, text.rsplit("-", 2))
    cycles, year_offset = divmod(year - _EPOCH.year, 400)
    return cycles * _GREGORIAN_CYCLE_DAYS + day_number(
        date(_EPOCH.year + year_offset, month, day_of_month)
    )


def epoch_seconds(value: date | datetime) -> int:
    """Convert a date (at midnight) or datetime to epoch seconds, treating naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return int(ensure_timezone(value).timestamp())


def ensure_timezone(value: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC."""
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def epoch_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole hours since 1970-01-01."""
    return floor(as_column(seconds) / HOUR)


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return floor(as_column(seconds) / DAY)


def hour_start(epoch_hours: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(as_column(epoch_hours) * HOUR)


def hour_of_day(epoch_hours: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from an epoch hour."""
    return pmod(as_column(epoch_hours), 24).cast("int")


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(epoch_day(seconds).try_cast("int"))


def utc_hour(seconds: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return hour_of_day(epoch_hour(seconds))


def day_of_week(day: ColumnOrName, monday_first: bool = False) -> Column:
    """Return the day of the week (1 to 7), starting on Sunday unless ``monday_first`` is set."""
    return weekday(day) + 1 if monday_first else dayofweek(day)


def floor_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / MINUTE) * MINUTE)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    text = trim(text)
    with_seconds = regexp_replace(
        text, rf"\A({_DATETIME_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    with_offset = regexp_replace(
        with_seconds, rf"\A({_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN})\z", "$1Z"
    )
    return (
        when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}?{_UTC_OFFSET_PATTERN}?\z"
            ),
            with_offset,
        )
        .try_cast("timestamp_ltz")
    )
