"""Date and time expressions. All times are UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    get,
    lit,
    make_date,
    pmod,
    split,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

# Transaction times have minute precision, so durations are in minutes.
HOUR = 60
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = r"^(?:19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
_MICROS_PER_SECOND = 1_000_000


def format_report_date(day: Column, month: Column, year: Column) -> Column:
    """Format a report date such as `12/9/2002`, without padding or validation. Null parts are skipped."""
    return concat_ws("/", day, month, year)


def time_with_seconds(time: Column) -> Column:
    """Append seconds to a report time: `6:26` becomes `6:26:00`, and null becomes `00`."""
    return concat_ws(":", time, lit("00"))


def parse_date(year: Column, month: Column, day: Column) -> Column:
    """Parse a date from its parts; null unless they are digits only and form a valid date in 1900 or later."""
    text = concat(year, lit("-"), month, lit("-"), day)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_date_text(text: Column) -> Column:
    """Parse a day/month/year string as a date; null if invalid."""
    parts = split(text, "/", 3)
    return parse_date(get(parts, 2), get(parts, 1), get(parts, 0))


def minute_of_day(time: Column) -> Column:
    """Convert an `H:MM` or `HH:MM` time to minutes since midnight; null if invalid."""
    hours = substring_index(time, ":", 1).try_cast("int")
    minutes = substring_index(time, ":", -1).try_cast("int")
    return when(time.rlike(_TIME_PATTERN), hours * HOUR + minutes)


def date_to_epoch_minute(date: Column) -> Column:
    """Return the start of a date in minutes since the Unix epoch."""
    return unix_date(date).cast("bigint") * DAY


def epoch_minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return timestamp_seconds(epoch_minute * 60)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_second(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return floor_divide(unix_micros(timestamp), _MICROS_PER_SECOND)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor_divide(unix_micros(timestamp), DAY * 60 * _MICROS_PER_SECOND)
    return date_from_unix_date(days.cast("int"))


def month_number(date: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return make_date(
        floor_divide(month_index, 12).cast("int"), month_index % 12 + 1, lit(1)
    )


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on a date, for literals that must not depend on the local time zone."""
    return datetime(year, month, day, tzinfo=timezone.utc)
