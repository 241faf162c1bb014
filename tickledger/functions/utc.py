"""UTC date and time arithmetic based on epoch microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    try_multiply,
    try_subtract,
    unix_micros,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LAST_MILLISECOND_OF_9999 = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("bigint")


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the epoch."""
    return floor_divide(unix_micros(instant), to_micros(duration))


def period_start(instant: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_micros(
        try_multiply(period_index(instant, duration), lit(to_micros(duration)))
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return timestamp_millis(when(millis.between(0, _LAST_MILLISECOND_OF_9999), millis))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_monday(instant: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    day = utc_date(instant)
    return date_sub(day, weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, or null on 64-bit overflow."""
    return try_subtract(unix_micros(end), unix_micros(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp like 2025-02-03T14:30:05.120000+00:00, omitting a zero fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", period_index(instant, SECOND), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(instant), lit(to_micros(SECOND)))
    micros_str = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat(
        concat_ws(".", translate(datetime_str, " ", "T"), micros_str), lit("+00:00")
    )
