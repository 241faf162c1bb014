"""Parse bronze strings into typed values. Invalid input returns null instead of raising.

Spark's casts accept input that is invalid for the feeds (non-ASCII digits, control
characters, a bare year, time zone names), so values are validated by regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, nullif, regexp_extract, when
from pyspark.sql.types import DecimalType

from tickledger.functions.money import PRICE

_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Zero with an exponent (the cast rejects it) or an underflow (the cast takes minutes or fails).
_ZERO_OR_UNDERFLOW = (
    rf"^ *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE]\+?|{_MANTISSA}[eE]-0*[1-9]\d{{3}})\d+ *\z"
)

_DATE = r"\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP = rf"^{_DATE}[T ]\d\d:\d\d{_SECONDS}(?:{_ZONE})\z"
_ANY_TIMESTAMP = rf"^ *({_DATE})(?:[T ](\d\d:\d\d)({_SECONDS})?({_ZONE})?)? *\z"


def parse_decimal(text: Column, as_type: DecimalType = PRICE) -> Column:
    """Parse a number with optional sign, point, exponent and padding, rounding to `as_type`."""
    return coalesce(
        when(text.rlike(_NUMBER), text.try_cast(as_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW), lit(0).cast(as_type)),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. Defaults to UTC."""

    def get_group(index: int, default: str | None) -> Column:
        matched = regexp_extract(text, _ANY_TIMESTAMP, index)
        return coalesce(nullif(matched, lit("")), lit(default))

    normalized = concat(
        get_group(1, None),
        lit("T"),
        get_group(2, "00:00"),
        get_group(3, ":00"),
        get_group(4, "Z"),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def whole_number(value: Column) -> Column:
    """Truncate a double to a bigint, returning null on overflow."""
    return when(value < 2.0**63, value.try_cast("bigint"))
