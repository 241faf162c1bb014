"""Exact decimal arithmetic for prices and amounts. Rounds half away from zero unless stated."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, signum, try_divide, when
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 4)
BALANCE = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)
UNROUNDED_AMOUNT = DecimalType(38, 4)

TICK = Decimal("0.0001")
TICKS_PER_UNIT = 10_000

# The scale to which Spark rounds the quotient of two 38-digit decimals.
_QUOTIENT_SCALE = 6


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2).cast(AMOUNT)


def notional(quantity: Column, price: Column) -> Column:
    """Multiply an integer quantity by a price without rounding. Supports any 64-bit quantity."""
    return quantity.cast(DecimalType(19, 0)) * price


def to_ticks(price: Column) -> Column:
    """Convert a price to an integer number of ticks (units of 0.0001)."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def from_ticks(ticks: Column) -> Column:
    """Convert an integer number of ticks (units of 0.0001) to a decimal."""
    return ticks * lit(TICK)


def ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide and round once to `places` decimals (at most six). Return null for a zero divisor.

    `round(a / b, 2)` would round twice, turning 0.1249996 into 0.13. Scaling the divisor
    instead makes the division itself round at the requested decimal place.
    """
    factor = 10 ** (_QUOTIENT_SCALE - places)
    quotient = try_divide(
        dividend.cast(UNROUNDED_AMOUNT), divisor.cast(UNROUNDED_AMOUNT) * factor
    )
    return (quotient * factor).cast(DecimalType(38, places))


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded once, or null when `total` is zero."""
    return (ratio(part, total, places + 2) * 100).cast(DecimalType(38, places))


def mean_price(total: Column, weight: Column) -> Column:
    """Compute an average price by dividing a total by a count or share quantity."""
    return ratio(total, weight, PRICE.scale).cast(PRICE)


def nearest_price(value: Column) -> Column:
    """Round a double's exact binary value to the nearest tick, with ties to even.

    Spark's `bround` uses a double's shortest decimal representation, so it treats 1.00005 as a
    tie although the stored value is slightly larger. Splitting the fraction into high and low
    bits keeps the products below exact. Values that overflow the price type return null.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1.0
    low_bits = fraction % 2.0**-30
    floor_ticks = floor(fraction * TICKS_PER_UNIT)
    midpoint_diff = (
        (fraction - low_bits) * TICKS_PER_UNIT - (floor_ticks + 0.5)
    ) + low_bits * TICKS_PER_UNIT
    increment = (
        when(midpoint_diff > 0, 1)
        .when(midpoint_diff == 0, floor_ticks % 2)
        .otherwise(0)
    )
    ticks = (floor(magnitude) * TICKS_PER_UNIT + floor_ticks + increment) * signum(
        value
    ).cast("bigint")
    return when(
        magnitude < 10.0 ** (PRICE.precision - PRICE.scale),
        from_ticks(ticks).cast(PRICE),
    )
