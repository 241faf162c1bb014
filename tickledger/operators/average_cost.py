"""Average cost basis, computed by folding over an array of steps with built-in expressions.

Shares and prices are fixed-point integers in ten-thousandths, so the arithmetic is exact.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    element_at,
    greatest,
    lit,
    struct,
    when,
)

from tickledger.functions.money import TICKS_PER_UNIT

# Step types. OPEN overwrites the holding with an opening balance, and its amount is in
# ten-thousandths of a share. BUY and SELL amounts are in whole shares.
OPEN, BUY, SELL = 0, 1, 2

SHARES_TYPE = "decimal(33,0)"
# `shares` is null when there is no position, and `cost` is null when unknown. `memory` is the
# weight, from 0 to 1, of the fold's initial cost in the current average cost.
HOLDING_TYPE = (
    f"struct<shares: {SHARES_TYPE}, cost: bigint, applied: bigint, memory: double>"
)

_BIGINT_DECIMAL_TYPE = "decimal(19,0)"


def holding_struct(
    shares: Column,
    cost: Column,
    applied_count: Column,
    initial_weight: Column | float = 1.0,
) -> Column:
    """Build the holding struct used as the fold's accumulator."""
    return struct(shares, cost, applied_count, lit(initial_weight)).cast(HOLDING_TYPE)


def after_steps(held: Column, steps: Column) -> Column:
    """Apply an array of steps, each with `kind`, `amount`, `price` and `applied`, to a holding."""
    return aggregate(steps, held, after_step)


def after_step(held: Column, step: Column) -> Column:
    """Apply one step to a holding. A sell clamps shares at zero and never opens a position."""
    traded_shares = step.amount * TICKS_PER_UNIT
    applied_count = held.applied + 1
    total_shares = held.shares + traded_shares
    initial_weight = (
        held.memory * held.shares.cast("double") / total_shares.cast("double")
    )
    after_buy = holding_struct(
        total_shares,
        _weighted_average_cost(held.cost, step, total_shares),
        applied_count,
        initial_weight,
    )
    after_sell = holding_struct(
        greatest(held.shares - traded_shares, lit(0)),
        held.cost,
        applied_count,
        held.memory,
    )
    after_first_trade = when(
        step.kind == BUY, holding_struct(traded_shares, step.price, applied_count, 0.0)
    ).otherwise(held)
    return (
        when(
            step.kind == OPEN,
            holding_struct(step.amount, step.price, step.applied, 0.0),
        )
        .when(held.shares.isNull(), after_first_trade)
        .when(step.kind == BUY, after_buy)
        .otherwise(after_sell)
    )


def accumulate_holdings(
    items: Column, initial_holding: Column, update_fn: Callable
) -> Column:
    """Return the holding before each item and after the last one.

    Each step copies the accumulated array, so `items` must be small.
    """
    return aggregate(
        items,
        array(initial_holding).cast(f"array<{HOLDING_TYPE}>"),
        lambda held, item: array_append(held, update_fn(element_at(held, -1), item)),
    )


def _weighted_average_cost(
    cost: Column, purchase: Column, total_shares: Column
) -> Column:
    """Return the new average cost, weighting the purchase price by its fraction of `total_shares`.

    The result is rounded half away from zero. Dividing in two steps keeps every intermediate
    value within 38 digits for any 64-bit quantity.
    """
    sign = when(purchase.price < cost, -1).otherwise(1)
    weighted_delta = purchase.amount.cast(_BIGINT_DECIMAL_TYPE) * F.abs(
        purchase.price - cost
    ).cast(_BIGINT_DECIMAL_TYPE)
    base_cost = (
        sign * cost
        + call_function("div", weighted_delta, total_shares) * TICKS_PER_UNIT
    )
    scaled_remainder = (
        weighted_delta % total_shares * (2 * TICKS_PER_UNIT) + total_shares
    )
    half_ceiling, half_floor = (
        base_cost
        + call_function("div", scaled_remainder - tie_offset, 2 * total_shares)
        for tie_offset in (0, 1)
    )
    return sign * when(half_ceiling > 0, half_ceiling).otherwise(half_floor)
