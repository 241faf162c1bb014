"""Concentration, value at risk and money-weighted return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickledger.functions.money import notional, percent
from tickledger.functions.utc import DAY, floor_divide, period_index
from tickledger.models.silver import BUY
from tickledger.operators.series import (
    SERIES,
    join_and_explode_series,
    collect_series_per_key,
)
from tickledger.operators.top_rows import top_per_key
from tickledger.workspace import materialize

TOP_HOLDER_COUNT = 3
CONFIDENCE_PERCENT = 95

_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-14


def ticker_exposure(portfolio: DataFrame) -> DataFrame:
    """Return each ticker's top holders, their share of its value, and its share of the book."""
    positions = materialize(portfolio.select("ticker", "account_id", "market_value"))
    ticker_totals = positions.groupBy("ticker").agg(
        count("*").alias("holder_count"), F.sum("market_value").alias("ticker_value")
    )
    book_value = positions.agg(F.sum("market_value")).scalar()
    holder_order = [desc("market_value"), "account_id"]
    top_holders = top_per_key(positions, ["ticker"], holder_order, TOP_HOLDER_COUNT)
    return top_holders.join(ticker_totals, "ticker").select(
        "ticker",
        col("place").cast("bigint").alias("holder_no"),
        "account_id",
        "market_value",
        "holder_count",
        "ticker_value",
        percent(col("market_value"), col("ticker_value")).alias("holder_pct"),
        percent(col("ticker_value"), book_value).alias("book_pct"),
    )


def compute_value_at_risk(portfolio: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each account's one-day 95% value at risk (VaR) by historical simulation.

    Each historical day is a scenario applied to current holdings. An account has at most one
    loss per day, and a day with no return for any of its tickers counts as a zero loss.
    """
    series = collect_series_per_key(
        returns.select("ticker", "price_date", "daily_return"), "ticker"
    )
    day_count = series.select(inline(SERIES)).agg(count_distinct("price_date")).scalar()
    exposure = col("market_value").cast("double").alias("exposure")
    holdings = materialize(
        portfolio.select("account_id", "ticker", "market_value", exposure)
    )
    accounts = (
        holdings.groupBy("account_id")
        .agg(F.sum("market_value").alias("portfolio_value"))
        .join(_compute_scenario_losses(holdings, series), "account_id", "left")
        .withColumn("scenario_count", day_count)
    )
    scenario_count = col("scenario_count")
    scenario_losses = coalesce("losses", array())
    zero_losses = array_repeat(
        lit(0.0), (scenario_count - size(scenario_losses)).cast("int")
    )
    sorted_losses = sort_array(concat(scenario_losses, zero_losses))
    quantile_rank = floor_divide(scenario_count * CONFIDENCE_PERCENT + 99, 100).cast(
        "int"
    )
    return accounts.where(scenario_count > 0).select(
        "account_id",
        "portfolio_value",
        "scenario_count",
        element_at(sorted_losses, quantile_rank).alias("value_at_risk_95"),
        array_max(sorted_losses).alias("worst_loss"),
    )


def _compute_scenario_losses(holdings: DataFrame, series: DataFrame) -> DataFrame:
    """Collect each account's daily scenario losses into an array.

    Holdings are partitioned by account before the series is exploded, which avoids shuffling
    the exploded holding-day rows.
    """
    loss = 0.0 - F.sum(col("exposure") * col("daily_return"))
    return (
        join_and_explode_series(holdings, series, together="account_id")
        .groupBy("account_id", "price_date")
        .agg(loss.alias("loss"))
        .groupBy("account_id")
        .agg(collect_list("loss").alias("losses"))
    )


def money_weighted_return(
    valid_trades: DataFrame, latest_prices: DataFrame
) -> DataFrame:
    """Compute the daily growth factor that compounds an account's purchases to current value.

    Purchases are aggregated by day first, so an account's equation has one term per day.
    """
    prices = materialize(latest_prices)
    purchases = valid_trades.where(
        (col("trade_type") == BUY) & (col("price") > 0)
    ).join(prices.where(col("current_price") > 0), "ticker")
    daily_totals = purchases.groupBy(
        "account_id", period_index("traded_at", DAY).alias("day")
    ).agg(
        count("*").alias("purchases"),
        F.sum(notional(col("quantity"), col("price"))).alias("cost"),
        F.sum(notional(col("quantity"), col("current_price"))).alias("value"),
    )
    cash_flow = struct("day", col("cost").cast("double").alias("cost"))
    accounts = materialize(
        daily_totals.groupBy("account_id").agg(
            F.sum("purchases").alias("purchase_count"),
            F.sum("cost").alias("total_cost"),
            F.sum("value").alias("current_value"),
            F.max("day").alias("last_day"),
            sort_array(collect_list(cash_flow)).alias("outlays"),
        )
    )
    last_days = accounts.select("last_day").union(
        prices.select(period_index("price_as_of", DAY))
    )
    valuations = accounts.withColumn(
        "valuation_day", last_days.agg(F.max("last_day")).scalar()
    )
    ages = transform("outlays.day", lambda day: col("valuation_day") - day + 1)
    growth_udf = arrow_udf(_solve_daily_growth, "double")
    growth = growth_udf(ages, "outlays.cost", col("current_value").cast("double"))
    is_break_even = col("current_value") == col("total_cost")
    return valuations.select(
        "account_id",
        "purchase_count",
        "total_cost",
        "current_value",
        when(is_break_even, 1.0).otherwise(growth).alias("daily_growth"),
    )


def _solve_daily_growth(ages: pa.Array, costs: pa.Array, value: pa.Array) -> pa.Array:
    """Solve sum(cost * g ** age) = value for g, vectorized over a batch of accounts.

    The log of the sum is convex and increasing in ln(g), so Newton's method converges from
    any initial guess. The log-sum-exp trick prevents overflow.
    """
    lengths = ages.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    age = ages.flatten().to_numpy()
    log_cost = np.log(costs.flatten().to_numpy())
    target = np.log(value.to_numpy())
    log_growth = np.zeros(len(target))
    for _ in range(_NEWTON_STEPS):
        exponents = log_cost + age * np.repeat(log_growth, lengths)
        max_exp = np.maximum.reduceat(exponents, offsets)
        terms = np.exp(exponents - np.repeat(max_exp, lengths))
        total = np.add.reduceat(terms, offsets)
        step = (
            (max_exp + np.log(total) - target)
            * total
            / np.add.reduceat(terms * age, offsets)
        )
        log_growth -= step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return pa.array(np.exp(log_growth))
    raise ArithmeticError(f"A growth rate has not settled after {_NEWTON_STEPS} steps")
