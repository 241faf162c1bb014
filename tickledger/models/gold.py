"""Gold layer: portfolio, activity, price and performance metrics built from silver.

Trades and snapshots are aggregated before any join or window. The result has one row per
ticker within an account or a day, and one row per day within a ticker, so window partitions
stay small even when the input is skewed towards a hot account or ticker.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    min_by,
    rank,
    try_sum,
    when,
)

from tickledger.functions.money import (
    AMOUNT,
    UNROUNDED_AMOUNT,
    round_to_cents,
    mean_price,
    notional,
    percent,
    ratio,
)
from tickledger.functions.utc import utc_date
from tickledger.models.silver import BUY, SELL, SNAPSHOT_ORDER
from tickledger.operators.ranking import with_count_rank, with_descending_rank
from tickledger.operators.top_rows import descending, top_per_key
from tickledger.workspace import materialize

MOVING_AVERAGE_ROWS = 7

# Minimum return, in percent, for each performance label.
PERFORMANCE_LABELS = ((5, "STRONG GAIN"), (0, "SLIGHT GAIN"), (-5, "SLIGHT LOSS"))
LOWEST_PERFORMANCE_LABEL = "SIGNIFICANT LOSS"

PROFIT = "PROFIT"
LOSS = "LOSS"
BREAKEVEN = "BREAKEVEN"
ABOVE_AVERAGE = "ABOVE_AVG"
BELOW_AVERAGE = "BELOW_AVG"

BAR_KEY = ("ticker", "price_date")


def trade_value() -> Column:
    """Return a trade's notional value (quantity times price), rounded to cents."""
    return round_to_cents(notional(col("quantity"), col("price")))


def value_for_side(side: str, value: Column) -> Column:
    """Return `value` for trades on the given side, and 0 otherwise."""
    return when(col("trade_type") == side, value).otherwise(0)


def trade_totals(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate trade counts, shares, prices and amounts by side, per known account and ticker."""

    def average_price(side: str) -> Column:
        price = when(col("trade_type") == side, col("price"))
        return mean_price(F.sum(price), count(price))

    totals = trades.groupBy("account_id", "ticker").agg(
        count("*").alias("total_trades"),
        count_if(col("trade_type") == BUY).alias("total_buys"),
        count_if(col("trade_type") == SELL).alias("total_sells"),
        try_sum(value_for_side(BUY, col("quantity"))).alias("total_shares_bought"),
        try_sum(value_for_side(SELL, col("quantity"))).alias("total_shares_sold"),
        average_price(BUY).alias("avg_buy_price"),
        average_price(SELL).alias("avg_sell_price"),
        F.sum(value_for_side(BUY, trade_value())).alias("total_spent"),
        F.sum(value_for_side(SELL, trade_value())).alias("total_received"),
        F.min("traded_at").alias("first_trade_at"),
        F.max("traded_at").alias("last_trade_at"),
    )
    return accounts.select("account_id", "owner_name").join(totals, "account_id")


def trading_activity(totals: DataFrame) -> DataFrame:
    """Add a global activity rank and each ticker's percentage of its account's trades."""
    account_trades = F.sum("total_trades").over(Window.partitionBy("account_id"))
    trade_pct = percent(col("total_trades"), account_trades, places=1).cast("double")
    totals_with_pct = totals.withColumn("pct_of_account_trades", trade_pct)
    ranked = with_count_rank(totals_with_pct, "total_trades", "activity_rank")
    return ranked.select(*totals.columns, "activity_rank", "pct_of_account_trades")


def lifetime_aggregates() -> list[Column]:
    """Return aggregate expressions that roll per-ticker trade totals up to account level."""
    return [
        F.sum("total_trades").alias("lifetime_trades"),
        F.sum("total_spent").alias("lifetime_spent"),
        F.sum("total_received").alias("lifetime_received"),
        F.min("first_trade_at").alias("first_ever_trade"),
        F.max("last_trade_at").alias("last_ever_trade"),
    ]


def get_recent_snapshots(prices: DataFrame) -> DataFrame:
    """Return the latest seven snapshots per ticker, with `place` 1 for the most recent."""
    projected = prices.select("ticker", *SNAPSHOT_ORDER)
    return top_per_key(
        projected, ["ticker"], descending(SNAPSHOT_ORDER), MOVING_AVERAGE_ROWS
    )


def quote_aggregates() -> list[Column]:
    """Return aggregates over recent snapshots: latest close, latest timestamp and mean close."""
    return [
        min_by("close_price", "place").alias("current_price"),
        F.max("fetched_at").alias("price_as_of"),
        (F.sum("close_price").cast("double") / count("*")).alias("price_7day_avg"),
    ]


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest close and mean close over its last seven snapshots (not days)."""
    return get_recent_snapshots(prices).groupBy("ticker").agg(*quote_aggregates())


def with_valuation(priced_positions: DataFrame) -> DataFrame:
    """Add cost basis, market value and unrealized P&L to positions with a `current_price`."""
    shares = col("shares_held")
    cost = col("avg_buy_price")
    price = col("current_price")
    gain = price - cost
    return priced_positions.withColumns(
        {
            "total_invested": round_to_cents(shares * cost),
            "market_value": round_to_cents(shares * price),
            "unrealized_pnl": round_to_cents(shares * gain),
            "pnl_pct": percent(gain, cost),
            "position_status": when(gain > 0, PROFIT)
            .when(gain < 0, LOSS)
            .otherwise(BREAKEVEN),
        }
    )


def portfolio_summary(
    positions: DataFrame, accounts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Value each open position of a known account at its ticker's latest price."""
    priced_positions = positions.join(materialize(latest_prices(prices)), "ticker")
    return with_valuation(
        priced_positions.join(accounts, "account_id").select(
            "account_id",
            "owner_name",
            "email",
            "ticker",
            "shares_held",
            "avg_buy_price",
            "current_price",
            "price_as_of",
            "price_7day_avg",
        )
    )


def portfolio_aggregates() -> list[Column]:
    """Return aggregate expressions over an account's valued positions (one per ticker)."""
    return [
        count("ticker").alias("stocks_held"),
        F.sum("total_invested").alias("total_invested"),
        F.sum("market_value").alias("total_market_value"),
        F.sum("unrealized_pnl").alias("total_unrealized_pnl"),
    ]


def account_performance(portfolio: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarize, label and rank the performance of each account with a priced position."""
    holdings = portfolio.groupBy("account_id", "owner_name", "email").agg(
        *portfolio_aggregates(),
        percent(F.sum("unrealized_pnl"), F.sum("total_invested")).alias(
            "portfolio_return_pct"
        ),
        F.max("pnl_pct").alias("best_position_pnl_pct"),
        F.min("pnl_pct").alias("worst_position_pnl_pct"),
        count_if(col("position_status") == PROFIT).alias("profitable_positions"),
        count_if(col("position_status") == LOSS).alias("losing_positions"),
    )
    lifetime_totals = activity.groupBy("account_id").agg(*lifetime_aggregates())
    return_pct = col("portfolio_return_pct")
    label_cases = [
        when(return_pct >= min_pct, label) for min_pct, label in PERFORMANCE_LABELS
    ]
    labelled = holdings.join(lifetime_totals, "account_id", "left").withColumn(
        "performance_label", coalesce(*label_cases, lit(LOWEST_PERFORMANCE_LABEL))
    )
    return with_descending_rank(labelled, "portfolio_return_pct", "performance_rank")


def bar_aggregates() -> list[Column]:
    """Return daily OHLCV aggregates, using the minimum open and the maximum close."""
    return [
        F.min("open_price").alias("day_open"),
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        F.max("close_price").alias("day_close"),
        try_sum("volume").alias("day_volume"),
        count("*").alias("snapshot_count"),
    ]


def daily_bars(prices: DataFrame) -> DataFrame:
    """Aggregate snapshots into one OHLCV bar per ticker and UTC date."""
    return prices.groupBy("ticker", utc_date("fetched_at").alias("price_date")).agg(
        *bar_aggregates()
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partially aggregated bars into one bar per ticker and date."""
    return partial_bars.groupBy(*BAR_KEY).agg(
        F.min("day_open").alias("day_open"),
        F.max("day_high").alias("day_high"),
        F.min("day_low").alias("day_low"),
        F.max("day_close").alias("day_close"),
        try_sum("day_volume").alias("day_volume"),
        F.sum("snapshot_count").alias("snapshot_count"),
    )


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def moving_average_window() -> WindowSpec:
    """Return a window over the current and up to six preceding rows, regardless of date gaps."""
    return ticker_date_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)


def price_analytics(bars: DataFrame) -> DataFrame:
    """Add range, return, moving averages, momentum signal and volume rank to daily bars."""
    rolling_window = moving_average_window()
    volume_window = Window.partitionBy("price_date").orderBy(
        desc_nulls_last("day_volume")
    )
    close = col("day_close")
    previous_close = col("_previous_close")
    windowed = bars.withColumns(
        {
            "_closes": F.sum(close).over(rolling_window),
            "_close_days": count(close).over(rolling_window).cast("int"),
            "_volumes": F.sum(col("day_volume").cast(AMOUNT)).over(rolling_window),
            "_volume_days": count("day_volume").over(rolling_window),
            "_previous_close": lag(close).over(ticker_date_window()),
        }
    )
    is_above_average = close * col("_close_days") > col("_closes")
    return windowed.select(
        *bars.columns,
        (col("day_high") - col("day_low")).cast(UNROUNDED_AMOUNT).alias("daily_range"),
        percent(close - col("day_open"), col("day_open")).alias("daily_return_pct"),
        mean_price(col("_closes"), col("_close_days")).alias("close_7day_avg"),
        ratio(col("_volumes"), col("_volume_days"), 0)
        .cast("double")
        .alias("volume_7day_avg"),
        when(is_above_average, ABOVE_AVERAGE)
        .otherwise(BELOW_AVERAGE)
        .alias("vs_7day_avg"),
        rank().over(volume_window).cast("bigint").alias("volume_rank_today"),
        previous_close.alias("prev_day_close"),
        (close - previous_close).cast(UNROUNDED_AMOUNT).alias("day_over_day_change"),
    )
