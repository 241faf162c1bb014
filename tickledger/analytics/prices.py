"""Price analytics: daily OHLCV bars, moving averages, volatility, drawdown and feed coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    stddev_samp,
    struct,
    timestamp_micros,
    try_sum,
    unix_micros,
    when,
)

from tickledger.functions.money import TICKS_PER_UNIT, to_ticks
from tickledger.functions.utc import MINUTE, period_index, seconds_between, utc_date
from tickledger.models.gold import (
    ABOVE_AVERAGE,
    MOVING_AVERAGE_ROWS,
    ticker_date_window,
    moving_average_window,
)
from tickledger.models.silver import SNAPSHOT_ORDER
from tickledger.operators.history import PartitionedHistory
from tickledger.operators.top_rows import first_per_key
from tickledger.workspace import materialize


def build_true_daily_bars(prices: DataFrame) -> DataFrame:
    """Build daily OHLCV bars using each day's first non-null open and last close.

    `daily_return` is relative to the ticker's previous bar, and is null unless both closes
    are positive.
    """
    open_struct = struct("fetched_at", "_ingested_at", "open_price")
    bars = prices.groupBy("ticker", utc_date("fetched_at").alias("price_date")).agg(
        F.min(when(isnotnull("open_price"), open_struct))["open_price"].alias(
            "true_open"
        ),
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        F.max(struct(*SNAPSHOT_ORDER))["close_price"].alias("true_close"),
        try_sum("volume").alias("day_volume"),
        count("*").alias("snapshot_count"),
    )
    close = to_ticks(col("true_close"))
    prev_close = lag(close).over(ticker_date_window())
    daily_return = when(
        (close > 0) & (prev_close > 0), (close - prev_close) / prev_close
    )
    return bars.withColumn("daily_return", daily_return)


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute close-to-close returns per ticker and day, dropping nulls."""
    return (
        build_true_daily_bars(prices)
        .select("ticker", "price_date", "daily_return")
        .dropna()
    )


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose ticker is on the watchlist."""
    return df.join(watchlist, "ticker", "left_semi")


def _build_close_history(prices: DataFrame) -> PartitionedHistory:
    return PartitionedHistory.of(
        prices.select("ticker", *SNAPSHOT_ORDER), ["ticker"], SNAPSHOT_ORDER
    )


def compute_moving_average(prices: DataFrame) -> DataFrame:
    """Number each ticker's snapshots and compute the seven-row moving average of the close."""
    history = (
        _build_close_history(prices)
        .moving_sum("closes", to_ticks(col("close_price")), MOVING_AVERAGE_ROWS)
        .running_sum("snapshot_no", lit(1))
    )
    rows_averaged = least("snapshot_no", lit(MOVING_AVERAGE_ROWS))
    return history.rows.select(
        "ticker",
        "snapshot_no",
        "fetched_at",
        "close_price",
        (col("closes") / (rows_averaged * TICKS_PER_UNIT)).alias("moving_avg"),
        rows_averaged.alias("rows_averaged"),
    )


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, breaking ties by the earliest peak and trough."""
    peak_key = struct("close_price", (-unix_micros("fetched_at")).alias("earliness"))
    peaks = (
        _build_close_history(prices.where(col("close_price") > 0))
        .running_max("peak", peak_key)
        .rows
    )
    peak = to_ticks(col("peak.close_price"))
    close = to_ticks(col("close_price"))
    drawdowns = peaks.withColumn("max_drawdown", (peak - close) / peak)
    return first_per_key(
        drawdowns, ["ticker"], [desc("max_drawdown"), *SNAPSHOT_ORDER]
    ).select(
        "ticker",
        "max_drawdown",
        col("peak.close_price").alias("peak_price"),
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        col("close_price").alias("trough_price"),
        col("fetched_at").alias("trough_at"),
    )


def compute_volatility(returns: DataFrame) -> DataFrame:
    """Add the seven-row rolling and overall sample standard deviation of each ticker's returns."""
    stddev = stddev_samp("daily_return")
    return returns.withColumns(
        {
            "returns_used": count("*").over(moving_average_window()),
            "volatility_7": stddev.over(moving_average_window()),
            "volatility_overall": stddev.over(Window.partitionBy("ticker")),
        }
    )


def backtest_momentum(price_analytics: DataFrame) -> DataFrame:
    """Compute how often each signal predicted the direction of the next close, per ticker."""
    close = to_ticks(col("day_close"))
    move_pct = col("move")
    change = lead(close).over(ticker_date_window()) - close
    moves = price_analytics.withColumn("move", when(close > 0, 100 * (change / close)))
    is_hit = when(col("vs_7day_avg") == ABOVE_AVERAGE, move_pct > 0).otherwise(
        move_pct < 0
    )
    return (
        moves.where(move_pct.isNotNull())
        .groupBy("ticker", "vs_7day_avg")
        .agg(
            count("*").alias("signal_days"),
            count_if(move_pct > 0).alias("up_days"),
            count_if(move_pct < 0).alias("down_days"),
            avg(move_pct).alias("mean_move_pct"),
            (count_if(is_hit) / count("*")).alias("hit_rate"),
        )
    )


def compute_feed_coverage(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute the snapshot count and longest gap per watchlist ticker and market day.

    A market day is any day with a price for at least one ticker.
    """
    coverage = materialize(_aggregate_daily_coverage(prices))
    market_days = coverage.agg(collect_set("price_date")).scalar()
    expected = watchlist.select("ticker", market_days.alias("days")).select(
        "ticker", explode("days").alias("price_date")
    )
    return (
        expected.join(coverage, ["ticker", "price_date"], "left")
        .fillna(0, ["snapshot_count", "minutes_covered"])
        .withColumn(
            "last_fetched_at", F.max("last_fetched_at").over(ticker_date_window())
        )
    )


def _aggregate_daily_coverage(prices: DataFrame) -> DataFrame:
    """Aggregate feed coverage per ticker and day.

    Gaps are computed within each minute and then between minutes to keep window partitions small.
    """
    timestamp_counts = prices.groupBy("ticker", "fetched_at").count()
    minute_window = Window.partitionBy("ticker", "minute").orderBy("fetched_at")
    minute_stats = (
        timestamp_counts.withColumn("minute", period_index("fetched_at", MINUTE))
        .withColumn(
            "gap", seconds_between(lag("fetched_at").over(minute_window), "fetched_at")
        )
        .groupBy("ticker", "minute")
        .agg(
            F.sum("count").alias("count"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    day_window = Window.partitionBy("ticker", "price_date").orderBy("minute")
    gap_between_minutes = seconds_between(lag("last").over(day_window), "first")
    return (
        minute_stats.withColumn("price_date", utc_date("first"))
        .withColumn("gap", greatest("gap", gap_between_minutes))
        .groupBy("ticker", "price_date")
        .agg(
            F.sum("count").alias("snapshot_count"),
            count("*").alias("minutes_covered"),
            F.max("gap").alias("longest_gap_seconds"),
            F.max("last").alias("last_fetched_at"),
        )
    )
