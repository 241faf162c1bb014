"""Anomaly scoring of each trade against the account's other trades.

The four component scores are surprisals in nats, so they can be summed:

- size: the log quantity relative to the account's mean and variance;
- price: the gap to the last quote relative to the ticker's typical gaps or, without a quote,
  the price itself relative to the ticker's other trades;
- ticker and timing: how rarely the account trades this ticker, or in this hour of the day.

Account statistics are leave-one-out, so an outlier cannot mask itself. They are also smoothed
with a firm-wide prior, which limits false positives for accounts with a short history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    struct,
    var_pop,
    when,
)

from tickledger.analytics.trading import with_quotes
from tickledger.functions.utc import HOUR, period_index
from tickledger.workspace import materialize

# Weight of the firm-wide prior, as a pseudo-count of trades.
PRIOR_TRADES = 5.0
# Score assigned to a missing or non-positive quantity or price.
INVALID_VALUE_SCORE = 20.0
REVIEW_THRESHOLD = 15.0

# Sizes and price gaps have heavy tails, so they are scored by a Student t distribution.
_DEGREES_OF_FREEDOM = 5.0
_MIN_SIZE_VARIANCE = 0.01
_MIN_PRICE_SPREAD = 0.001
# Converts an interquartile range to a standard deviation, assuming a normal distribution.
_SPREAD_PER_IQR = 0.7413

_OUTPUT_COLUMNS = (
    "trade_id",
    "account_id",
    "ticker",
    "trade_type",
    "quantity",
    "price",
    "traded_at",
)


def unusual_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return all trades with their component scores, total score, main reason and review flag."""
    features = materialize(
        _with_features(with_quotes(trades.select(*_OUTPUT_COLUMNS), prices))
    )
    size = col("size")
    firm_stats = features.agg(count("*"), avg(size), var_pop(size)).first()
    trade_count = max(firm_stats[0], 1)
    firm_mean = firm_stats[1] or 0.0
    firm_variance = firm_stats[2] or 0.0

    by_ticker = materialize(_build_ticker_profiles(features, trade_count))
    by_hour = materialize(_build_account_profiles(features, trade_count))
    enriched = features.join(by_ticker, ["account", "symbol"]).join(
        by_hour, ["account", "hour"]
    )
    scores = {
        "size": _score_if_valid(
            size.isNotNull(), _size_anomaly_score(firm_mean, firm_variance)
        ),
        "price": _score_if_valid(col("price") > 0, _price_anomaly_score()),
        "ticker": _rarity_score("symbol"),
        "timing": _rarity_score("hour"),
    }
    scored = enriched.select(
        *_OUTPUT_COLUMNS,
        "quote_price",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
    )
    components = {name: col(f"{name}_score") for name in scores}
    total_score = sum(components.values())
    max_score = greatest(*components.values())
    reasons = [when(score == max_score, name) for name, score in components.items()]
    return scored.withColumns(
        {
            "unusual_score": total_score,
            "main_reason": coalesce(*reasons),
            "needs_review": total_score >= REVIEW_THRESHOLD,
        }
    )


def _with_features(quoted_trades: DataFrame) -> DataFrame:
    """Add features and non-null join keys, so trades with no account, ticker or time are scored."""
    price = col("price").cast("double")
    quote = col("quote_price").cast("double")
    return quoted_trades.withColumns(
        {
            "account": struct("account_id"),
            "symbol": struct("ticker"),
            "hour": coalesce(pmod(period_index("traded_at", HOUR), lit(24)), lit(-1)),
            "size": log("quantity"),
            "level": log(price),
            "gap": log(price) - log(quote),
        }
    )


def _with_smoothed_weights(
    counts: DataFrame, firm_counts: DataFrame, category_column: str, trade_count: int
) -> DataFrame:
    """Add each account's category counts, smoothed with the firm-wide prior, and their maximum."""
    weight = col("trades") + PRIOR_TRADES * col("firm_trades") / trade_count
    return counts.join(materialize(firm_counts), category_column).withColumns(
        {
            f"{category_column}_weight": weight,
            f"{category_column}_favourite": F.max(weight).over(
                Window.partitionBy("account")
            ),
        }
    )


def _robust_stats(column: str) -> list[Column]:
    """Return outlier-robust aggregates for a column: its median and IQR-based spread."""
    quartiles = percentile_approx(column, [0.25, 0.5, 0.75])
    spread = greatest(
        (quartiles[2] - quartiles[0]) * _SPREAD_PER_IQR, lit(_MIN_PRICE_SPREAD)
    )
    return [quartiles[1].alias(f"usual_{column}"), spread.alias(f"{column}_spread")]


def _build_ticker_profiles(features: DataFrame, trade_count: int) -> DataFrame:
    """Return one row per account and ticker, with smoothed weights and ticker price statistics."""
    ticker_stats = features.groupBy("symbol").agg(
        count("*").alias("firm_trades"), *_robust_stats("gap"), *_robust_stats("level")
    )
    counts = features.groupBy("account", "symbol").agg(count("*").alias("trades"))
    return _with_smoothed_weights(counts, ticker_stats, "symbol", trade_count).drop(
        "trades", "firm_trades"
    )


def _build_account_profiles(features: DataFrame, trade_count: int) -> DataFrame:
    """Return one row per account and hour, with smoothed weights and account trade size moments."""
    size = col("size")
    moments = {
        "sized": count(size),
        "size_sum": F.sum(size),
        "size_squares": F.sum(size * size),
    }
    counts = features.groupBy("account", "hour").agg(
        count("*").alias("trades"),
        *(total.alias(name) for name, total in moments.items()),
    )
    firm_counts = features.groupBy("hour").agg(count("*").alias("firm_trades"))
    account_totals = {
        name: F.sum(name).over(Window.partitionBy("account")) for name in moments
    }
    profiles = _with_smoothed_weights(
        counts, firm_counts, "hour", trade_count
    ).withColumns(account_totals)
    return profiles.drop("trades", "firm_trades")


def _score_if_valid(is_valid: Column, score: Column) -> Column:
    return when(is_valid, score).otherwise(INVALID_VALUE_SCORE)


def _price_anomaly_score() -> Column:
    def robust_z_score(column: str) -> Column:
        return (col(column) - col(f"usual_{column}")) / col(f"{column}_spread")

    return _tail_anomaly_score(
        coalesce(robust_z_score("gap"), robust_z_score("level")) ** 2
    )


def _size_anomaly_score(firm_mean: float, firm_variance: float) -> Column:
    size = col("size")
    firm_mean_square = firm_variance + firm_mean**2
    effective_count = col("sized") - 1 + PRIOR_TRADES
    mean = (col("size_sum") - size + PRIOR_TRADES * firm_mean) / effective_count
    mean_square = (
        col("size_squares") - size**2 + PRIOR_TRADES * firm_mean_square
    ) / effective_count
    variance = greatest(mean_square - mean**2, lit(_MIN_SIZE_VARIANCE))
    return _tail_anomaly_score((size - mean) ** 2 / variance)


def _tail_anomaly_score(squared_z_score: Column) -> Column:
    """Return the Student t negative log-likelihood of a value, relative to the mode."""
    return (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z_score / _DEGREES_OF_FREEDOM)


def _rarity_score(category_column: str) -> Column:
    """Return the log frequency ratio of the account's most common category to this one."""
    return log(
        (col(f"{category_column}_favourite") - 1)
        / (col(f"{category_column}_weight") - 1)
    )
