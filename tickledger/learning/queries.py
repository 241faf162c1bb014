"""Queries that each train a model on an extract and return the scored rows."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.analytics.prices import build_true_daily_bars, filter_by_watchlist
from tickledger.learning import forecasts, segments, unusual
from tickledger.models.gold import daily_bars
from tickledger.models.views import Models
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import WATCHLIST


def _load_watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = Extract(spark, data_dir)
    return filter_by_watchlist(
        Models(extract).silver_market_prices, extract.read(WATCHLIST)
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading accounts into four segments and return each one's features and segment."""
    trades = Models.of_extract(spark, data_dir).valid_trades
    return segments.with_segments(segments.build_trading_features(trades))


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and outcome of a higher next close per watchlist ticker and day."""
    return forecasts.next_day_direction(
        build_true_daily_bars(_load_watchlist_prices(spark, data_dir))
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual next-day volume per watchlist ticker and day."""
    return forecasts.forecast_next_day_volume(
        daily_bars(_load_watchlist_prices(spark, data_dir))
    )


def unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trade by how far it deviates from its account's history and from the market."""
    models = Models.of_extract(spark, data_dir)
    return unusual.unusual_trades(models.silver_trades, models.silver_market_prices)
