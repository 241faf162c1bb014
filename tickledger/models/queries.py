"""Queries that build a model from an extract, write it to a new output directory and return it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickledger.models import gold, silver
from tickledger.models.views import Models
from tickledger.models.warehouse import Warehouse, sort_for_report
from tickledger.sources.bronze import PointInTimeBronze
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import POSITIONS
from tickledger.workspace import new_temp_path

TIME_TRAVEL_INSTANT = datetime(2025, 3, 7, tzinfo=UTC)


def _refresh_model(model: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return sort_for_report(
        model, Warehouse(spark, new_temp_path(spark, "models")).replace(model, rows)
    )


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trades, deduplicated to the first ingested record per trade."""
    return _refresh_model(
        "silver_trades", Models.of_extract(spark, data_dir).silver_trades
    )


def silver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current open position for each account and ticker."""
    return _refresh_model(
        "silver_positions", Models.of_extract(spark, data_dir).silver_positions
    )


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each account."""
    return _refresh_model(
        "silver_accounts", Models.of_extract(spark, data_dir).silver_accounts
    )


def silver_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed price snapshots with a non-null ticker, close price and timestamp."""
    models = Models.of_extract(spark, data_dir)
    return _refresh_model("silver_market_prices", models.silver_market_prices)


def gold_trading_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading activity per account and ticker, ranked across all accounts."""
    models = Models.of_extract(spark, data_dir)
    return _refresh_model("gold_trading_activity", models.gold_trading_activity)


def gold_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open positions valued at the latest price, sorted by unrealized P&L descending."""
    models = Models.of_extract(spark, data_dir)
    return _refresh_model("gold_portfolio_summary", models.gold_portfolio_summary)


def gold_price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars per ticker with returns, moving averages and volume rank."""
    models = Models.of_extract(spark, data_dir)
    return _refresh_model("gold_price_analytics", models.gold_price_analytics)


def gold_account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's portfolio return and lifetime trade totals, highest return first."""
    models = Models.of_extract(spark, data_dir)
    return _refresh_model("gold_account_performance", models.gold_account_performance)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and seven-snapshot mean for every ticker, held or not."""
    return gold.latest_prices(Models.of_extract(spark, data_dir).silver_market_prices)


def positions_delete_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open positions, dropping deleted ones instead of falling back to a prior version."""
    return silver.get_delete_aware_positions(Extract(spark, data_dir).read(POSITIONS))


def portfolio_time_travel(
    spark: SparkSession, data_dir: str, as_of: datetime = TIME_TRAVEL_INSTANT
) -> DataFrame:
    """Return the point-in-time portfolio summary that a refresh at `as_of` would have built."""
    return Models(
        PointInTimeBronze(Extract(spark, data_dir), as_of)
    ).gold_portfolio_summary
