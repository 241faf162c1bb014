"""Entry points that each run one analytical query against an extract."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.analytics import (
    accounts,
    comovement,
    holdings,
    prices,
    risk,
    sketches,
    trading,
)
from tickledger.models import gold
from tickledger.models.views import Models
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import ACCOUNTS, POSITIONS, WATCHLIST
from tickledger.sources.versioned_table import VersionedTable
from tickledger.workspace import new_temp_path


def most_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by trade count."""
    return trading.most_traded_tickers(Models.of_extract(spark, data_dir).valid_trades)


def account_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's lifetime trading totals, most traded ticker and activity rank."""
    models = Models.of_extract(spark, data_dir)
    return trading.compute_account_volume(models.trade_totals, models.silver_accounts)


def trading_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm's daily trade count, turnover and active accounts."""
    return trading.compute_daily_activity(
        Models.of_extract(spark, data_dir).valid_trades
    )


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cumulative purchase value after each trade."""
    return trading.running_spend(Models.of_extract(spark, data_dir).silver_trades)


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's slippage against the latest quote as of the trade time."""
    models = Models.of_extract(spark, data_dir)
    return trading.slippage(models.valid_trades, models.silver_market_prices)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts trading each ticker, weekly and overall."""
    return sketches.active_accounts(Models.of_extract(spark, data_dir).silver_trades)


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per ticker and side."""
    return sketches.estimate_trade_value_quantiles(
        Models.of_extract(spark, data_dir).valid_trades
    )


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (account, ticker) pairs make up at least 0.1% of all trades."""
    return sketches.find_heavy_hitters(Models.of_extract(spark, data_dir).silver_trades)


def daily_true_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars from each day's first open and last close, with close-to-close returns."""
    return prices.build_true_daily_bars(
        Models.of_extract(spark, data_dir).silver_market_prices
    )


def snapshot_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of the last seven closes at each snapshot."""
    return prices.compute_moving_average(
        Models.of_extract(spark, data_dir).silver_market_prices
    )


def ticker_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum peak-to-trough drawdown."""
    return prices.compute_max_drawdown(
        Models.of_extract(spark, data_dir).silver_market_prices
    )


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.compute_daily_returns(
        Models.of_extract(spark, data_dir).silver_market_prices
    )


def _load_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).read(WATCHLIST)


def ticker_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling and overall volatility of each ticker's daily returns."""
    return prices.compute_volatility(_load_returns(spark, data_dir))


def momentum_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average signal against the next day's price move."""
    return prices.backtest_momentum(
        Models.of_extract(spark, data_dir).gold_price_analytics
    )


def price_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price feed coverage per watchlist ticker and market day."""
    snapshots = Models.of_extract(spark, data_dir).silver_market_prices
    return prices.compute_feed_coverage(snapshots, _load_watchlist(spark, data_dir))


def ticker_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the watchlist tickers' daily returns."""
    return comovement.compute_correlations(
        _load_returns(spark, data_dir), _load_watchlist(spark, data_dir)
    )


def correlated_ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated watchlist tickers, which represent a single risk exposure."""
    correlations = ticker_correlation(spark, data_dir)
    return comovement.find_correlated_groups(
        correlations, _load_watchlist(spark, data_dir)
    )


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's market beta."""
    return comovement.compute_betas(
        _load_returns(spark, data_dir), _load_watchlist(spark, data_dir)
    )


def position_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all positions and their average cost by replaying the trades."""
    return holdings.replay_positions(Models.of_extract(spark, data_dir).valid_trades)


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's realized P&L and whether the position covered it."""
    return holdings.realized_pnl(Models.of_extract(spark, data_dir).valid_trades)


def position_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported positions against positions replayed from trades."""
    reported = Models.of_extract(spark, data_dir).silver_positions
    return holdings.reconcile_positions(reported, position_replay(spark, data_dir))


def daily_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's market value and unrealized P&L at the end of each market day."""
    versions = Extract(spark, data_dir).read(POSITIONS)
    return holdings.compute_daily_portfolio_value(
        versions, daily_true_ohlcv(spark, data_dir)
    )


def ticker_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's share of the book and its largest holders."""
    return risk.ticker_exposure(
        Models.of_extract(spark, data_dir).gold_portfolio_summary
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-day value at risk by historical simulation."""
    portfolio = Models.of_extract(spark, data_dir).gold_portfolio_summary
    return risk.compute_value_at_risk(portfolio, _load_returns(spark, data_dir))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily money-weighted return, assuming all purchases were held."""
    models = Models.of_extract(spark, data_dir)
    latest_prices = gold.latest_prices(models.silver_market_prices)
    return risk.money_weighted_return(models.valid_trades, latest_prices)


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of account versions and their validity intervals."""
    versions = accounts.build_version_history(Extract(spark, data_dir).read(ACCOUNTS))
    return VersionedTable(spark, new_temp_path(spark, "account_history")).replace(
        versions
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared email addresses."""
    return accounts.find_linked_accounts(Extract(spark, data_dir).read(ACCOUNTS))
