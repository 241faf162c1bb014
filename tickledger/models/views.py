"""Models as DataFrames over a bronze source, for jobs that do not read persisted model tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickledger.models import gold, silver
from tickledger.session import run_concurrently
from tickledger.sources.extract import BronzeSource, Extract
from tickledger.sources.schemas import ACCOUNTS, MARKET_PRICES, POSITIONS, TRADES


class Models:
    """Lazily built model DataFrames, each reading only the tables it depends on."""

    def __init__(self, bronze: BronzeSource):
        self.bronze = bronze

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from an extract's bronze tables."""
        return cls(Extract(spark, data_dir))

    @cached_property
    def silver_trades(self) -> DataFrame:
        return silver.trades(self.bronze.read(TRADES))

    @cached_property
    def valid_trades(self) -> DataFrame:
        return silver.valid_trades(self.silver_trades)

    @cached_property
    def silver_positions(self) -> DataFrame:
        return silver.positions(self.bronze.read(POSITIONS))

    @cached_property
    def silver_accounts(self) -> DataFrame:
        return silver.accounts(self.bronze.read(ACCOUNTS))

    @cached_property
    def silver_market_prices(self) -> DataFrame:
        return silver.market_prices(self.bronze.read(MARKET_PRICES))

    @cached_property
    def trade_totals(self) -> DataFrame:
        """Gold trading activity without the rank and percentage, which rollups do not need."""
        return gold.trade_totals(self.silver_trades, self.silver_accounts)

    @cached_property
    def gold_trading_activity(self) -> DataFrame:
        return gold.trading_activity(self.trade_totals)

    @cached_property
    def gold_portfolio_summary(self) -> DataFrame:
        return gold.portfolio_summary(
            self.silver_positions, self.silver_accounts, self.silver_market_prices
        )

    @cached_property
    def gold_price_analytics(self) -> DataFrame:
        return gold.price_analytics(gold.daily_bars(self.silver_market_prices))

    @cached_property
    def gold_account_performance(self) -> DataFrame:
        builders = (
            lambda: self.gold_portfolio_summary,
            lambda: self.gold_trading_activity,
        )
        return gold.account_performance(*run_concurrently(self.bronze.spark, builders))
