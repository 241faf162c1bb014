"""Persisted silver and gold tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from tickledger.models import gold, silver
from tickledger.session import run_concurrently
from tickledger.sources import catalog
from tickledger.sources.extract import BronzeSource
from tickledger.sources.schemas import ACCOUNTS, MARKET_PRICES, POSITIONS, TRADES
from tickledger.sources.versioned_table import VersionedTable

# Primary key columns for each model. Models are listed in dependency order.
MODEL_KEYS = {
    "silver_trades": ("trade_id",),
    "silver_positions": silver.POSITION_KEY,
    "silver_accounts": ("account_id",),
    "silver_market_prices": (),
    "gold_trading_activity": ("account_id", "ticker"),
    "gold_portfolio_summary": silver.POSITION_KEY,
    "gold_price_analytics": gold.BAR_KEY,
    "gold_account_performance": ("account_id",),
}


def get_layer(model: str) -> str:
    """Return the model's layer: 'silver' or 'gold'."""
    return model.partition("_")[0]


def sort_for_report(model: str, rows: DataFrame) -> DataFrame:
    """Sort a model's rows for reporting. Persisted tables are unordered.

    The primary key breaks ties, which also spreads a skewed sort value across tasks.
    """
    sort_keys = {
        "gold_trading_activity": ["account_id", desc("total_trades")],
        "gold_portfolio_summary": [desc_nulls_last("unrealized_pnl")],
        "gold_price_analytics": ["ticker", desc("price_date")],
        "gold_account_performance": ["performance_rank"],
    }
    return (
        rows.orderBy(*sort_keys[model], *MODEL_KEYS[model])
        if model in sort_keys
        else rows
    )


class Warehouse:
    """Model tables stored under a root directory at `<layer>/<model>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, model: str) -> VersionedTable:
        """Return the versioned table for a model."""
        path = f"{self.path}/{get_layer(model)}/{model}"
        return VersionedTable(self.spark, path, MODEL_KEYS[model])

    def replace(self, model: str, rows: DataFrame) -> DataFrame:
        """Overwrite a model's table and return a DataFrame that reads the written data."""
        return self.table(model).replace(rows)

    def rebuild(self, bronze: BronzeSource) -> dict[str, DataFrame]:
        """Fully refresh all eight tables. Downstream models read the persisted upstream tables."""
        tables = self._replace_together(
            silver_trades=lambda: silver.trades(bronze.read(TRADES)),
            silver_positions=lambda: silver.positions(bronze.read(POSITIONS)),
            silver_accounts=lambda: silver.accounts(bronze.read(ACCOUNTS)),
            silver_market_prices=lambda: silver.market_prices(
                bronze.read(MARKET_PRICES)
            ),
        )
        trades, positions, accounts, prices = tables.values()
        totals = gold.trade_totals(trades, accounts)
        tables |= self._replace_together(
            gold_trading_activity=lambda: gold.trading_activity(totals),
            gold_portfolio_summary=lambda: gold.portfolio_summary(
                positions, accounts, prices
            ),
            gold_price_analytics=lambda: gold.price_analytics(gold.daily_bars(prices)),
        )
        portfolio = tables["gold_portfolio_summary"]
        activity = tables["gold_trading_activity"]
        return tables | self._replace_together(
            gold_account_performance=lambda: gold.account_performance(
                portfolio, activity
            )
        )

    def register(self, prefix: str = "") -> None:
        """Register tables as `<prefix><layer>.<model>`. Rebuilds and merges keep them current."""
        for model in MODEL_KEYS:
            table, layer = self.table(model), get_layer(model)
            if table.exists():
                catalog.create_namespace(
                    self.spark, prefix + layer, f"{self.path}/{layer}"
                )
                table.register(f"{prefix}{layer}.{model}")

    def superseded(self) -> list[str]:
        """List the directories of superseded table versions, for a retention job to expire."""
        return [path for model in MODEL_KEYS for path in self.table(model).superseded()]

    def _replace_together(
        self, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        def refresh_model(model: str) -> DataFrame:
            return self.replace(model, builders[model]())

        tables = run_concurrently(
            self.spark, [partial(refresh_model, model) for model in builders]
        )
        return dict(zip(builders, tables))
