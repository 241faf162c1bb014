"""Streaming jobs for latest prices and portfolio valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tickledger.ingest.messages import to_bronze_rows
from tickledger.models import gold, silver
from tickledger.models.silver import POSITION_KEY, SNAPSHOT_ORDER
from tickledger.operators.top_rows import last_per_key
from tickledger.session import cached
from tickledger.sources.schemas import MARKET_PRICES, POSITIONS, TOPIC_MESSAGES
from tickledger.sources.versioned_table import BY_ACCOUNT, BucketSpec
from tickledger.streaming.job import TableJob

_VERSION_SCHEMA = """
    account_id bigint, ticker string, shares_held decimal(18,4), avg_buy_price decimal(18,4),
    last_updated timestamp, _ingested_at timestamp, _kafka_partition bigint, _kafka_offset bigint"""
_HOLDER_SCHEMA = "account_id bigint, ticker string"
_QUOTE_SCHEMA = """
    ticker string, fetched_at timestamp, _ingested_at timestamp, close_price decimal(18,4)"""
# One sort order works for both positions and quotes, since each is null in the other's columns.
_VERSION_OR_QUOTE_ORDER = (
    "last_updated",
    *SNAPSHOT_ORDER,
    "_kafka_partition",
    "_kafka_offset",
)


class LatestPrices(TableJob):
    """Latest price and moving average per ticker, computed directly from the price topic.

    The table retains each ticker's last seven snapshots, which is enough to recompute both
    values when a late snapshot arrives.
    """

    inputs = (TOPIC_MESSAGES,)
    name = "price_board"
    keys = ("ticker",)
    schema = """
        ticker string, current_price decimal(18,4), price_as_of timestamp, recent_avg double,
        snapshot_count bigint,
        recent array<struct<
            fetched_at timestamp, _ingested_at timestamp, close_price decimal(18,4)>>"""

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        snapshots = silver.market_prices(to_bronze_rows(raw_messages, MARKET_PRICES))
        return snapshots.select("ticker", *SNAPSHOT_ORDER)

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            stored = self.table.lookup(batch_df.select("ticker").distinct())
            candidates = batch_df.unionByName(stored.select("ticker", inline("recent")))
            recent_snapshots = collect_list(struct(*SNAPSHOT_ORDER))
            quotes = (
                gold.get_recent_snapshots(candidates)
                .groupBy("ticker")
                .agg(*gold.quote_aggregates(), recent_snapshots.alias("recent"))
                .withColumnRenamed("price_7day_avg", "recent_avg")
            )
            counts = (
                batch_df.select("ticker", lit(1).alias("snapshot_count"))
                .unionByName(stored.select("ticker", "snapshot_count"))
                .groupBy("ticker")
                .agg(F.sum("snapshot_count").alias("snapshot_count"))
            )
            self.table.merge(quotes.join(counts, "ticker"), batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


class PortfolioValue(TableJob):
    """Portfolio totals per account, recomputed whenever one of its positions or prices changes.

    The two streams are unioned so they share a checkpoint; price rows have a null `account_id`.
    The latest version of each position and the latest snapshot of each ticker are stored with
    their ordering columns, so a stale row never overwrites a newer one.
    A ticker-to-account index identifies the accounts affected by a price update, so a batch
    reads positions only for the accounts it revalues.
    """

    inputs = (POSITIONS, MARKET_PRICES)
    name = "account_values"
    keys = ("account_id",)
    schema = """
        account_id bigint, stocks_held bigint, total_invested decimal(38,2),
        total_market_value decimal(38,2), total_unrealized_pnl decimal(38,2),
        oldest_price_at timestamp"""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        accounts: DataFrame,
        progress: str | None = None,
    ):
        """Only accounts present in `accounts` when the job starts are valued."""
        super().__init__(spark, output, progress)
        self.accounts = accounts
        self.known = self.keep_table(
            "known_accounts", self.keys, "account_id bigint", BY_ACCOUNT
        )
        self.versions = self.keep_table(
            "newest_positions", POSITION_KEY, _VERSION_SCHEMA, BY_ACCOUNT
        )
        self.holders = self.keep_table(
            "holders", POSITION_KEY, _HOLDER_SCHEMA, BucketSpec("ticker")
        )
        self.quotes = self.keep_table("newest_snapshots", ["ticker"], _QUOTE_SCHEMA)

    def prepare(
        self, bronze_positions: DataFrame, bronze_prices: DataFrame
    ) -> DataFrame:
        self.known.replace(self.accounts.select("account_id"))
        versions = silver.get_position_versions(bronze_positions).dropna(
            subset=POSITION_KEY
        )
        quotes = silver.market_prices(bronze_prices).select(*self.quotes.schema.names)
        return versions.select(*self.versions.schema.names).unionByName(
            quotes, allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with cached(
            last_per_key(batch_df, POSITION_KEY, _VERSION_OR_QUOTE_ORDER)
        ) as latest:
            versions = latest.where(isnotnull("account_id")).select(
                *self.versions.schema.names
            )
            quotes = latest.where(isnull("account_id")).select(
                *self.quotes.schema.names
            )
            updated_positions = self.versions.absorb(
                versions, silver.newest_positions, batch
            )
            updated_quotes = self.quotes.absorb(quotes, self._newest_quotes, batch)

        is_open = (col("shares_held") > 0).eqNullSafe(True)
        self.holders.merge(updated_positions, batch, delete=~is_open)
        holders = self.holders.lookup(updated_quotes).select("account_id")
        affected_accounts = holders.union(
            updated_positions.select("account_id")
        ).distinct()
        with cached(self.known.lookup(affected_accounts)) as accounts:
            totals = self._totals(
                accounts, self.versions.lookup(accounts).where(is_open)
            )
            self.table.merge(totals, batch, delete=col("stocks_held") == 0)

    @staticmethod
    def _newest_quotes(quotes: DataFrame) -> DataFrame:
        return last_per_key(quotes, ["ticker"], SNAPSHOT_ORDER)

    def _totals(self, accounts: DataFrame, positions: DataFrame) -> DataFrame:
        """Return totals per account. `stocks_held` is 0 for accounts with no priced positions."""
        prices = self.quotes.read().withColumnRenamed("close_price", "current_price")
        priced_positions = accounts.join(
            positions.join(prices, "ticker"), "account_id", "left"
        )
        return (
            gold.with_valuation(priced_positions)
            .groupBy("account_id")
            .agg(
                *gold.portfolio_aggregates(),
                F.min("fetched_at").alias("oldest_price_at")
            )
        )
