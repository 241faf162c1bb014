"""Tables derived from a trade stream that may contain duplicate, late or out-of-order events.

Deduplication keeps the earliest-ingested version of a trade, which may reach the stream after
another version. Each job therefore maintains a ledger of current versions. A batch is reduced
to the trades it adds to the ledger and the versions it retracts, and only the affected holdings,
sessions or hourly windows are updated. Every table is bucketed by its lookup key, so a batch
reads only the buckets for its own trades, accounts and days.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, struct

from tickledger.analytics import sessions
from tickledger.functions.money import UNROUNDED_AMOUNT, mean_price, notional
from tickledger.functions.utc import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_start,
)
from tickledger.models import silver
from tickledger.operators.changes import diff_by_key, anti_join
from tickledger.operators.replay import HOLDING_KEY, TRADE_ORDER, replay_holdings
from tickledger.operators.top_rows import first_per_key
from tickledger.session import cached
from tickledger.sources.schemas import ARRIVAL_ORDER, MARKET_PRICES, TRADES
from tickledger.sources.versioned_table import BY_ACCOUNT, BY_TRADE_ID, BucketSpec
from tickledger.streaming.job import TableJob

QUOTE_TOLERANCE = Decimal("0.01")

_LEDGER_SCHEMA = f"""
    {silver.TRADE_FIELDS}, _ingested_at timestamp, _kafka_partition bigint, _kafka_offset bigint,
    replaces struct<{silver.TRADE_FIELDS}>"""


class TradeDedup(TableJob):
    """Deduplicates trades, keeping the earliest-ingested version and a delivery count.

    Duplicates can arrive arbitrarily late, so state can never expire. The output table doubles
    as deduplication state; a state store would hold a second copy of every trade indefinitely.
    """

    inputs = (TRADES,)
    name = "trades"
    keys = ("trade_id",)
    buckets = BY_TRADE_ID
    schema = f"""
        {silver.TRADE_SCHEMA}, deliveries bigint, _kafka_partition bigint, _kafka_offset bigint"""

    def prepare(self, bronze_trades: DataFrame) -> DataFrame:
        events = silver.get_trade_events(bronze_trades).withColumn("deliveries", lit(1))
        return events.select(*self.table.schema.names)

    def write(self, batch_df: DataFrame, batch: str) -> None:
        self.table.absorb(batch_df, self._first_deliveries, batch)

    def result(self) -> DataFrame:
        return self.table.read().select(*silver.TRADE_COLUMNS, "deliveries")

    @staticmethod
    def _first_deliveries(events: DataFrame) -> DataFrame:
        value_columns = events.drop("trade_id", "deliveries", *ARRIVAL_ORDER).columns
        trades = events.groupBy("trade_id").agg(
            F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first"),
            F.sum("deliveries").alias("deliveries"),
        )
        return trades.select("trade_id", "first.*", "deliveries")


class LedgerJob(TableJob):
    """Base class for jobs that process changes to the deduplicated trade ledger."""

    inputs = (TRADES,)

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        super().__init__(spark, output, progress)
        self.ledger = self.keep_table(
            "ledger", ["trade_id"], _LEDGER_SCHEMA, BY_TRADE_ID
        )

    def prepare(self, bronze_trades: DataFrame) -> DataFrame:
        return silver.get_trade_events(bronze_trades).select(
            *TRADES.payload.names, *ARRIVAL_ORDER
        )

    def enter(self, events: DataFrame, batch: str) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch into the ledger and return the added and retracted trades."""
        incoming = first_per_key(events, ["trade_id"], ARRIVAL_ORDER)
        if self.ledger.exists():
            with cached(incoming):
                upserted = self.ledger.merge(self._prevailing(incoming), batch)
        else:
            upserted = self.ledger.merge(
                incoming.withColumn("replaces", lit(None)), batch
            )
        retracted = upserted.where(isnotnull("replaces.trade_id")).select("replaces.*")
        return upserted.select(*TRADES.payload.names), retracted

    def _prevailing(self, incoming: DataFrame) -> DataFrame:
        """Return incoming trades that are new or were ingested before the stored version."""
        arrival = struct(*ARRIVAL_ORDER)
        stored = self.ledger.lookup(incoming).select(
            "trade_id",
            arrival.alias("since"),
            struct(*TRADES.payload.names).alias("replaces"),
        )
        should_upsert = isnull("since") | (arrival < col("since"))
        return incoming.join(stored, "trade_id", "left").where(should_upsert)


class AccountLedgerJob(LedgerJob):
    """A ledger job that also stores trades bucketed by account for trade history lookups."""

    buckets = BY_ACCOUNT

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        super().__init__(spark, output, progress)
        keys = (*HOLDING_KEY, "trade_id")
        self.by_account = self.keep_table(
            "account_trades", keys, silver.TRADE_FIELDS, BY_ACCOUNT
        )

    def enter(self, events: DataFrame, batch: str) -> tuple[DataFrame, DataFrame]:
        added, retracted = super().enter(events, batch)
        deletes = anti_join(retracted, added, self.by_account.keys)
        changes = added.withColumn("gone", lit(False)).union(
            deletes.select("*", lit(True))
        )
        self.by_account.merge(changes, batch, delete=col("gone"))
        return added, retracted

    def trades_to_apply(self, added: DataFrame, rebuild_keys: DataFrame) -> DataFrame:
        """Return the full trade history for `rebuild_keys` and the added trades for other keys."""
        history = self.by_account.lookup(rebuild_keys)
        return anti_join(added, rebuild_keys, rebuild_keys.columns).unionByName(history)


class Positions(AccountLedgerJob):
    """Holdings and average cost per account and ticker.

    A holding is updated incrementally if all new trades follow its last applied trade. A late
    or retracted trade triggers a replay from the ledger, since average cost depends on order.
    """

    name = "positions"
    keys = HOLDING_KEY
    schema = """
        account_id bigint, ticker string, shares_held decimal(38,4), avg_buy_price decimal(18,4),
        last_updated timestamp, trades_applied bigint, last_trade_id bigint"""

    def write(self, batch_df: DataFrame, batch: str) -> None:
        added, retracted = map(silver.valid_trades, self.enter(batch_df, batch))
        if not self.table.exists():
            self.table.merge(replay_holdings(added), batch)
            return
        retracted_keys = retracted.select(*HOLDING_KEY)
        stored = self.table.lookup(
            added.select(*HOLDING_KEY).union(retracted_keys).distinct()
        )
        rebuild_keys = (
            self._with_late_trades(stored, added).union(retracted_keys).distinct()
        )
        with cached(stored), cached(rebuild_keys):
            prior_state = anti_join(stored, rebuild_keys, HOLDING_KEY).dropna(
                subset="shares_held"
            )
            trades = silver.valid_trades(self.trades_to_apply(added, rebuild_keys))
            holdings = replay_holdings(trades, prior_state)
            self.table.apply(diff_by_key(stored, holdings, HOLDING_KEY), batch)

    def result(self) -> DataFrame:
        # Sell-only account/ticker pairs are also stored, so that late buys can be detected.
        return self.table.read().where(isnotnull("shares_held")).drop("last_trade_id")

    @staticmethod
    def _with_late_trades(stored: DataFrame, added: DataFrame) -> DataFrame:
        """Return the keys of stored holdings that received a late trade."""
        earliest = added.groupBy(*HOLDING_KEY).agg(
            F.min(struct(*TRADE_ORDER)).alias("earliest")
        )
        last = stored.withColumnsRenamed(
            {"last_updated": "traded_at", "last_trade_id": "trade_id"}
        )
        is_late = col("earliest") < struct(*TRADE_ORDER)
        return (
            last.join(earliest, list(HOLDING_KEY)).where(is_late).select(*HOLDING_KEY)
        )


class TradingSessions(AccountLedgerJob):
    """Sessionizes each account's trades by inactivity gap. A late trade may merge two sessions."""

    name = "sessions"
    keys = ("account_id", "session_start")
    schema = """
        account_id bigint, session_start timestamp, session_end timestamp, trade_count bigint,
        buy_count bigint"""

    def write(self, batch_df: DataFrame, batch: str) -> None:
        added, retracted = self.enter(batch_df, batch)
        if not self.table.exists():
            self.table.merge(
                sessions.merge_spans(sessions.aggregate_trade_spans(added)), batch
            )
            return
        rebuild_keys = retracted.select("account_id").distinct()
        with cached(self._sessions_in_reach(added, rebuild_keys)) as stored:
            prior_state = anti_join(stored, rebuild_keys, ["account_id"])
            spans = sessions.aggregate_trade_spans(
                self.trades_to_apply(added, rebuild_keys)
            )
            merged = sessions.merge_spans(spans.unionByName(prior_state))
            self.table.apply(diff_by_key(stored, merged, self.keys), batch)

    def _sessions_in_reach(
        self, added: DataFrame, rebuild_keys: DataFrame
    ) -> DataFrame:
        """Return stored sessions within the session gap of an account's new trades.

        All sessions are returned for accounts in `rebuild_keys`.
        """
        df = added.select("account_id", "traded_at", lit(False).alias("whole"))
        df = df.unionByName(
            rebuild_keys.withColumn("whole", lit(True)), allowMissingColumns=True
        )
        time_ranges = df.groupBy("account_id").agg(
            F.min("traded_at").alias("first"),
            F.max("traded_at").alias("last"),
            bool_or("whole").alias("whole"),
        )
        gap_micros = to_micros(sessions.SESSION_GAP)
        before_range = micros_between("session_end", "first") > gap_micros
        after_range = micros_between("last", "session_start") > gap_micros
        is_affected = col("whole") | ~(before_range | after_range).eqNullSafe(True)
        stored = self.table.lookup(time_ranges).join(time_ranges, "account_id")
        return stored.where(is_affected).select(*self.table.schema.names)


class TradeQuoteWindows(LedgerJob):
    """Compares VWAP with the range of quoted closes, per ticker and hourly tumbling window.

    The table stores sums and min/max values that each batch updates incrementally. Retracted
    trades are subtracted from the sums.
    """

    inputs = (TRADES, MARKET_PRICES)
    name = "hours"
    keys = ("ticker", "window_start")
    buckets = BucketSpec("window_start", span=DAY // SECOND)
    schema = """
        ticker string, window_start timestamp, trade_count bigint, shares decimal(38,4),
        paid decimal(38,4), snapshot_count bigint, lowest_close decimal(18,4),
        highest_close decimal(18,4)"""

    def prepare(self, bronze_trades: DataFrame, bronze_prices: DataFrame) -> DataFrame:
        closes = silver.market_prices(bronze_prices).select(
            "ticker", "fetched_at", "close_price"
        )
        return (
            super().prepare(bronze_trades).unionByName(closes, allowMissingColumns=True)
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            added, retracted = self.enter(batch_df.where(isnotnull("trade_id")), batch)
            trade_deltas = self._trade_terms(added, 1).union(
                self._trade_terms(retracted, -1)
            )
            quote_deltas = self._quote_terms(batch_df.where(isnull("trade_id")))
            deltas = trade_deltas.unionByName(quote_deltas, allowMissingColumns=True)
            self.table.absorb(deltas, self._summed, batch)

    @staticmethod
    def _trade_terms(trades: DataFrame, sign: int) -> DataFrame:
        shares = sign * col("quantity")
        return silver.valid_trades(trades).select(
            "ticker",
            period_start("traded_at", HOUR).alias("window_start"),
            lit(sign).alias("trade_count"),
            shares.cast(UNROUNDED_AMOUNT).alias("shares"),
            notional(shares, col("price")).alias("paid"),
        )

    @staticmethod
    def _quote_terms(snapshots: DataFrame) -> DataFrame:
        return snapshots.select(
            "ticker",
            period_start("fetched_at", HOUR).alias("window_start"),
            lit(1).alias("snapshot_count"),
            col("close_price").alias("lowest_close"),
            col("close_price").alias("highest_close"),
        )

    def _summed(self, partial_aggs: DataFrame) -> DataFrame:
        sum_columns = ("trade_count", "shares", "paid", "snapshot_count")
        return partial_aggs.groupBy(*self.keys).agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns),
            F.min("lowest_close").alias("lowest_close"),
            F.max("highest_close").alias("highest_close"),
        )

    def result(self) -> DataFrame:
        vwap = mean_price(col("paid"), col("shares"))
        below_range = vwap < col("lowest_close") * lit(1 - QUOTE_TOLERANCE)
        above_range = vwap > col("highest_close") * lit(1 + QUOTE_TOLERANCE)
        windows_with_trades = self.table.read().where(col("trade_count") > 0)
        return windows_with_trades.select(
            *self.keys,
            "trade_count",
            vwap.alias("weighted_price"),
            "snapshot_count",
            "lowest_close",
            "highest_close",
            (below_range | above_range).alias("outside_range"),
        )
