"""Book new trades into a ledger and update the affected holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tickledger.functions.money import UNROUNDED_AMOUNT
from tickledger.models import silver
from tickledger.operators.changes import build_range_filter
from tickledger.operators.replay import HOLDING_KEY, replay_holdings
from tickledger.sources.versioned_table import BY_ACCOUNT, BY_TRADE_ID, VersionedTable
from tickledger.workspace import materialize


class TradeBook:
    """Manages the `positions`, `ledger` and `invalid` trade tables under one directory.

    The ledger is committed first, then the positions with the same version label. If a job
    fails between the two commits, the next run detects the label mismatch and updates the
    positions before booking any new trades.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.positions = VersionedTable(
            spark, f"{path}/positions", HOLDING_KEY, buckets=BY_ACCOUNT
        )
        self.ledger = VersionedTable(
            spark, f"{path}/ledger", ["trade_id"], silver.TRADE_SCHEMA, BY_TRADE_ID
        )
        self.invalid = VersionedTable(
            spark, f"{path}/invalid", ["trade_id"], silver.TRADE_SCHEMA
        )

    def open(self, silver_positions: DataFrame) -> None:
        """Initialize the positions table from the reported positions if it does not exist."""
        if not self.positions.exists():
            opening_df = silver_positions.dropna(subset=HOLDING_KEY).select(
                *HOLDING_KEY,
                col("shares_held").cast(UNROUNDED_AMOUNT),
                "avg_buy_price",
                "last_updated",
                lit(0).cast("bigint").alias("trades_applied"),
            )
            self.positions.replace(opening_df)

    def book(self, trades: DataFrame, settled: DataFrame) -> None:
        """Book the silver `trades`, skipping IDs already in the ledger or in `settled`."""
        self._apply_last_posting()
        trades = materialize(trades)
        existing_ids_df = settled.where(
            build_range_filter(trades, ["trade_id"])
        ).select("trade_id")
        existing_ids_df = existing_ids_df.union(
            self.ledger.lookup(trades).select("trade_id")
        ).distinct()
        new_df = materialize(trades.join(existing_ids_df, "trade_id", "left_anti"))

        self.invalid.merge(new_df.where(~silver.is_valid_trade()))
        valid_df = silver.valid_trades(new_df)
        if not valid_df.isEmpty():
            posting_number = (
                max((version.number for version in self.ledger.versions()), default=0)
                + 1
            )
            self.ledger.merge(valid_df, f"posting_{posting_number}")
            self._apply_last_posting()

    def _apply_last_posting(self) -> None:
        postings = self.ledger.versions()
        if postings and postings[-1].label != self.positions.last_label():
            trades = self.ledger.read_version(postings[-1])
            current_df = self.positions.lookup(trades.select(*HOLDING_KEY).distinct())
            updated_df = replay_holdings(trades, opening=current_df).where(
                isnotnull("shares_held")
            )
            self.positions.merge(updated_df, postings[-1].label)
