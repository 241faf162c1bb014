"""Incremental merges that update a table by writing only the changed rows."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tickledger.functions.utc import utc_date
from tickledger.ingest import envelopes
from tickledger.ingest.messages import is_rejected, is_usable
from tickledger.models import gold, silver
from tickledger.operators.changes import (
    KEPT,
    MERGE_ACTION,
    diff_by_key,
    build_range_filter,
)
from tickledger.operators.top_rows import last_per_key
from tickledger.session import cached
from tickledger.sources.bronze import INGESTED_DAY
from tickledger.sources.schemas import ACCOUNTS, DELETE, MESSAGE_ID
from tickledger.sources.versioned_table import VersionedTable
from tickledger.workspace import materialize

_LOG_POSITION_COLUMNS = ["_kafka_partition", "_kafka_offset"]


def insert_new_trades(silver_trades: VersionedTable, batch_df: DataFrame) -> None:
    """Insert a bronze batch's trades that are not yet in the table. Skip the write if there are none."""
    incoming_df = materialize(silver.trades(batch_df))
    with cached(
        incoming_df.join(silver_trades.lookup(incoming_df), "trade_id", "left_anti")
    ) as new_df:
        if not new_df.isEmpty():
            silver_trades.merge(new_df)


def filter_not_ingested(bronze_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return rows whose Kafka partition and offset are not in bronze. The scan skips old files."""
    batch_df = materialize(batch_df)
    ingested_df = (
        bronze_df.where(build_range_filter(batch_df, _LOG_POSITION_COLUMNS))
        .select(*_LOG_POSITION_COLUMNS)
        .distinct()
    )
    return batch_df.join(ingested_df, _LOG_POSITION_COLUMNS, "left_anti")


class PositionMerge:
    """Incrementally updates the silver positions table between full rebuilds.

    That table drops closed positions, so a late-arriving stale version could reopen one. A state
    table therefore tracks the latest version of every position, including closed ones. This job
    labels its writes so it can detect when a rebuild has made the state table stale.
    """

    _LABEL = "merged_"

    def __init__(self, silver_positions: VersionedTable):
        self.table = silver_positions
        self.newest = VersionedTable(
            silver_positions.spark,
            f"{silver_positions.location.path}_newest",
            silver.POSITION_KEY,
        )

    def start(self, bronze_positions: DataFrame) -> None:
        """Build both tables from bronze, unless this job was the last to write them."""
        if not self.table.last_label().startswith(self._LABEL):
            versions_df = silver.get_position_versions(bronze_positions)
            latest_df = self.newest.replace(silver.newest_positions(versions_df))
            self.table.replace(silver.open_positions(latest_df), self._label())

    def merge(self, batch_df: DataFrame) -> None:
        """Insert, update and delete positions based on a batch of new bronze rows."""
        latest_df = self.newest.absorb(
            silver.get_position_versions(batch_df), silver.newest_positions
        )
        current_df = self.table.lookup(latest_df)
        desired_df = silver.open_positions(latest_df)
        self.table.apply(
            diff_by_key(current_df, desired_df, silver.POSITION_KEY), self._label()
        )

    def _label(self) -> str:
        return f"{self._LABEL}{self.newest.versions()[-1].number}"


class AccountReplica:
    """A replica of the accounts table that applies CDC envelopes in database log (LSN) order.

    The latest change per account is stored, including delete tombstones, so a late-arriving
    older change cannot overwrite a newer one or restore a deleted account.
    """

    _CHANGE_ORDER = ("last_lsn", "kafka_ts", "kafka_partition", "kafka_offset")
    _CHANGE_SCHEMA = """
        account_id bigint, owner_name string, email string, balance decimal(18,2),
        created_at timestamp, last_op string, last_lsn bigint, kafka_ts timestamp,
        kafka_partition bigint, kafka_offset bigint"""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["account_id"]
        invalid_schema = envelopes.INVALID_SCHEMA.toDDL()
        self.table = VersionedTable(spark, f"{path}/accounts", keys)
        self.last_changes = VersionedTable(
            spark, f"{path}/last_changes", keys, self._CHANGE_SCHEMA
        )
        self.invalid = VersionedTable(
            spark, f"{path}/invalid", MESSAGE_ID, invalid_schema
        )

    def start(self, silver_accounts: DataFrame) -> None:
        """Initialize the replica from silver accounts, with null CDC metadata, if it does not exist."""
        null_cdc_cols = {
            "last_op": lit(None).cast("string"),
            "last_lsn": lit(None).cast("bigint"),
        }
        if not self.table.exists():
            self.table.replace(silver_accounts.withColumns(null_cdc_cols))

    def merge(self, change_envelopes: DataFrame) -> None:
        """Apply the accounts topic's CDC envelopes and write invalid ones to the `invalid` table."""
        account_envelopes_df = change_envelopes.where(col("topic") == ACCOUNTS.topic)
        parsed_df = materialize(envelopes.parse_envelopes(account_envelopes_df))
        self.invalid.merge(parsed_df.where(is_rejected()))

        images_df = (
            parsed_df.where(is_usable())
            .select("image.*", "*")
            .where(isnotnull("account_id"))
        )
        changes_df = (
            silver.cast_columns(images_df, ACCOUNTS)
            .withColumnsRenamed({"op": "last_op", "lsn": "last_lsn"})
            .select(*self.last_changes.schema.names)
        )
        latest_df = self.last_changes.absorb(changes_df, self._last_per_account)
        self.table.merge(latest_df, delete=col("last_op") == DELETE)

    def _last_per_account(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self.table.keys, self._CHANGE_ORDER)


class PriceAnalyticsBackfill:
    """Incrementally updates gold price analytics without reparsing old snapshots.

    Two state tables store the partial bars and the bronze row count for each ingestion day. A day
    whose count has changed is recomputed, so no snapshot is missed because of its ingestion time
    and none is double-counted. The counts are committed last, so a rerun after an interruption
    reprocesses the same days.
    """

    def __init__(self, gold_price_analytics: VersionedTable):
        spark = gold_price_analytics.spark
        path = gold_price_analytics.location.path
        self.table = gold_price_analytics
        self.parts = VersionedTable(
            spark, f"{path}_parts", (INGESTED_DAY, *gold.BAR_KEY)
        )
        self.counted = VersionedTable(spark, f"{path}_counted", [INGESTED_DAY])

    def start(self, bronze_prices: DataFrame, through: datetime) -> None:
        """On the first run, build the table from rows ingested at or before `through`."""
        if not self.counted.exists():
            initial_df = bronze_prices.where(col("_ingested_at") <= lit(through))
            self.parts.replace(self._partial_bars(initial_df))
            self.table.replace(self._analytics())
            self.counted.replace(self._rows_per_day(initial_df))

    def merge(self, bronze_prices: DataFrame) -> DataFrame:
        """Merge new bronze snapshots and return the analytics rows that changed."""
        counts_df = materialize(self._rows_per_day(bronze_prices))
        changed_days = [
            day for day, _ in counts_df.subtract(self.counted.read()).collect()
        ]
        if not changed_days:
            return self.table.read().withColumn(MERGE_ACTION, lit(KEPT)).limit(0)
        time_filter = col("_ingested_at") >= lit(
            datetime.combine(min(changed_days), time(), UTC)
        )
        affected_df = bronze_prices.where(
            time_filter & utc_date("_ingested_at").isin(changed_days)
        )
        self.parts.merge(self._partial_bars(affected_df))

        diff_df = diff_by_key(self.table.read(), self._analytics(), gold.BAR_KEY)
        changes_df = materialize(diff_df.where(col(MERGE_ACTION) != KEPT))
        self.table.apply(changes_df)
        self.counted.replace(counts_df)
        return changes_df

    def _analytics(self) -> DataFrame:
        return gold.price_analytics(gold.merge_partial_bars(self.parts.read()))

    @staticmethod
    def _rows_per_day(bronze_prices: DataFrame) -> DataFrame:
        return bronze_prices.groupBy(
            utc_date("_ingested_at").alias(INGESTED_DAY)
        ).count()

    def _partial_bars(self, bronze_prices: DataFrame) -> DataFrame:
        date_cols = {
            INGESTED_DAY: utc_date("_ingested_at"),
            "price_date": utc_date("fetched_at"),
        }
        snapshots_df = silver.market_prices(bronze_prices).withColumns(date_cols)
        return snapshots_df.groupBy(*self.parts.keys).agg(*gold.bar_aggregates())
