"""Tables maintained by streaming aggregations.

Spark keeps the running aggregate per key in the state store and partially aggregates before the
shuffle, so the cost of a batch depends on its own size, not on table size or key skew.
There is no watermark: late rows are never dropped, and state is never evicted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    octet_length,
    struct,
    window,
)

from tickledger.functions.utc import utc_date
from tickledger.ingest import messages
from tickledger.models import gold, silver
from tickledger.sources.schemas import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    DELETE,
    MARKET_PRICES,
    TOPIC_MESSAGES,
)
from tickledger.streaming.job import TableJob

ALERT_PERCENT = 1


class AggregationJob(TableJob):
    """Base class for jobs that upsert the output of a streaming aggregation into a table."""

    def write(self, batch_df: DataFrame, batch: str) -> None:
        if self.table.last_label() == batch:
            # The merge skips a retried batch, but Spark only commits state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.table.merge(batch_df, batch, delete=self.is_deleted())

    def is_deleted(self) -> Column:
        """Return the condition under which an updated row deletes its key from the table."""
        return lit(False)


class AccountUpsert(AggregationJob):
    """Upserts account changes. Deletes stay in state, so an older change cannot undo them."""

    inputs = (ACCOUNTS,)
    name = "accounts"
    keys = ("account_id",)
    schema = """
        account_id bigint, owner_name string, email string, balance decimal(18,2),
        created_at timestamp, _ingested_at timestamp"""

    def prepare(self, bronze_accounts: DataFrame) -> DataFrame:
        change = struct(*silver.ACCOUNT_COLUMNS, "_ingested_at", "_cdc_op")
        return (
            silver.get_account_changes(bronze_accounts)
            .groupBy("account_id")
            .agg(max_by(change, struct(*ARRIVAL_ORDER)).alias("last"))
            .select("last.*")
        )

    def is_deleted(self) -> Column:
        return col("_cdc_op") == DELETE


class DailyBars(AggregationJob):
    """Daily OHLCV bars by event time, with a count of snapshots ingested on a later day."""

    inputs = (MARKET_PRICES,)
    name = "daily_bars"
    keys = gold.BAR_KEY
    schema = """
        ticker string, price_date date, day_open decimal(18,4), day_high decimal(18,4),
        day_low decimal(18,4), day_close decimal(18,4), day_volume bigint,
        snapshot_count bigint, late_count bigint"""

    def prepare(self, bronze_prices: DataFrame) -> DataFrame:
        snapshots = silver.market_prices(bronze_prices)
        is_late = utc_date("_ingested_at") > utc_date("fetched_at")
        return (
            snapshots.groupBy("ticker", window("fetched_at", "1 day"))
            .agg(*gold.bar_aggregates(), count_if(is_late).alias("late_count"))
            .withColumn("price_date", utc_date("window.start"))
        )


class IngestMonitor(AggregationJob):
    """Throughput and reject counts per topic, over one-hour windows sliding every 15 minutes."""

    inputs = (TOPIC_MESSAGES,)
    name = "ingest_windows"
    keys = ("topic", "window_start")
    schema = """
        topic string, window_start timestamp, messages bigint, tombstones bigint,
        rejected bigint, payload_bytes bigint, alert boolean"""

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        payload_bytes = coalesce(octet_length("msg_value"), lit(0))
        windows = (
            messages.validate_messages(raw_messages)
            .groupBy("topic", window("kafka_ts", "1 hour", "15 minutes"))
            .agg(
                *messages.message_count_aggs(),
                F.sum(payload_bytes).alias("payload_bytes")
            )
        )
        alert = col("rejected") * 100 > col("messages") * ALERT_PERCENT
        return windows.withColumns(
            {"window_start": col("window.start"), "alert": alert}
        )
