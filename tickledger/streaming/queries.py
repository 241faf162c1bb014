"""Queries that run a streaming job to completion over an extract and return its result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from tickledger.functions.utc import iso_text
from tickledger.ingest import envelopes
from tickledger.models.views import Models
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    ACCOUNTS,
    CHANGE_ENVELOPES,
    CHANGE_TABLES,
    MARKET_PRICES,
    POSITIONS,
    TOPIC_MESSAGES,
    TRADES,
    BronzeTable,
)
from tickledger.streaming.aggregates import AccountUpsert, DailyBars, IngestMonitor
from tickledger.streaming.bronze_ingest import (
    BronzeIngest,
    EnvelopeUnwrap,
    BronzeIngestWithHistory,
)
from tickledger.streaming.job import TableJob
from tickledger.streaming.trades import (
    Positions,
    TradeDedup,
    TradeQuoteWindows,
    TradingSessions,
)
from tickledger.streaming.valuation import PortfolioValue, LatestPrices
from tickledger.workspace import new_temp_path

log = logging.getLogger(__name__)


def _run_job_to_completion(
    spark: SparkSession,
    data_dir: str,
    job_type: type[TableJob],
    **fixed_tables: DataFrame
) -> DataFrame:
    job = job_type(spark, new_temp_path(spark, job_type.name), **fixed_tables)
    job.drain(*map(Extract(spark, data_dir).stream, job.inputs))
    return job.result()


def _ingest_table(spark: SparkSession, data_dir: str, table: BronzeTable) -> DataFrame:
    bronze = BronzeLayer(spark, new_temp_path(spark, "bronze"))
    BronzeIngest(bronze, tables=[table]).drain(
        Extract(spark, data_dir).stream(TOPIC_MESSAGES)
    )
    return bronze.read(table).drop("_ingested_at")


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four topics and reconcile message counts with rows, tombstones and rejects."""
    job = BronzeIngest(BronzeLayer(spark, new_temp_path(spark, "bronze")))
    job.drain(Extract(spark, data_dir).stream(TOPIC_MESSAGES))
    return job.accounting()


def bronze_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in daily batches and return the append history with running row totals."""
    job = BronzeIngestWithHistory(BronzeLayer(spark, new_temp_path(spark, "bronze")))
    job.replay_by_day(Extract(spark, data_dir).read(TOPIC_MESSAGES))
    log_columns = ("append_no", iso_text("committed_at"), "added_files", "added_rows")
    for entry in job.history.latest(TRADES).select(*log_columns).collect():
        log.info("Append %d to trades, committed at %s: %d files, %d rows", *entry)
    return job.history.with_totals().select(
        "table_name",
        "append_no",
        to_date("batch").alias("log_date"),
        lit("append").alias("operation"),
        "added_rows",
        "added_files",
        "total_rows",
    )


def ingest_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trades topic and return its bronze rows without `_ingested_at`."""
    return _ingest_table(spark, data_dir, TRADES)


def ingest_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the positions topic and return its bronze rows without `_ingested_at`."""
    return _ingest_table(spark, data_dir, POSITIONS)


def ingest_account_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the accounts topic and return its bronze rows without `_ingested_at`."""
    return _ingest_table(spark, data_dir, ACCOUNTS)


def ingest_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price topic and return its bronze rows without `_ingested_at`."""
    return _ingest_table(spark, data_dir, MARKET_PRICES)


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten CDC envelopes into messages and return them parsed into columns."""
    job = EnvelopeUnwrap(spark, new_temp_path(spark, "unwrapped"))
    job.drain(Extract(spark, data_dir).stream(CHANGE_ENVELOPES))
    return envelopes.parse_flat_messages(job.flat.read())


def change_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten CDC envelopes, ingest them into bronze and reconcile the flattened messages."""
    unwrap = EnvelopeUnwrap(spark, new_temp_path(spark, "unwrapped"))
    unwrap.drain(Extract(spark, data_dir).stream(CHANGE_ENVELOPES))
    ingest = BronzeIngest(
        BronzeLayer(spark, new_temp_path(spark, "bronze")), tables=CHANGE_TABLES
    )
    ingest.drain(Extract(spark, unwrap.output).stream(TOPIC_MESSAGES))
    return ingest.accounting()


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream into silver trades with delivery counts."""
    return _run_job_to_completion(spark, data_dir, TradeDedup)


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account CDC stream and return the current accounts."""
    return _run_job_to_completion(spark, data_dir, AccountUpsert)


def stream_daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price stream into daily OHLCV bars, including late snapshots."""
    return _run_job_to_completion(spark, data_dir, DailyBars)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic over sliding windows, flagging high reject rates."""
    return _run_job_to_completion(spark, data_dir, IngestMonitor)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per ticker from the price topic."""
    return _run_job_to_completion(spark, data_dir, LatestPrices)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio value per account from the position and price streams."""
    accounts = Models.of_extract(spark, data_dir).silver_accounts
    return _run_job_to_completion(spark, data_dir, PortfolioValue, accounts=accounts)


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdings and average cost from the trade stream."""
    return _run_job_to_completion(spark, data_dir, Positions)


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the trade stream by account."""
    return _run_job_to_completion(spark, data_dir, TradingSessions)


def stream_trade_quote_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by ticker and hour, flagging average prices outside the quoted range."""
    return _run_job_to_completion(spark, data_dir, TradeQuoteWindows)
