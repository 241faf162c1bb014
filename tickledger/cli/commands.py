"""Subcommand handlers. Each returns True on success, and its docstring is the CLI help text."""

import inspect
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickledger.ingest.publishing import QuoteTables, database_sink, topic_sink
from tickledger.models.views import Models
from tickledger.models.warehouse import Warehouse
from tickledger.plans import queries as plans
from tickledger.plans import refresh as scheduled
from tickledger.plans.purge import purge_closed_accounts
from tickledger.plans.repairs import QuarantineReplay
from tickledger.quality import bronze as bronze_checks
from tickledger.quality import validation
from tickledger.registry import QUERIES
from tickledger.sources import compaction
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import BRONZE_TABLES, MESSAGE_REPAIRS
from tickledger.streaming.aggregates import AccountUpsert, DailyBars, IngestMonitor
from tickledger.streaming.bronze_ingest import (
    BronzeIngest,
    EnvelopeUnwrap,
    BronzeIngestWithHistory,
)
from tickledger.streaming.feeds import KafkaFeed
from tickledger.streaming.job import StreamJob
from tickledger.streaming.quotes import QuotePublishJob
from tickledger.streaming.trades import (
    Positions,
    TradeDedup,
    TradeQuoteWindows,
    TradingSessions,
)
from tickledger.streaming.valuation import PortfolioValue, LatestPrices

log = logging.getLogger(__name__)

# Enough to show any job's report in full.
_REPORT_ROWS = 1000

STREAM_JOBS = {
    "trades": TradeDedup,
    "accounts": AccountUpsert,
    "positions": Positions,
    "sessions": TradingSessions,
    "daily-bars": DailyBars,
    "price-board": LatestPrices,
    "account-values": PortfolioValue,
    "trade-quote-hours": TradeQuoteWindows,
    "ingest-monitor": IngestMonitor,
}
MERGE_JOBS = {
    "trades": plans.silver_trades_merge,
    "positions": plans.silver_positions_merge,
    "account-replica": plans.cdc_replica_merge,
    "price-analytics": plans.price_analytics_backfill,
    "bookings": plans.trade_booking_upsert,
}


def set_up(spark: SparkSession, given: Namespace) -> bool:
    """Recreate the bronze tables and load historical data into them."""
    bronze = BronzeLayer(spark, given.bronze)
    bronze.set_up(given.namespace, Extract(spark, given.extract))
    _show_report(bronze_checks.table_sizes(bronze))
    return True


def unwrap(spark: SparkSession, given: Namespace) -> bool:
    """Flatten CDC envelopes into row messages; the output is an extract for `ingest`."""
    job = EnvelopeUnwrap(spark, given.output, given.progress)
    return _run_streams(
        job, map(_open_feed(spark, given).stream, job.inputs), given.follow
    )


def publish(spark: SparkSession, given: Namespace) -> bool:
    """Publish quote downloads as price snapshots to a price table and the price topic.

    Both sinks default to Parquet tables under --output; override them with --jdbc or --kafka.
    """
    publisher = QuoteTables.at(spark, given.output).publisher()
    if given.jdbc:
        publisher = replace(publisher, prices=database_sink(*given.jdbc))
    if given.kafka:
        publisher = replace(
            publisher, events=topic_sink(given.kafka, dict(given.kafka_option))
        )
    job = QuotePublishJob(spark, given.output, publisher, given.progress)
    extract = Extract(spark, given.extract)
    return _run_streams(job, [extract.stream(extract.quote_table())], given.follow)


def ingest(spark: SparkSession, given: Namespace) -> bool:
    """Append messages from the four topics to bronze with exactly-once semantics."""
    job_cls = BronzeIngestWithHistory if given.record else BronzeIngest
    job = job_cls(BronzeLayer(spark, given.bronze), given.progress)
    return _run_streams(
        job, map(_open_feed(spark, given).stream, job.inputs), given.follow
    )


def validate(spark: SparkSession, given: Namespace) -> bool:
    """Print a validation report for each bronze table. Findings do not fail the job."""
    _show_report(validation.validate(_open_table_source(spark, given)))
    return True


def check(spark: SparkSession, given: Namespace) -> bool:
    """Fail if a bronze table is empty, and warn if one is stale."""
    result = scheduled.check_bronze(
        _open_table_source(spark, given), given.as_of or datetime.now(UTC)
    )
    _show_report(result.report)
    return result.passed


def refresh(spark: SparkSession, given: Namespace) -> bool:
    """Run the hourly job: rebuild silver and gold, and fail if any model test fails."""
    watchlist = spark.read.parquet(given.watchlist)
    result = scheduled.refresh_models(
        _open_table_source(spark, given), watchlist, given.output
    )
    return _finish_refresh(spark, given, result)


def run(spark: SparkSession, given: Namespace) -> bool:
    """Run the daily job: `check`, then `refresh` unless a bronze table is empty."""
    watchlist = spark.read.parquet(given.watchlist)
    as_of = given.as_of or datetime.now(UTC)
    result = scheduled.run_full_refresh(
        _open_table_source(spark, given), watchlist, given.output, as_of
    )
    return _finish_refresh(spark, given, result)


def catch_up(spark: SparkSession, given: Namespace) -> bool:
    """Ingest pending messages into a copy of bronze, then rebuild silver and gold."""
    extract = Extract(spark, given.extract)
    scheduled.catch_up(extract, extract.stream(*BronzeIngest.inputs), given.output)
    return True


def quarantine(spark: SparkSession, given: Namespace) -> bool:
    """Quarantine bronze values that cannot be parsed."""
    try:
        bronze_checks.quarantine_unparseable(
            _open_table_source(spark, given), given.output, given.strict
        )
    except bronze_checks.UnparseableValuesError as error:
        log.error("%s", error)
        return False
    return True


def compact(spark: SparkSession, given: Namespace) -> bool:
    """Compact small files in completed date partitions and in tables not partitioned by date."""
    job = BronzeIngestWithHistory(BronzeLayer(spark, given.bronze))
    tables = [
        *map(job.bronze.table, BRONZE_TABLES),
        job.rejected,
        job.receipts,
        job.history.entries,
    ]
    for table in tables:
        if table.location.exists():
            print(table.location.path)
            _show_report(
                compaction.compact(table, given.before or datetime.now(UTC).date())
            )
    return True


def repair(spark: SparkSession, given: Namespace) -> bool:
    """Replay repaired versions of quarantined messages, at most once per message."""
    quarantine_table = BronzeIngest(BronzeLayer(spark, given.bronze)).rejected
    job = QuarantineReplay(spark, given.bronze, quarantine_table.location.path)
    job.replay(spark.read.schema(MESSAGE_REPAIRS.schema).parquet(given.repairs))
    _show_report(job.decisions.read().groupBy("topic", "outcome").count())
    return True


def purge(spark: SparkSession, given: Namespace) -> bool:
    """Delete all bronze rows for accounts that were deleted in the source."""
    _show_report(purge_closed_accounts(BronzeLayer(spark, given.bronze)))
    return True


def fold(spark: SparkSession, given: Namespace) -> bool:
    """Compact a streaming table's batches into one version to keep reads and updates fast."""
    job_cls = STREAM_JOBS[given.name]
    static_tables = {"accounts": None} if job_cls is PortfolioValue else {}
    job_cls(spark, given.output, **static_tables).fold()
    return True


def appends(spark: SparkSession, given: Namespace) -> bool:
    """Show the latest batches of each bronze table, with row and file counts."""
    bronze = BronzeLayer(spark, given.bronze)
    for table in BRONZE_TABLES:
        print(table.name)
        _show_report(bronze.append_history(table), given.rows)
    return True


def superseded(spark: SparkSession, given: Namespace) -> bool:
    """Print the paths of superseded model versions, which a retention job may expire."""
    for path in Warehouse(spark, given.output).superseded():
        print(path)
    return True


def stream(spark: SparkSession, given: Namespace) -> bool:
    """Run a streaming job that keeps one table up to date.

    account-values reads its accounts from --bronze, falling back to the extract.
    """
    job_cls = STREAM_JOBS[given.name]
    if job_cls is PortfolioValue:
        if not (given.bronze or given.extract):
            raise SystemExit("account-values needs --bronze to read the accounts from")
        accounts = Models(_open_table_source(spark, given)).silver_accounts
        job = PortfolioValue(spark, given.output, accounts, given.progress)
    else:
        job = job_cls(spark, given.output, given.progress)
    return _run_streams(
        job, map(_open_feed(spark, given).stream, job.inputs), given.follow
    )


def merge(spark: SparkSession, given: Namespace) -> bool:
    """Incrementally update one stored table, writing only changed rows.

    The first run initializes the table from the extract's bronze tables.
    """
    MERGE_JOBS[given.name](spark, given.extract, output=given.output)
    return True


def query(spark: SparkSession, given: Namespace) -> bool:
    """Run a registered query, and show its result or write it to a new Parquet directory."""
    query_fn = QUERIES[given.name]
    options = {"as_of": given.as_of} if given.as_of else {}
    if options and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{given.name} does not take --as-of")
    result = query_fn(spark, given.extract, **options)
    if given.output:
        result.write.parquet(given.output)
    else:
        _show_report(result, given.rows)
    return True


def _open_feed(spark: SparkSession, given: Namespace) -> Extract | KafkaFeed:
    if given.kafka:
        return KafkaFeed(spark, given.kafka, dict(given.kafka_option))
    return Extract(spark, given.extract)


def _open_table_source(spark: SparkSession, given: Namespace) -> Extract | BronzeLayer:
    return (
        BronzeLayer(spark, given.bronze)
        if given.bronze
        else Extract(spark, given.extract)
    )


def _run_streams(job: StreamJob, streams: Iterable[DataFrame], follow: bool) -> bool:
    if follow:
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        job.run_until(stop_event, *streams)
    else:
        job.drain(*streams)
    return True


def _finish_refresh(
    spark: SparkSession, given: Namespace, result: scheduled.RunResult
) -> bool:
    if given.register:
        Warehouse(spark, given.output).register()
    _show_report(result.report)
    return result.passed


def _show_report(report: DataFrame, max_rows: int = _REPORT_ROWS) -> None:
    report.show(max_rows, truncate=False)
