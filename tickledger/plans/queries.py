"""Entry points that run a multi-step job on an extract and return its result.

Each job stores its tables under `output` and resumes from any existing state there. Without
`output`, it starts from scratch in a new directory in the shared workspace.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickledger.ingest.messages import to_bronze_rows
from tickledger.models import silver
from tickledger.models.views import Models
from tickledger.models.warehouse import Warehouse, sort_for_report
from tickledger.operators.changes import diff_by_key
from tickledger.plans import merges, named_tables, purge, refresh
from tickledger.plans.booking import TradeBook
from tickledger.plans.repairs import QuarantineReplay
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    CHANGE_ENVELOPES,
    CHANGE_TABLES,
    MARKET_PRICES,
    MESSAGE_REPAIRS,
    POSITIONS,
    TOPIC_MESSAGES,
    TRADES,
    WATCHLIST,
)
from tickledger.sources.versioned_table import VersionedTable
from tickledger.workspace import new_temp_path

PREVIOUS_REFRESH = datetime(2025, 3, 20, 18, tzinfo=UTC)
# Separate from `bronze` so that loading an extract never overwrites live catalog entries.
EXTRACT_NAMESPACE = "extract_bronze"


def _model_table(spark: SparkSession, model: str, output: str | None) -> VersionedTable:
    return Warehouse(spark, output or new_temp_path(spark, "models")).table(model)


def bronze_setup_and_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recreate the bronze tables, load historical data, and return row counts per partition."""
    bronze = BronzeLayer(spark, output or new_temp_path(spark, "bronze"))
    bronze.set_up(EXTRACT_NAMESPACE, Extract(spark, data_dir))
    return bronze.partition_counts()


def hourly_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and test all models, and report each model's size and test results."""
    extract = Extract(spark, data_dir)
    output = output or new_temp_path(spark, "models")
    return refresh.refresh_models(extract, extract.read(WATCHLIST), output).report


def daily_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate bronze, rebuild and test all models, and report the status of all twelve tables."""
    extract = Extract(spark, data_dir)
    output = output or new_temp_path(spark, "models")
    return refresh.run_full_refresh(extract, extract.read(WATCHLIST), output).report


def log_to_gold_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest pending messages into bronze and return the updated account performance."""
    extract = Extract(spark, data_dir)
    output = output or new_temp_path(spark, "lake")
    models = refresh.catch_up(extract, extract.stream(TOPIC_MESSAGES), output)
    return sort_for_report(
        "gold_account_performance", models["gold_account_performance"]
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest repairs for rejected messages and report the outcome of each repair."""
    extract = Extract(spark, data_dir)
    output = output or new_temp_path(spark, "lake")
    ingest = refresh.ingest_into_copy(extract, extract.stream(TOPIC_MESSAGES), output)
    job = QuarantineReplay(
        spark, ingest.bronze.location.path, ingest.rejected.location.path
    )
    job.replay(extract.read(MESSAGE_REPAIRS))
    return job.report()


def closed_account_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge deleted accounts from a copy of bronze and return partition row counts before and after."""
    bronze = BronzeLayer(spark, output or new_temp_path(spark, "bronze"))
    bronze.load(Extract(spark, data_dir), CHANGE_TABLES)
    return purge.purge_closed_accounts(bronze)


def sql_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog table statistics after load, ingest, merge, compaction and refresh."""
    namespace_prefix = f"lake_{uuid.uuid4().hex[:8]}_"
    return named_tables.run_catalog_pipeline(
        Extract(spark, data_dir), new_temp_path(spark, "lake"), namespace_prefix
    )


def silver_trades_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pending trades into silver and return all trades, each marked as kept or inserted."""
    extract = Extract(spark, data_dir)
    table = _model_table(spark, "silver_trades", output)
    if not table.exists():
        table.replace(Models(extract).silver_trades)
    merges.insert_new_trades(
        table, to_bronze_rows(extract.read(TOPIC_MESSAGES), TRADES)
    )
    return table.read_with_origin()


def silver_positions_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pending position versions into silver and report the merge action for each holding."""
    extract = Extract(spark, data_dir)
    bronze_df = extract.read(POSITIONS)
    pending_df = to_bronze_rows(extract.read(TOPIC_MESSAGES), POSITIONS)
    job = merges.PositionMerge(_model_table(spark, "silver_positions", output))
    job.start(bronze_df)
    before_df = job.table.read()
    job.merge(merges.filter_not_ingested(bronze_df, pending_df))
    report_cols = (
        *silver.POSITION_KEY,
        "position_id",
        "shares_held",
        "avg_buy_price",
        "last_updated",
    )
    return diff_by_key(
        before_df, job.table.read().select(*report_cols), silver.POSITION_KEY
    )


def price_analytics_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous_refresh: datetime = PREVIOUS_REFRESH,
) -> DataFrame:
    """Return price analytics rows added or updated by snapshots ingested since `previous_refresh`."""
    prices_df = Extract(spark, data_dir).read(MARKET_PRICES)
    job = merges.PriceAnalyticsBackfill(
        _model_table(spark, "gold_price_analytics", output)
    )
    job.start(prices_df, previous_refresh)
    return job.merge(prices_df)


def cdc_replica_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply CDC envelopes to a replica of silver accounts and return the resulting accounts."""
    extract = Extract(spark, data_dir)
    replica = merges.AccountReplica(spark, output or new_temp_path(spark, "replica"))
    replica.start(Models(extract).silver_accounts)
    replica.merge(extract.read(CHANGE_ENVELOPES))
    return replica.table.read()


def trade_booking_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Book pending trades on top of the reported positions and return all holdings."""
    extract = Extract(spark, data_dir)
    trade_book = TradeBook(spark, output or new_temp_path(spark, "book"))
    trade_book.open(Models(extract).silver_positions)
    pending_df = silver.trades(to_bronze_rows(extract.read(TOPIC_MESSAGES), TRADES))
    trade_book.book(pending_df, settled=silver.get_trade_events(extract.read(TRADES)))
    return trade_book.positions.read()
