"""Data quality queries over an extract. Failed checks are logged and reported, never raised."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickledger.models.views import Models
from tickledger.models.warehouse import Warehouse
from tickledger.quality import (
    bronze,
    delivery,
    integrity,
    losses,
    model_tests,
    timeliness,
    validation,
)
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    CHANGE_ENVELOPES,
    MARKET_CALENDAR,
    MARKET_PRICES,
    POSITIONS,
    TOPIC_MESSAGES,
    TRADES,
    WATCHLIST,
)
from tickledger.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)


def bronze_health_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze table's row count and whether all four tables are non-empty."""
    report = materialize(
        bronze.build_health_report(bronze.table_sizes(Extract(spark, data_dir)))
    )
    try:
        bronze.require_non_empty_tables(report)
    except bronze.EmptyTablesError as error:
        log.error("%s", error)
    return report


def bronze_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report each bronze table's lag behind `as_of` (default: latest ingest time of any table)."""
    report = materialize(
        bronze.build_freshness_report(
            bronze.table_sizes(Extract(spark, data_dir)), as_of
        )
    )
    bronze.warn_if_stale(report)
    return report


def bronze_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report presence and null counts for each bronze table's metadata and critical columns."""
    return validation.validate(Extract(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column: data type and null, empty and distinct counts."""
    return bronze.report_per_table(
        Extract(spark, data_dir), lambda df, _: bronze.profile_columns(df)
    )


def flush_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three appends to each bronze table."""
    return bronze.flush_history(Extract(spark, data_dir))


def cast_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return bronze values that cannot be cast to their target type."""
    quarantine_path = new_temp_path(spark, "quarantine")
    return bronze.quarantine_unparseable(
        Extract(spark, data_dir), quarantine_path, strict
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the Kafka offsets in bronze for missing and redelivered messages."""
    return delivery.audit_offsets(Extract(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event-to-bronze latency per table and day."""
    return delivery.measure_ingest_lag(Extract(spark, data_dir))


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CDC lag from database commit to capture, per topic and hour."""
    return timeliness.compute_capture_lag(
        Extract(spark, data_dir).read(CHANGE_ENVELOPES)
    )


def price_feed_outages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find periods during market hours when the price feed had no data for any ticker."""
    extract = Extract(spark, data_dir)
    return timeliness.find_feed_outages(
        extract.read(MARKET_PRICES), extract.read(MARKET_CALENDAR), as_of
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare message payload fields with the declared bronze schemas."""
    return delivery.detect_schema_drift(Extract(spark, data_dir).read(TOPIC_MESSAGES))


def model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight models and report the outcome of every declared test."""
    extract = Extract(spark, data_dir)
    models = Warehouse(spark, new_temp_path(spark, "models")).rebuild(extract)
    report = materialize(model_tests.run_tests(models, extract.read(WATCHLIST)))
    if not model_tests.all_passed(report):
        log.error("The models did not pass their tests")
    return report


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the source's uniqueness constraints."""
    extract = Extract(spark, data_dir)
    accounts = Models(extract).silver_accounts
    return integrity.duplicate_keys(
        extract.read(TRADES), extract.read(POSITIONS), accounts
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers and trade types in silver trades that are not among the accepted values."""
    extract = Extract(spark, data_dir)
    return integrity.unaccepted_values(
        Models(extract).silver_trades, extract.read(WATCHLIST)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver records that violate the source's NOT NULL, length or CHECK constraints."""
    models = Models.of_extract(spark, data_dir)
    return integrity.constraint_violations(
        models.silver_trades, models.silver_positions, models.silver_accounts
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and positions that reference an unknown account, per account ID."""
    models = Models.of_extract(spark, data_dir)
    return integrity.orphan_rows(
        models.silver_trades, models.silver_positions, models.silver_accounts
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between each bronze table and its silver model."""
    return losses.reconcile_row_counts(Extract(spark, data_dir))


def ignored_trade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that gold still counts although the source cancelled or corrected them."""
    extract = Extract(spark, data_dir)
    return losses.ignored_trade_changes(
        extract.read(TRADES), _account_ids(Models(extract))
    )


def valuation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held tickers that portfolio valuations omit as unpriced or value at a stale price."""
    models = Models.of_extract(spark, data_dir)
    prices = models.silver_market_prices
    return losses.valuation_gaps(models.silver_positions, _account_ids(models), prices)


def _account_ids(models: Models) -> DataFrame:
    return materialize(models.silver_accounts.select("account_id"))
