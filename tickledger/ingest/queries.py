"""Batch jobs over the messages and quote downloads of an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple, octet_length

from tickledger.ingest import envelopes, messages, price_events, quotes
from tickledger.ingest.publishing import QuoteTables
from tickledger.models.views import Models
from tickledger.sources.append_table import AppendTable
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import CHANGE_ENVELOPES, MESSAGE_ID, TOPIC_MESSAGES
from tickledger.workspace import new_temp_path


def _quarantine_messages(rejected: DataFrame) -> DataFrame:
    spark = rejected.sparkSession
    quarantine_table = AppendTable(
        spark, new_temp_path(spark, "quarantine"), rejected.schema
    )
    quarantine_table.append(rejected, "extract")
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine_table.read().select(
        *MESSAGE_ID, "kafka_ts", "reason", value_bytes
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages with their raw payloads, and list their rejection reasons."""
    validated = messages.validate_messages(
        Extract(spark, data_dir).read(TOPIC_MESSAGES)
    )
    return _quarantine_messages(validated.where(messages.is_rejected()))


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CDC envelopes that cannot be flattened, and list their rejection reasons."""
    parsed = envelopes.parse_envelopes(Extract(spark, data_dir).read(CHANGE_ENVELOPES))
    invalid = parsed.where(messages.is_rejected())
    return _quarantine_messages(invalid.select(*envelopes.INVALID_SCHEMA.names))


def cdc_op_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's CDC operation and its source, for feeds that omit the header."""
    return messages.recover_cdc_operations(
        Extract(spark, data_dir).read(TOPIC_MESSAGES)
    )


def quotes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide quote downloads to one row per ticker and minute bar."""
    return quotes.extract_minute_bars(Extract(spark, data_dir).quote_frames())


def quote_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each download's last complete bar per ticker, and return the price table."""
    tables = QuoteTables.at(spark, new_temp_path(spark, "quotes"))
    tables.publisher().publish(Extract(spark, data_dir).quote_frames(), "extract")
    return tables.prices.read()


def unquoted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (download, ticker) pairs with no complete bar, and therefore no new price."""
    return quotes.unquoted(
        quotes.get_latest_bars(Extract(spark, data_dir).quote_frames())
    )


def price_events_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver snapshots as keyed JSON messages; return each with its close and fetch time."""
    snapshots = Models.of_extract(spark, data_dir).silver_market_prices
    events = price_events.write_topic_folder(
        snapshots, new_temp_path(spark, "price_events")
    )
    payload_fields = json_tuple("msg_value", "close_price", "fetched_at")
    return events.select(
        "topic",
        "msg_key",
        "msg_value",
        payload_fields.alias("close_text", "fetched_text"),
    )
