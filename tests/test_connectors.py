"""Tests for the options and rows passed to the Kafka and JDBC connectors.

The connectors are mocked and the addresses are fake, so no broker or database is needed.
"""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.comparing import values
from tests.rows import QUOTE_FRAMES, at, make_table_df, quote_bar, make_df
from tickledger.ingest import price_events, quotes
from tickledger.ingest.publishing import database_sink, topic_sink
from tickledger.sources.schemas import (
    BRONZE_TABLES,
    MARKET_PRICES,
    TOPIC_MESSAGES,
    TRADES,
)
from tickledger.streaming.feeds import KafkaFeed

KAFKA_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int, headers array<struct<key: string, value: binary>>"""


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock a connector that returns one record and captures the options and rows written."""
    captured = SimpleNamespace(options={}, rows=None)
    headers = [{"key": "__op", "value": b"c"}]
    record = (b"7", b'{"trade_id": 7}', TRADES.topic, 2, 40, at(), 0, headers)

    def mock_options(self, **options):
        captured.options |= options
        return self

    def mock_load(self):
        return make_df(spark, KAFKA_RECORD_SCHEMA, [record])

    def mock_save(self):
        captured.rows = self._df

    monkeypatch.setattr(DataStreamReader, "options", mock_options)
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    monkeypatch.setattr(DataFrameWriter, "options", mock_options)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return captured


@pytest.fixture
def snapshots(spark):
    frames_df = make_table_df(
        spark, QUOTE_FRAMES, [quote_bar(download_id, 1) for download_id in (2, 3, 1)]
    )
    return quotes.to_snapshots(quotes.get_latest_bars(frames_df))


def test_kafka_feed_reads_from_earliest_offset_with_headers(spark, connector):
    messages_df = KafkaFeed(spark, "broker.test:9092").stream(TOPIC_MESSAGES)
    assert messages_df.schema == TOPIC_MESSAGES.schema
    assert connector.options["subscribe"].split(",") == [
        table.topic for table in BRONZE_TABLES
    ]
    assert connector.options["startingOffsets"] == "earliest"
    assert (
        connector.options["includeHeaders"]
        == connector.options["failOnDataLoss"]
        == "true"
    )


def test_kafka_feed_decodes_topic_into_bronze_rows(spark, connector):
    trades_df = KafkaFeed(
        spark, "broker.test:9092", {"startingOffsets": "latest"}
    ).stream(TRADES)
    assert connector.options["subscribe"] == TRADES.topic
    assert connector.options["startingOffsets"] == "latest"
    columns = (
        "trade_id",
        "_ingested_at",
        "_kafka_partition",
        "_kafka_offset",
        "_cdc_op",
    )
    assert values(trades_df, *columns) == [(7, at(), 2, 40, "c")]


def test_topic_sink_writes_keyed_messages_in_time_order(connector, snapshots):
    topic_sink("broker.test:9092")(price_events.encode(snapshots), "batch")
    assert connector.options["kafka.acks"] == "all"
    assert connector.rows.columns == ["topic", "key", "value"]
    aaa_payloads = [row.value for row in connector.rows.collect() if row.key == "AAA"]
    assert len(aaa_payloads) == 3 and aaa_payloads == sorted(aaa_payloads)


def test_database_sink_writes_price_table_columns(connector, snapshots):
    database_sink("jdbc:postgresql://database.test/prices", "market_prices")(
        snapshots, "batch"
    )
    assert connector.options["dbtable"] == "market_prices"
    assert connector.rows.columns == MARKET_PRICES.payload.names
