"""Kafka source for streaming jobs. `Extract` provides the same `stream` interface for files."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickledger.ingest.messages import to_bronze_rows
from tickledger.sources import kafka
from tickledger.sources.schemas import (
    BRONZE_TABLES,
    CHANGE_ENVELOPES,
    CHANGE_TABLES,
    TOPIC_MESSAGES,
    BronzeTable,
    Table,
)

_BRONZE_TABLES_BY_LOG = {TOPIC_MESSAGES: BRONZE_TABLES, CHANGE_ENVELOPES: CHANGE_TABLES}


@dataclass(frozen=True)
class KafkaFeed:
    """Streams the brokerage's topics from a Kafka cluster."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] | None = None

    def stream(self, table: Table) -> DataFrame:
        """Stream raw messages for a log table, or decoded topic rows for a bronze table."""
        if isinstance(table, BronzeTable):
            return to_bronze_rows(self._messages([table]), table)
        return self._messages(_BRONZE_TABLES_BY_LOG[table])

    def _messages(self, tables: Iterable[BronzeTable]) -> DataFrame:
        topics = [table.topic for table in tables]
        return kafka.subscribe(self.spark, self.servers, topics, self.options)
