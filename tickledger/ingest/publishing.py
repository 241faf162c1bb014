"""Publish quote downloads as price snapshots to a table and to the price topic."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickledger.functions.money import PRICE
from tickledger.ingest import price_events, quotes
from tickledger.models.silver import BAR_PRICES
from tickledger.session import cached
from tickledger.sources import jdbc, kafka
from tickledger.sources.append_table import AppendTable
from tickledger.sources.schemas import BIGINT, STRING, TIMESTAMP, struct_of

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, str], None]

_UNQUOTED_SCHEMA = struct_of(download_id=BIGINT, ticker=STRING, fetched_at=TIMESTAMP)
_SNAPSHOT_SCHEMA = struct_of(
    download_id=BIGINT,
    ticker=STRING,
    **dict.fromkeys(BAR_PRICES, PRICE),
    volume=BIGINT,
    fetched_at=TIMESTAMP,
)


def database_sink(
    url: str, table: str, options: Mapping[str, str] | None = None
) -> Sink:
    """Return an at-least-once JDBC sink that inserts snapshots into a price table."""
    return lambda snapshots, _: jdbc.append(
        snapshots.drop("download_id"), url, table, options
    )


def topic_sink(
    bootstrap_servers: str, options: Mapping[str, str] | None = None
) -> Sink:
    """Return an at-least-once Kafka sink that sends price messages in time order per ticker."""
    return lambda events, _: kafka.publish(
        events, bootstrap_servers, "fetched_at", options
    )


@dataclass(frozen=True)
class QuotePublisher:
    """Publishes quotes to three sinks, each called with a DataFrame and its batch ID."""

    prices: Sink
    events: Sink
    unquoted: Sink

    def publish(self, quote_frames: DataFrame, batch_id: str) -> None:
        """Write one snapshot per download and ticker to both the price and event sinks.

        Tickers without a complete bar are reported and do not block the others.
        """
        with cached(quotes.get_latest_bars(quote_frames)) as bars:
            snapshots = quotes.to_snapshots(bars)
            missing = quotes.unquoted(bars)
            self.prices(snapshots, batch_id)
            self.events(price_events.encode(snapshots), batch_id)
            self.unquoted(missing, batch_id)
            if missing_count := missing.count():
                log.warning(
                    "%d download and ticker pairs have no complete bar", missing_count
                )


class QuoteTables(NamedTuple):
    """Parquet tables for the three outputs of a publisher."""

    prices: AppendTable
    events: AppendTable
    unquoted: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "QuoteTables":
        """Return the output tables under `path`."""
        return cls(
            AppendTable(spark, f"{path}/prices", _SNAPSHOT_SCHEMA),
            price_events.topic_table(spark, f"{path}/price_events"),
            AppendTable(spark, f"{path}/unquoted", _UNQUOTED_SCHEMA),
        )

    def publisher(self) -> QuotePublisher:
        """Return a publisher that appends each batch to these tables idempotently."""
        events_sink = partial(price_events.append_to_topic, self.events)
        return QuotePublisher(self.prices.append, events_sink, self.unquoted.append)
