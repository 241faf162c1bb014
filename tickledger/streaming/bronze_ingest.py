"""Streaming jobs that ingest Kafka messages into bronze and flatten CDC envelopes."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from tickledger.functions.utc import utc_date
from tickledger.ingest import envelopes, messages
from tickledger.operators.changes import union_all
from tickledger.session import cached, run_concurrently
from tickledger.sources.append_history import AppendHistory
from tickledger.sources.append_table import AppendTable
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import table_path
from tickledger.sources.schemas import (
    BIGINT,
    BRONZE_TABLES,
    CHANGE_ENVELOPES,
    STRING,
    TOPIC_MESSAGES,
    BronzeTable,
    struct_of,
)
from tickledger.streaming.job import StreamJob

log = logging.getLogger(__name__)

_INGEST_AUDIT_SCHEMA = struct_of(
    topic=STRING,
    kafka_partition=BIGINT,
    messages=BIGINT,
    tombstones=BIGINT,
    rejected=BIGINT,
    last_offset=BIGINT,
)


class BronzeIngest(StreamJob):
    """Reads all topics as one stream and appends each valid message to its bronze table.

    Rejected messages are quarantined in `rejected` with their original bytes. The `receipts`
    audit table records message counts per batch and Kafka partition.
    """

    inputs = (TOPIC_MESSAGES,)

    def __init__(
        self,
        bronze: BronzeLayer,
        progress: str | None = None,
        tables: Sequence[BronzeTable] = BRONZE_TABLES,
        stamp_log_time: bool = False,
    ):
        """Set `stamp_log_time` to use the Kafka timestamp as ingest time, for reproducible runs."""
        super().__init__(bronze.spark, bronze.location.path, progress)
        self.bronze = bronze
        self.tables = tables
        self.stamp_log_time = stamp_log_time
        self.rejected = AppendTable(
            self.spark, f"{self.output}/rejected_messages", messages.REJECTED_SCHEMA
        )
        self.receipts = AppendTable(
            self.spark, f"{self.output}/receipts", _INGEST_AUDIT_SCHEMA
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp and is stable across retries.
        ingest_ts = col("kafka_ts") if self.stamp_log_time else current_timestamp()
        return messages.validate_messages(raw_df, self.tables).withColumn(
            "received_at", ingest_ts
        )

    def write(self, df: DataFrame, batch: str) -> None:
        with cached(df):
            audit_df = df.groupBy("topic", "kafka_partition").agg(
                *messages.message_count_aggs(),
                F.max("kafka_offset").alias("last_offset"),
            )
            append_tasks = [
                partial(
                    self.bronze.append,
                    t,
                    messages.bronze_rows(df, t, "received_at"),
                    batch,
                )
                for t in self.tables
            ]
            append_tasks.append(partial(_quarantine_rejected, df, self.rejected, batch))
            append_tasks.append(partial(self.receipts.append, audit_df, batch))
            run_concurrently(self.spark, append_tasks)

    def accounting(self) -> DataFrame:
        """Reconcile messages received against rows written, per table and Kafka partition."""
        zero = lit(0).cast("bigint")

        def get_reconciliation_rows(table: BronzeTable) -> DataFrame:
            received = self.receipts.read().where(col("topic") == table.topic)
            stored = self.bronze.read(table).select(
                col("_kafka_partition").alias("kafka_partition"), lit(1).alias("stored")
            )
            combined = received.unionByName(stored, allowMissingColumns=True)
            return combined.withColumn("table_name", lit(table.name))

        return (
            union_all(map(get_reconciliation_rows, self.tables))
            .groupBy("table_name", "kafka_partition")
            .agg(
                coalesce(F.sum("messages"), zero).alias("messages"),
                F.count("stored").alias("rows_written"),
                coalesce(F.sum("tombstones"), zero).alias("tombstones"),
                coalesce(F.sum("rejected"), zero).alias("rejected"),
                (F.max("last_offset") + 1).alias("next_offset"),
            )
        )


class BronzeIngestWithHistory(BronzeIngest):
    """Ingests all four topics and records each batch in an `AppendHistory`."""

    def __init__(
        self,
        bronze: BronzeLayer,
        progress: str | None = None,
        stamp_log_time: bool = False,
    ):
        super().__init__(bronze, progress, stamp_log_time=stamp_log_time)
        self.history = AppendHistory(bronze)

    def write(self, df: DataFrame, batch: str) -> None:
        super().write(df, batch)
        (min_ingest_date,) = df.agg(F.min(utc_date("received_at"))).first()
        if min_ingest_date:
            self.history.record(batch, min_ingest_date)

    def replay_by_day(self, raw_df: DataFrame) -> None:
        """Replay stored messages in one batch per UTC date, using the date as the batch label."""
        date_col = utc_date("kafka_ts")
        for (log_date,) in sorted(raw_df.select(date_col).distinct().collect()):
            day_start = datetime.combine(log_date, time(), UTC)
            date_filter = col("kafka_ts").between(
                day_start, datetime.combine(log_date, time.max, UTC)
            )
            self.write(self.prepare(raw_df.where(date_filter)), log_date.isoformat())


class EnvelopeUnwrap(StreamJob):
    """Flattens a stream of CDC envelopes. BronzeIngest can read the output as an extract."""

    inputs = (CHANGE_ENVELOPES,)

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        super().__init__(spark, output, progress)
        self.flat = AppendTable(
            spark,
            table_path(self.output, TOPIC_MESSAGES.full_name),
            TOPIC_MESSAGES.schema,
        )
        self.invalid = AppendTable(
            spark, f"{self.output}/invalid_envelopes", envelopes.INVALID_SCHEMA
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return envelopes.parse_envelopes(raw_df)

    def write(self, df: DataFrame, batch: str) -> None:
        with cached(df):
            self.flat.append(envelopes.flatten_envelopes(df), batch)
            _quarantine_rejected(df, self.invalid, batch)


def _quarantine_rejected(
    screened: DataFrame, quarantine: AppendTable, batch: str
) -> None:
    rejected = screened.where(messages.is_rejected())
    if count := rejected.count():
        quarantine.append(rejected, batch)
        log.warning(
            "%d messages were rejected and kept in %s", count, quarantine.location.path
        )
