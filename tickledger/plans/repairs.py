"""Replay repaired messages from the quarantine table into bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tickledger.ingest import messages
from tickledger.operators.changes import build_range_filter, union_all
from tickledger.session import run_concurrently
from tickledger.sources.append_table import BATCH_COLUMN, AppendTable
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.schemas import (
    BRONZE_TABLES,
    MESSAGE_ID,
    MESSAGE_REPAIRS,
    BronzeTable,
)
from tickledger.sources.versioned_table import VersionedTable
from tickledger.workspace import materialize

IN_BRONZE = "in_bronze"
NOT_QUARANTINED = "not_quarantined"
STILL_REJECTED = "still_rejected"
REPLAYED = "replayed"

_BATCH_PREFIX = "replay_"
_RESOLVED_SCHEMA = (
    "topic string, kafka_partition bigint, kafka_offset bigint, repair_id bigint"
)
_LOG_POSITION_RENAMES = {
    "_kafka_partition": "kafka_partition",
    "_kafka_offset": "kafka_offset",
}
_PAYLOAD_FIELDS = [name for table in BRONZE_TABLES for name in table.payload.names]
ROW_FIELDS = list(
    dict.fromkeys(["trade_id", "position_id", *_PAYLOAD_FIELDS, "_cdc_op"])
)


class QuarantineReplay:
    """Writes one bronze row per quarantined message, using its earliest valid repair.

    Each repair's outcome is computed once and persisted with a batch label. Bronze and the
    resolved messages table are then written with the same label. If the latest labels differ,
    the job completes the interrupted replay first.
    """

    def __init__(self, spark: SparkSession, bronze: str, quarantine_path: str):
        quarantine_path = str(quarantine_path).rstrip("/")
        self.bronze = BronzeLayer(spark, bronze)
        self.quarantine = AppendTable(spark, quarantine_path, messages.REJECTED_SCHEMA)
        schema = (
            f"{MESSAGE_REPAIRS.schema.toDDL()}, replayed_at timestamp, outcome string"
        )
        self.decisions = VersionedTable(
            spark, f"{quarantine_path}_repairs", ["repair_id"], schema
        )
        self.resolved = VersionedTable(
            spark, f"{quarantine_path}_resolved", MESSAGE_ID, _RESOLVED_SCHEMA
        )

    def replay(self, repairs: DataFrame) -> None:
        """Apply unprocessed repairs, ordered by repair time and ID."""
        self._carry_out_last_decisions()
        new_repairs = materialize(
            repairs.join(self.decisions.read(), "repair_id", "left_anti")
        )
        if not new_repairs.isEmpty():
            next_version = (
                max(
                    (version.number for version in self.decisions.versions()), default=0
                )
                + 1
            )
            self.decisions.merge(
                self._decided(new_repairs), f"{_BATCH_PREFIX}{next_version}"
            )
            self._carry_out_last_decisions()

    def unresolved(self) -> DataFrame:
        """Return the quarantined messages that have no valid repair yet."""
        return self.quarantine.read().join(
            self.resolved.read(), list(MESSAGE_ID), "left_anti"
        )

    def report(self) -> DataFrame:
        """Return every repair with its `outcome` and, if it was replayed, its bronze row."""

        def read_replayed_rows(table: BronzeTable) -> DataFrame:
            df = self.bronze.table(table).read_with_batches()
            fields = (
                name if name in df.columns else lit(None).alias(name)
                for name in ROW_FIELDS
            )
            replayed_df = df.where(col(BATCH_COLUMN).startswith(_BATCH_PREFIX))
            return _with_message_key(replayed_df, table).select(*MESSAGE_ID, *fields)

        bronze_df = union_all(map(read_replayed_rows, BRONZE_TABLES)).withColumn(
            "outcome", lit(REPLAYED)
        )
        report_df = self.decisions.read().join(
            bronze_df, [*MESSAGE_ID, "outcome"], "left"
        )
        return report_df.select("repair_id", *MESSAGE_ID, "outcome", *ROW_FIELDS)

    def _decided(self, repairs: DataFrame) -> DataFrame:
        offsets = repairs.select(*_LOG_POSITION_RENAMES.values()).toDF(
            *_LOG_POSITION_RENAMES
        )
        range_filter = build_range_filter(offsets, offsets.columns)
        ingested_keys = union_all(
            _with_message_key(
                self.bronze.read(table).where(range_filter), table
            ).select(*MESSAGE_ID)
            for table in BRONZE_TABLES
        )
        sort_key = struct("repaired_at", "repair_id")
        first_valid_key = col("first_usable")
        valid_repairs = messages.validate_messages(repairs).where(messages.is_usable())
        lookups = [
            ingested_keys.groupBy(*MESSAGE_ID).agg(count("*").alias("held")),
            self.quarantine.read()
            .groupBy(*MESSAGE_ID)
            .agg(count("*").alias("quarantined")),
            valid_repairs.groupBy(*MESSAGE_ID).agg(
                F.min(sort_key).alias("first_usable")
            ),
        ]
        message_status = repairs.select(*MESSAGE_ID).distinct()
        for lookup_df in lookups:
            message_status = message_status.join(lookup_df, list(MESSAGE_ID), "left")
        outcome = (
            when(isnotnull("held"), IN_BRONZE)
            .when(isnull("quarantined"), NOT_QUARANTINED)
            .when(sort_key > first_valid_key, IN_BRONZE)
            .when(sort_key == first_valid_key, REPLAYED)
            .otherwise(STILL_REJECTED)
        )
        decision_columns = {"outcome": outcome, "replayed_at": current_timestamp()}
        return repairs.join(materialize(message_status), list(MESSAGE_ID)).withColumns(
            decision_columns
        )

    def _carry_out_last_decisions(self) -> None:
        versions = self.decisions.versions()
        if versions and versions[-1].label != self.resolved.last_label():
            batch_label = versions[-1].label
            accepted_repairs = self.decisions.read_version(versions[-1]).where(
                col("outcome") == REPLAYED
            )
            decode_rows = partial(
                messages.bronze_rows, messages.validate_messages(accepted_repairs)
            )
            append_tasks = (
                partial(
                    self.bronze.append,
                    table,
                    decode_rows(table, "replayed_at"),
                    batch_label,
                )
                for table in BRONZE_TABLES
            )
            run_concurrently(self.bronze.spark, append_tasks)
            self.resolved.merge(accepted_repairs, batch_label)


def _with_message_key(df: DataFrame, table: BronzeTable) -> DataFrame:
    return df.withColumnsRenamed(_LOG_POSITION_RENAMES).withColumn(
        "topic", lit(table.topic)
    )
