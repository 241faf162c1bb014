"""Classify Kafka messages as usable, tombstone or rejected, and decode the usable ones.

All transformations are row-wise, so they work in both streaming and batch and need no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tickledger.functions.payloads import (
    get_last_header,
    payload_defect,
    parse_json_fields,
    get_string_field,
)
from tickledger.operators.projection import with_parsed_columns
from tickledger.sources.schemas import (
    BRONZE_TABLES,
    CHANGE_TABLES,
    DELETE,
    DELETED_FIELD,
    MESSAGE_ID,
    OP_FIELD,
    OP_HEADER,
    STRING,
    TOPIC_MESSAGES,
    BronzeTable,
    struct_of,
)

REJECTED_SCHEMA = StructType([*TOPIC_MESSAGES.schema, StructField("reason", STRING)])


def header_op() -> Column:
    """Return the CDC operation from a message's last operation header."""
    return get_last_header(col("headers"), OP_HEADER)


def validate_messages(
    messages: DataFrame, tables: Iterable[BronzeTable] = BRONZE_TABLES
) -> DataFrame:
    """Filter messages to the tables' topics and add a rejection `reason`, null when valid."""
    has_invalid_header = isnotnull("msg_value") & ~is_valid_utf8(header_op())
    reason = coalesce(
        payload_defect(col("msg_value")), when(has_invalid_header, "bad_header")
    )
    subscribed = messages.where(col("topic").isin([table.topic for table in tables]))
    return subscribed.withColumn("reason", reason)


def is_tombstone() -> Column:
    """Return whether the value is null, which marks a deleted key rather than a row or an error."""
    return isnull("msg_value")


def is_rejected() -> Column:
    """Return whether a message failed validation and must be quarantined."""
    return isnotnull("reason")


def is_usable() -> Column:
    """Return whether a validated message produces a bronze row."""
    return ~is_tombstone() & ~is_rejected()


def message_count_aggs() -> list[Column]:
    """Return aggregates for the total, tombstone and rejected counts of validated messages."""
    return [
        count("*").alias("messages"),
        count_if(is_tombstone()).alias("tombstones"),
        count("reason").alias("rejected"),
    ]


def bronze_rows(
    screened_messages: DataFrame, table: BronzeTable, ingested_at: str
) -> DataFrame:
    """Decode a table's usable messages into bronze rows, timestamped from column `ingested_at`."""
    usable = screened_messages.where((col("topic") == table.topic) & is_usable())
    payload = parse_json_fields(col("msg_value"), table.payload)
    decoded = with_parsed_columns(usable, {"payload": payload}).select(
        "payload.*",
        col(ingested_at).alias("_ingested_at"),
        col("topic").alias("_kafka_topic"),
        col("kafka_partition").alias("_kafka_partition"),
        col("kafka_offset").alias("_kafka_offset"),
        coalesce(header_op(), lit("")).alias("_cdc_op"),
    )
    return decoded.select(*table.schema.names)


def to_bronze_rows(messages: DataFrame, table: BronzeTable) -> DataFrame:
    """Convert a table's pending messages to bronze rows, using `kafka_ts` as the ingestion time."""
    return bronze_rows(validate_messages(messages, [table]), table, "kafka_ts")


def recover_cdc_operations(messages: DataFrame) -> DataFrame:
    """Resolve each message's CDC operation from its header, payload or delete flag, in that order."""
    payload = col("msg_value")
    deleted_flag = parse_json_fields(payload, struct_of(**{DELETED_FIELD: STRING}))[
        DELETED_FIELD
    ]
    op_by_source = {
        "header": header_op(),
        "payload": get_string_field(payload, OP_FIELD),
        "deleted_flag": when(deleted_flag == "true", DELETE),
    }

    def build_op_struct(op: Column, source: str) -> Column:
        return struct(op.alias("cdc_op"), lit(source).alias("op_source"))

    candidates = [
        when(op != "", build_op_struct(op, source))
        for source, op in op_by_source.items()
    ]
    resolved_op = coalesce(*candidates, build_op_struct(lit(""), "none"))
    usable = validate_messages(messages, CHANGE_TABLES).where(is_usable())
    return usable.select(*MESSAGE_ID, resolved_op.alias("finding")).select(
        *MESSAGE_ID, "finding.*"
    )
