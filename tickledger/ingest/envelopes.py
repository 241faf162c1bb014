"""Flatten CDC envelopes into the row messages that bronze ingestion consumes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from tickledger.functions.payloads import payload_defect, parse_json_fields
from tickledger.functions.utc import from_epoch_millis
from tickledger.ingest.messages import header_op, is_rejected, is_tombstone
from tickledger.operators.projection import with_parsed_columns
from tickledger.sources.schemas import (
    BIGINT,
    CHANGE_ENVELOPES,
    CHANGE_TABLES,
    DELETE,
    DELETED_FIELD,
    INSERT,
    MESSAGE_ID,
    OP_HEADER,
    SNAPSHOT,
    STRING,
    TOPIC_MESSAGES,
    UPDATE,
    struct_of,
)

INVALID_SCHEMA = StructType([*CHANGE_ENVELOPES.schema, StructField("reason", STRING)])

_LSN_FIELD = "__lsn"
_IMAGE_TYPES = {"trade_id": BIGINT, "position_id": BIGINT} | {
    field.name: field.dataType for table in CHANGE_TABLES for field in table.payload
}
ROW_IMAGE_SCHEMA = struct_of(**_IMAGE_TYPES)
_SOURCE_SCHEMA = struct_of(lsn=BIGINT, ts_ms=BIGINT)
_ENVELOPE_SCHEMA = struct_of(
    before=ROW_IMAGE_SCHEMA,
    after=ROW_IMAGE_SCHEMA,
    op=STRING,
    ts_ms=BIGINT,
    source=_SOURCE_SCHEMA,
)
_FLAT_SCHEMA = struct_of(**_IMAGE_TYPES, **{DELETED_FIELD: STRING, _LSN_FIELD: BIGINT})


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse each envelope's `op`, `lsn` and row `image`, adding a `reason` if it is invalid.

    Deletes use the before image; all other operations use the after image.
    `committed_at` is the source commit time, and `captured_at` is when CDC read the change.
    """
    envelope = col("envelope")
    is_delete = envelope["op"] == DELETE
    fields = parse_json_fields(col("msg_value"), _ENVELOPE_SCHEMA)
    parsed = with_parsed_columns(envelopes, {"envelope": fields}).select(
        *CHANGE_ENVELOPES.schema.names,
        envelope["op"].alias("op"),
        envelope["source"]["lsn"].alias("lsn"),
        from_epoch_millis(envelope["source"]["ts_ms"]).alias("committed_at"),
        from_epoch_millis(envelope["ts_ms"]).alias("captured_at"),
        when(is_delete, envelope["before"]).otherwise(envelope["after"]).alias("image"),
    )
    is_known_op = col("op").isin(SNAPSHOT, INSERT, UPDATE, DELETE).eqNullSafe(True)
    reason = coalesce(
        payload_defect(col("msg_value")),
        when(~is_known_op, "unknown_op").when(isnull("image"), "no_image"),
    )
    return parsed.withColumn("reason", when(~is_tombstone(), reason))


def flatten_envelopes(parsed_envelopes: DataFrame) -> DataFrame:
    """Flatten valid envelopes to JSON messages with the same topic and key, keeping tombstones."""
    row = (
        col("image")
        .withField(DELETED_FIELD, (col("op") == DELETE).cast("string"))
        .withField(_LSN_FIELD, col("lsn"))
    )
    header = struct(
        lit(OP_HEADER).alias("key"), col("op").cast("binary").alias("value")
    )
    flattened = parsed_envelopes.where(~is_rejected()).withColumns(
        {
            "msg_value": to_json(row).cast("binary"),
            "headers": when(~is_tombstone(), array(header)),
        }
    )
    return flattened.select(*TOPIC_MESSAGES.schema.names)


def parse_flat_messages(messages: DataFrame) -> DataFrame:
    """Parse flattened messages into one wide table with the fields of all CDC topics."""
    fields = col("fields")
    return messages.withColumn(
        "fields", parse_json_fields(col("msg_value"), _FLAT_SCHEMA)
    ).select(
        *MESSAGE_ID,
        is_tombstone().alias("tombstone"),
        header_op().alias("op"),
        fields[DELETED_FIELD].alias("deleted"),
        fields[_LSN_FIELD].alias("lsn"),
        *(fields[name].alias(name) for name in ROW_IMAGE_SCHEMA.names),
    )
