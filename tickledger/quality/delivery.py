"""Completeness, ingestion lag and schema drift checks for the feeds into bronze."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    array_union,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    percentile_approx,
    regexp_extract_all,
    reverse,
    rtrim,
    shiftleft,
    shiftright,
    size,
    transform,
    translate,
    when,
)

from tickledger.functions.payloads import get_top_level_fields
from tickledger.functions.utc import HOUR, to_micros, micros_between, utc_date
from tickledger.ingest import messages
from tickledger.models.silver import cast_columns
from tickledger.quality.bronze import report_per_table
from tickledger.sources.extract import BronzeSource
from tickledger.sources.schemas import (
    BRONZE_TABLES,
    DELETE,
    MARKET_PRICES,
    POSITIONS,
    SNAPSHOT,
    TRADES,
    BronzeTable,
)

LATE_THRESHOLD = HOUR
EVENT_TIME_COLUMNS = {
    TRADES: "traded_at",
    POSITIONS: "last_updated",
    MARKET_PRICES: "fetched_at",
}

_LOG_PARTITION_KEY = ("table_name", "_kafka_partition")
_WORD_BITS = 6
_BLOCK_BITS = 24


def audit_offsets(bronze: BronzeSource) -> DataFrame:
    """Report duplicate and missing offsets per table and Kafka partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. The bitmaps are then aggregated
    by block and the blocks by partition, so no task sorts a whole partition's offsets.
    """
    offsets = report_per_table(
        bronze, lambda df, _: df.select("_kafka_partition", "_kafka_offset")
    )
    blocks = _merge_spans(
        _build_bitmap_spans(offsets), shiftright("first_offset", _BLOCK_BITS)
    )
    distinct_count = col("distinct_offsets")
    return _merge_spans(blocks).select(
        *_LOG_PARTITION_KEY,
        "row_count",
        "distinct_offsets",
        (col("row_count") - distinct_count).alias("redelivered_rows"),
        "first_offset",
        "last_offset",
        "gap_count",
        (col("last_offset") - col("first_offset") - distinct_count + 1).alias(
            "missing_offsets"
        ),
        "longest_gap",
    )


def _build_bitmap_spans(offsets: DataFrame) -> DataFrame:
    base_offset = shiftleft(shiftright("_kafka_offset", _WORD_BITS), _WORD_BITS)
    bit_index = (col("_kafka_offset") - base_offset).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmaps = offsets.groupBy(*_LOG_PARTITION_KEY, base_offset.alias("base")).agg(
        F.bin(bit_or(bit_mask)).alias("digits"), count("*").alias("row_count")
    )
    # Bits are ordered from the highest offset present down to the base; runs of zeros are gaps.
    trimmed_bits = rtrim("digits", lit("0"))
    gaps = regexp_extract_all(trimmed_bits, lit("0+"), 0)
    last_offset = col("base") + (length("digits") - 1)
    return bitmaps.select(
        *_LOG_PARTITION_KEY,
        "row_count",
        length(translate("digits", "0", "")).alias("distinct_offsets"),
        (last_offset - (length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        size(gaps).alias("gap_count"),
        coalesce(length(array_max(gaps)), lit(0)).cast("bigint").alias("longest_gap"),
    )


def _merge_spans(spans: DataFrame, *extra_keys: Column) -> DataFrame:
    offset_window = Window.partitionBy(*_LOG_PARTITION_KEY, *extra_keys).orderBy(
        "first_offset"
    )
    gap = col("first_offset") - F.lag("last_offset").over(offset_window) - 1
    return (
        spans.withColumn("gap", gap)
        .groupBy(*_LOG_PARTITION_KEY, *extra_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_offsets").alias("distinct_offsets"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(col("gap") > 0)).alias("gap_count"),
            greatest(F.max("longest_gap"), F.max("gap")).alias("longest_gap"),
        )
    )


def measure_ingest_lag(bronze: BronzeSource, accuracy: int = 10_000) -> DataFrame:
    """Report ingestion lag in microseconds per table and ingestion date.

    The quantiles come from a mergeable sketch with a rank error of at most 1/`accuracy`.
    Snapshots and deletes are excluded because they have old event times.
    """

    def compute_lag(df: DataFrame, table: BronzeTable) -> DataFrame:
        if table.has_operation:
            df = df.where(~col("_cdc_op").isin(SNAPSHOT, DELETE).eqNullSafe(True))
        lag = micros_between(EVENT_TIME_COLUMNS[table], "_ingested_at")
        ingested_day = utc_date("_ingested_at")
        return cast_columns(df, table).select(
            ingested_day.alias("ingested_day"), lag.alias("lag")
        )

    quantiles = percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        report_per_table(bronze, compute_lag, EVENT_TIME_COLUMNS)
        .groupBy("table_name", "ingested_day")
        .agg(
            count("lag").alias("row_count"),
            count_if(col("lag") > to_micros(LATE_THRESHOLD)).alias("late_rows"),
            quantiles[0].alias("p50_lag_us"),
            quantiles[1].alias("p99_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
        .where(col("row_count") > 0)
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Count how often each declared or observed field is present, null or missing, per topic."""
    valid_df = messages.validate_messages(messages_df).where(messages.is_usable())
    parsed_df = valid_df.withColumn("entries", get_top_level_fields(col("msg_value")))
    # Nearly all messages share a few field layouts, so aggregate by layout before exploding.
    layout_counts = parsed_df.groupBy(
        "topic",
        reverse(col("entries.key")).alias("names"),
        reverse(transform("entries.value", isnull)).alias("nulls"),
    ).agg(
        count("*").alias("messages"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )
    declared_fields = coalesce(
        *(
            when(col("topic") == table.topic, lit(table.payload.names))
            for table in BRONZE_TABLES
        )
    )
    fields_df = layout_counts.withColumn(
        "field_name", explode(array_union("names", declared_fields))
    )
    # Names are reversed so a duplicate key resolves to its last occurrence, as in decoding.
    field_position = array_position("names", col("field_name"))
    is_null = get("nulls", field_position.cast("int") - 1)
    field_counts = fields_df.groupBy("topic", "field_name").agg(
        F.sum(when(field_position > 0, col("messages")).otherwise(0)).alias(
            "present_count"
        ),
        F.sum(when(is_null, col("messages")).otherwise(0)).alias("null_count"),
        F.sum("messages").alias("considered"),
        F.min(when(field_position > 0, col("first_seen"))).alias("first_seen"),
        F.max(when(field_position > 0, col("last_seen"))).alias("last_seen"),
    )
    # Declared fields are counted for every message, so the maximum is the topic's message count.
    topic_message_count = F.max("considered").over(Window.partitionBy("topic"))
    return field_counts.select(
        "topic",
        "field_name",
        array_contains(declared_fields, col("field_name")).alias("declared"),
        "present_count",
        "null_count",
        (topic_message_count - col("present_count")).alias("missing_count"),
        "first_seen",
        "last_seen",
    )
