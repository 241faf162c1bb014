"""Encode price snapshots as JSON messages for the price topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickledger.functions.utc import iso_text
from tickledger.models.silver import BAR_PRICES
from tickledger.sources.append_table import AppendTable
from tickledger.sources.schemas import (
    BIGINT,
    MARKET_PRICES,
    STRING,
    TIMESTAMP,
    struct_of,
)

PRICE_EVENT_SCHEMA = struct_of(
    topic=STRING, msg_key=STRING, msg_value=STRING, fetched_at=TIMESTAMP
)
TOPIC_PARTITIONS = 6


def encode(snapshots: DataFrame) -> DataFrame:
    """Encode each snapshot as a message keyed by ticker. Prices are strings to keep precision."""
    return snapshots.select(*_message_columns())


def topic_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table with a Kafka-style layout: one `segment` directory per `partition` and batch.

    Messages with the same key share a partition and are in time order when read in filename order.
    """
    schema = StructType(
        [*PRICE_EVENT_SCHEMA, *struct_of(partition=BIGINT, segment=STRING)]
    )
    return AppendTable(
        spark, path, schema, ["partition", "segment"], ["msg_key", "fetched_at"]
    )


def append_to_topic(topic: AppendTable, events: DataFrame, batch: str) -> None:
    """Append a batch to a `topic_table`, naming its segments after its earliest `fetched_at`."""
    (min_micros,) = events.agg(F.min(unix_micros("fetched_at"))).first()
    partition_cols = {
        "partition": _partition_for_key("msg_key"),
        "segment": lit(f"{min_micros or 0:020d}"),
    }
    topic.append(events.withColumns(partition_cols), batch)


def write_topic_folder(
    snapshots: DataFrame, path: str, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Write snapshots as messages to a new directory in a Kafka-style layout, and read them back.

    Messages with the same key share a `partition` directory and are in time order when read in
    filename order. Range partitioning still spreads a hot key across multiple tasks.
    Snapshots are sorted before encoding, because the encoded rows are much larger.
    """
    sort_cols = ["partition", "ticker", "fetched_at"]
    events = (
        snapshots.withColumn("partition", _partition_for_key("ticker", num_partitions))
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .select(*_message_columns(), "partition")
    )
    events.write.partitionBy("partition").parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)


def _partition_for_key(key_col: str, num_partitions: int = TOPIC_PARTITIONS) -> Column:
    return pmod(F.hash(key_col), lit(num_partitions))


def _message_columns() -> list[Column]:
    string_cols = {name: col(name).cast("string") for name in BAR_PRICES}
    string_cols["fetched_at"] = iso_text("fetched_at")
    fields = [
        string_cols.get(name, col(name)).alias(name)
        for name in MARKET_PRICES.payload.names
    ]
    return [
        lit(MARKET_PRICES.topic).alias("topic"),
        col("ticker").alias("msg_key"),
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"),
        col("fetched_at"),
    ]
