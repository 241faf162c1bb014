"""Kafka source and sink. Requires Spark's Kafka connector on the cluster's classpath."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

MAX_BATCH_MESSAGES = 50_000_000


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream topics from their earliest offsets; a restart resumes from the job's checkpoint.

    If offsets expire before they are read, the job fails instead of silently losing data.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        **(options or {}),
    }
    return to_messages(spark.readStream.format("kafka").options(**kafka_options).load())


def to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema used by all ingestion jobs."""
    return records_df.select(
        "topic",
        col("partition").cast("bigint").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("kafka_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
    )


def publish(
    messages_df: DataFrame,
    bootstrap_servers: str,
    order: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish a batch with at-least-once delivery, sorted by the `order` column within each key.

    Kafka only preserves order per producer, so all messages for a key are sent by one task.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.linger.ms": "100",
        **(options or {}),
    }
    records_df = (
        messages_df.repartition("msg_key")
        .sortWithinPartitions("msg_key", order)
        .select("topic", col("msg_key").alias("key"), col("msg_value").alias("value"))
    )
    records_df.write.format("kafka").options(**kafka_options).save()
