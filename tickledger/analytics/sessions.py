"""Sessionization of each account's trades by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickledger.functions.utc import to_micros, micros_between, period_index
from tickledger.models.silver import BUY

SESSION_GAP = timedelta(minutes=30)


def aggregate_trade_spans(trades: DataFrame) -> DataFrame:
    """Pre-aggregate each account's trades into tumbling windows of length `SESSION_GAP`.

    Trades in the same window always belong to the same session. This yields at most 48 rows
    per account per day, regardless of trade volume.
    """
    return (
        trades.dropna(subset=["account_id", "traded_at"])
        .groupBy("account_id", period_index("traded_at", SESSION_GAP).alias("period"))
        .agg(
            F.min("traded_at").alias("session_start"),
            F.max("traded_at").alias("session_end"),
            count("*").alias("trade_count"),
            count_if(col("trade_type") == BUY).alias("buy_count"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge possibly overlapping spans into sessions.

    A gap of exactly `SESSION_GAP` continues the current session.
    """
    account_window = Window.partitionBy("account_id").orderBy("session_start")
    prev_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(prev_end, "session_start") <= to_micros(
        SESSION_GAP
    )
    return (
        spans.withColumn("starts", ~is_same_session.eqNullSafe(True))
        .withColumn("session_no", count_if("starts").over(account_window))
        .groupBy("account_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("buy_count").alias("buy_count"),
        )
        .drop("session_no")
    )
