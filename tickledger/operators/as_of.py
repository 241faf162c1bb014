"""As-of join: match each event to the latest value at or before its event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tickledger.operators.history import PartitionedHistory


def join_as_of(
    events: DataFrame,
    observations: DataFrame,
    join_key: str,
    event_time_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the key's latest observation at or before each event, or null if there is none.

    `order_cols` starts with the observation timestamp; `output_col` is a struct of those
    columns. Both inputs are unioned into one timeline, so each event matches at most one
    observation and hot keys are split across partitions.
    """
    timeline = observations.select(
        join_key,
        col(order_cols[0]).alias(event_time_col),
        struct(*order_cols).alias(output_col),
        lit(False).alias("_is_event"),
    ).unionByName(events.withColumn("_is_event", lit(True)), allowMissingColumns=True)
    forward_filled = PartitionedHistory.of(
        timeline, [join_key], [event_time_col, "_is_event"]
    ).running_max(output_col, col(output_col))
    return forward_filled.rows.where("_is_event").select(*events.columns, output_col)
